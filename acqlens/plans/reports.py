"""Reports built on the daily report and its intermediate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import MONEY, Settings
from acqlens.functions import hour_start_utc, money, safe_ratio
from acqlens.operators import keep_latest, skew_safe_join
from acqlens.plans.models import attribute, user_conversions_daily

_MEASURES = ("spend_usd", "installs", "trials", "purchases", "gross_revenue", "refund_amount", "net_revenue")


def _sums(cols=_MEASURES) -> list[F.Column]:
    out = []
    for c in cols:
        kind = "bigint" if c in ("installs", "trials", "purchases") else MONEY
        out.append(F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c))
    return out


def campaign_period_summary(report: DataFrame) -> DataFrame:
    """Whole-period totals per (campaign, channel) with CAC and ROAS."""
    agg = report.groupBy("campaign_id", "channel").agg(
        F.max("platform").alias("platform"),
        F.max("campaign_name").alias("campaign_name"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *_sums(),
    )
    return agg.select(
        "campaign_id", "channel", "platform", "campaign_name", "first_date", "last_date", *_MEASURES,
        safe_ratio("spend_usd", "purchases").alias("cac"),
        safe_ratio("net_revenue", "spend_usd").alias("roas"),
    )


def channel_daily_summary(report: DataFrame) -> DataFrame:
    """Daily totals per channel (NULL channel a group) with CAC and ROAS."""
    agg = report.groupBy("date", "channel").agg(
        F.count_distinct("campaign_id").alias("campaigns"),
        *_sums(("spend_usd", "installs", "trials", "purchases", "net_revenue")),
    )
    return agg.select(
        "date", "channel", "campaigns", "spend_usd", "installs", "trials", "purchases", "net_revenue",
        safe_ratio("spend_usd", "purchases").alias("cac"),
        safe_ratio("net_revenue", "spend_usd").alias("roas"),
    )


def top_campaigns_by_net_revenue(summary: DataFrame, top: int = 10) -> DataFrame:
    """Per channel, the ``top`` campaigns by whole-period net revenue."""
    labelled = summary.where(F.col("channel").isNotNull() & F.col("campaign_id").isNotNull())
    w = Window.partitionBy("channel").orderBy(F.col("net_revenue").desc(), F.col("campaign_id").asc())
    ranked = labelled.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("channel", "rank", "campaign_id", "campaign_name", "spend_usd", "net_revenue", "roas")


def account_spend_daily(rows: DataFrame) -> DataFrame:
    """USD spend per day, feed and ad account, before the lookup is joined."""
    return rows.groupBy("spend_date", "feed", "account_id").agg(
        F.coalesce(F.sum("spend_usd"), F.lit(0)).cast(MONEY).alias("spend_usd"),
        F.count_if(F.col("spend_usd").isNull()).cast("bigint").alias("unconverted_rows"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )


def user_revenue_summary(ft: DataFrame, billing: DataFrame) -> DataFrame:
    """Per installed user: first-touch campaign, install day and lifetime billing."""
    amount = F.col("amount_usd")
    per_user = billing.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("__b_user")).agg(
        F.count_if(F.col("type") == "charge").alias("charges"),
        F.count_if(F.col("type") == "refund").alias("refunds"),
        F.sum(F.when(F.col("type") == "charge", amount).otherwise(F.lit(0))).alias("gross_revenue"),
        (-F.sum(F.when(F.col("type") == "refund", amount).otherwise(F.lit(0)))).alias("refund_amount"),
        F.sum(amount).alias("net_revenue"),
        F.min(F.when(F.col("type") == "charge", F.col("created_at_utc"))).alias("first_charge_at"),
    )
    joined = ft.join(per_user, ft["user_id"] == per_user["__b_user"], "left")
    zero = F.lit(0)
    return joined.select(
        "user_id", "first_touch_campaign_id",
        F.to_date("first_install_at_local").alias("install_date"),
        F.coalesce("charges", zero).cast("bigint").alias("charges"),
        F.coalesce("refunds", zero).cast("bigint").alias("refunds"),
        *[F.coalesce(c, zero).cast(MONEY).alias(c) for c in ("gross_revenue", "refund_amount", "net_revenue")],
        "first_charge_at",
    )


def organic_install_share_daily(events_daily: DataFrame) -> DataFrame:
    """Share of each day's installs that are organic (NULL campaign)."""
    agg = events_daily.groupBy("event_date").agg(
        F.coalesce(F.sum("installs"), F.lit(0)).cast("bigint").alias("installs"),
        F.coalesce(F.sum(F.when(F.col("campaign_id").isNull(), F.col("installs"))), F.lit(0)).cast("bigint").alias("organic_installs"),
    )
    share = F.when(F.col("installs") == 0, F.lit(None)).otherwise(F.col("organic_installs") / F.col("installs"))
    return agg.select("event_date", "installs", "organic_installs", share.cast("double").alias("organic_share"))


def _purchasers_daily(events: DataFrame, ft: DataFrame) -> DataFrame:
    """Purchasing (user, day) rows credited to the first-touch campaign."""
    per_user = user_conversions_daily(events).where(F.col("purchases") > 0)
    return attribute(per_user, ft)


def distinct_buyers_daily(events: DataFrame, ft: DataFrame) -> DataFrame:
    """Purchases and distinct purchasing users per day and first-touch campaign.

    Purchases are first summed per (user, day); each such row is one
    distinct buyer of its day and campaign, so no distinct count is needed.
    """
    return _purchasers_daily(events, ft).groupBy(F.col("day").alias("event_date"), "campaign_id").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
    )


def approx_distinct_buyers_daily(events: DataFrame, ft: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`distinct_buyers_daily` with buyers from a HyperLogLog++ sketch."""
    return _purchasers_daily(events, ft).groupBy(F.col("day").alias("event_date"), "campaign_id").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers"),
    )


def approx_purchase_delay_quantiles(events: DataFrame, ft: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of install-to-purchase hours per campaign.

    Negative delays (purchases before the install) are left out.
    """
    anchor = ft.select(F.col("user_id").alias("__ft_user"), "first_touch_campaign_id", "first_install_at_utc")
    purchases = events.where(F.col("event_type") == "purchase")
    joined = skew_safe_join(purchases, anchor, [("user_id", "__ft_user")], "inner", spread=["event_id"])
    hours = (F.unix_micros("event_at_utc") - F.unix_micros("first_install_at_utc")) / F.lit(3_600_000_000.0)
    delays = joined.select(F.col("first_touch_campaign_id").alias("campaign_id"), hours.alias("hours")).where(
        F.col("hours") >= 0
    )
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    agg = delays.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("purchases"), q.alias("__q"))
    return agg.select(
        "campaign_id", "purchases",
        F.col("__q")[0].alias("p50_hours"), F.col("__q")[1].alias("p90_hours"), F.col("__q")[2].alias("p99_hours"),
    )


def refund_rate_by_campaign(revenue: DataFrame) -> DataFrame:
    """Whole-period refund rate per first-touch campaign."""
    agg = revenue.groupBy("campaign_id").agg(*_sums(("gross_revenue", "refund_amount", "net_revenue")))
    return agg.select(
        "campaign_id", "gross_revenue", "refund_amount", "net_revenue",
        safe_ratio("refund_amount", "gross_revenue").alias("refund_rate"),
    )


def unlabelled_converting_campaigns(report: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaigns with report activity but no channel label.

    ``has_spend`` tells an unmapped or NULL-channel account (true) from a
    campaign that never spent (false).
    """
    agg = report.where(F.col("campaign_id").isNotNull() & F.col("channel").isNull()).groupBy("campaign_id").agg(
        *_sums(("installs", "trials", "purchases", "net_revenue", "spend_usd")),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known = campaigns.select(F.col("campaign_id").alias("__known")).distinct()
    joined = agg.join(known, agg["campaign_id"] == known["__known"], "left")
    return joined.select(
        "campaign_id", "installs", "trials", "purchases", "net_revenue", "spend_usd", "first_date", "last_date",
        F.col("__known").isNotNull().alias("has_spend"),
    )


def tiktok_hourly_performance(
    hourly: DataFrame, rates: DataFrame, events: DataFrame, billing: DataFrame, ft: DataFrame, settings: Settings
) -> DataFrame:
    """Intraday TikTok report per UTC hour and TikTok campaign.

    Spend is converted at the rate of its report-zone day (hours without a
    rate add 0); installs, conversions and net revenue are those of users
    whose first touch is the campaign, placed in the hour they happened.
    """
    r = rates.select(F.col("rate_date").alias("__rate_date"), F.col("currency").alias("__rate_currency"), "usd_rate")
    h = hourly.join(
        r,
        (F.to_date(hourly["stat_hour_local"]) == r["__rate_date"]) & (hourly["currency"] == r["__rate_currency"]),
        "left",
    )
    usd = F.when(F.col("currency") == F.lit(settings.reporting_currency), F.col("spend_native")).otherwise(
        money(F.col("spend_native") * F.col("usd_rate"))
    )
    zero_money = F.lit(0).cast(MONEY)
    zero = F.lit(0).cast("bigint")
    spend = h.select(
        "stat_hour_utc", "campaign_id", F.coalesce(usd, zero_money).alias("spend_usd"),
        zero.alias("installs"), zero.alias("trials"), zero.alias("purchases"), zero_money.alias("net_revenue"),
    )
    tiktok_campaigns = hourly.select(F.col("campaign_id").alias("__tt_campaign")).distinct()
    anchor = ft.join(tiktok_campaigns, ft["first_touch_campaign_id"] == tiktok_campaigns["__tt_campaign"], "left_semi")
    installs = anchor.select(
        hour_start_utc("first_install_at_utc").alias("stat_hour_utc"),
        F.col("first_touch_campaign_id").alias("campaign_id"),
        zero_money.alias("spend_usd"), F.lit(1).cast("bigint").alias("installs"), zero.alias("trials"),
        zero.alias("purchases"), zero_money.alias("net_revenue"),
    )
    conv = events.where(F.col("event_type").isin("trial_start", "purchase")).select(
        "user_id", hour_start_utc("event_at_utc").alias("stat_hour_utc"), "event_type"
    )
    conv = conv.groupBy("user_id", "stat_hour_utc").agg(
        F.count_if(F.col("event_type") == "trial_start").alias("trials"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    conv = attribute(conv, anchor).select(
        "stat_hour_utc", "campaign_id", zero_money.alias("spend_usd"), zero.alias("installs"),
        "trials", "purchases", zero_money.alias("net_revenue"),
    )
    rev = billing.groupBy("user_id", hour_start_utc("created_at_utc").alias("stat_hour_utc")).agg(
        F.sum("amount_usd").alias("net_revenue")
    )
    rev = attribute(rev, anchor).select(
        "stat_hour_utc", "campaign_id", zero_money.alias("spend_usd"), zero.alias("installs"),
        zero.alias("trials"), zero.alias("purchases"), F.col("net_revenue").cast(MONEY).alias("net_revenue"),
    )
    facts = spend.unionByName(installs).unionByName(conv).unionByName(rev)
    agg = facts.groupBy("stat_hour_utc", "campaign_id").agg(*_sums(("spend_usd", "installs", "trials", "purchases", "net_revenue")))
    names = keep_latest(
        hourly.select("campaign_id", "stat_hour_utc", "campaign_name"), ["campaign_id"], ["stat_hour_utc", "campaign_name"]
    ).select(F.col("campaign_id").alias("__name_campaign"), "campaign_name")
    out = agg.join(names, agg["campaign_id"] == names["__name_campaign"], "left")
    return out.select(
        "stat_hour_utc", "campaign_id", "campaign_name", "spend_usd", "installs", "trials", "purchases", "net_revenue"
    )
