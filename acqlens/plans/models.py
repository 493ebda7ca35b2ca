"""Intermediate and mart models: currency, attribution, daily facts, report.

As in the prep layer, every model takes ``by``: extra key columns that
separate independent builds computed in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import MONEY, ORGANIC_CHANNEL, ORGANIC_KEY, Settings
from acqlens.functions import merge_lineage, money, safe_ratio
from acqlens.operators import join_on, keep_earliest, keep_latest, reconcile

SPEND_COLUMNS = ("spend_date", "account_id", "campaign_id", "campaign_name", "spend_usd", "data_source")

REPORT_COLUMNS = (
    "date", "channel", "platform", "campaign_id", "campaign_name", "spend_usd",
    "installs", "trials", "purchases", "gross_revenue", "refund_amount", "net_revenue", "cac", "roas",
)


def tiktok_spend_usd(daily: DataFrame, rates: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """TikTok daily spend in USD at the same day's rate (exact day, no fill).

    Spend already in the reporting currency passes through; a missing rate
    gives NULL spend.  Lineage of the spend and the rate is merged.
    """
    r = rates.select(
        *by,
        F.col("currency").alias("__rate_currency"),
        F.col("rate_date").alias("__rate_date"),
        "usd_rate",
        F.col("data_source").alias("__rate_source"),
    )
    joined = join_on(daily, r, [("currency", "__rate_currency"), ("spend_date", "__rate_date")], "left", by)
    spend = F.when(F.col("currency") == F.lit(settings.reporting_currency), F.col("spend_native")).otherwise(
        money(F.col("spend_native") * F.col("usd_rate"))
    )
    return joined.select(
        *by, "spend_date", "account_id", "campaign_id", "campaign_name",
        spend.cast(MONEY).alias("spend_usd"),
        merge_lineage("data_source", "__rate_source").alias("data_source"),
    )


def spend_rows(meta: DataFrame, google: DataFrame, tiktok_usd: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The three spend feeds stacked (not merged), tagged with their feed."""
    def tagged(df: DataFrame, feed: str) -> DataFrame:
        return df.select(*by, *SPEND_COLUMNS, F.lit(feed).alias("feed"))

    return tagged(meta, "meta").unionByName(tagged(google, "google")).unionByName(tagged(tiktok_usd, "tiktok"))


def spend_daily(rows: DataFrame, accounts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spend rows labelled with channel and platform from the account lookup.

    A left join without aggregation: an account listed k times repeats its
    rows k times, an unlisted account keeps one row with NULL labels.
    """
    lookup = accounts.select(F.col("account_id").alias("__account_id"), "channel", "platform")
    joined = rows.join(lookup, rows["account_id"] == lookup["__account_id"], "left")
    return joined.select(
        *by, "spend_date", "channel", "platform", "campaign_id", "campaign_name", "spend_usd", "data_source"
    )


def campaign_labels(spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One label row per spending campaign, from its latest spend day.

    Ties on the day go to the greatest (channel, platform, name), NULL
    lowest.  The newest labels relabel the campaign's whole history.
    """
    labelled = spend.where(F.col("campaign_id").isNotNull()).select(
        *by, "campaign_id", "spend_date", "channel", "platform", "campaign_name"
    )
    latest = keep_latest(labelled, [*by, "campaign_id"], ["spend_date", "channel", "platform", "campaign_name"])
    return latest.select(*by, "campaign_id", "channel", "platform", "campaign_name")


def campaign_channel_map(spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Campaign labels plus one row mapping the organic key to the Organic channel."""
    labels = campaign_labels(spend, by)
    base = spend.select(*by).distinct() if by else labels.sparkSession.range(1).select()
    organic = base.select(
        *by,
        F.lit(ORGANIC_KEY).alias("campaign_id"),
        F.lit(ORGANIC_CHANNEL).alias("channel"),
        F.lit(None).cast("string").alias("platform"),
        F.lit(None).cast("string").alias("campaign_name"),
    )
    return labels.unionByName(organic)


def first_touch(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each user's earliest install: the attribution anchor.

    Ordered by event time (NULL first), then event id as text.  An organic
    first install beats later paid ones; reinstalls never change the row.
    NULL user ids form one group.
    """
    installs = events.where(F.col("event_type") == "install").select(
        *by, "user_id", "event_at_utc", "event_id", "campaign_id", "platform", "event_at_local"
    )
    first = keep_earliest(installs, [*by, "user_id"], ["event_at_utc", "event_id"])
    return first.select(
        *by,
        "user_id",
        F.col("campaign_id").alias("first_touch_campaign_id"),
        F.col("platform").alias("first_touch_platform"),
        F.col("event_at_utc").alias("first_install_at_utc"),
        F.col("event_at_local").alias("first_install_at_local"),
    )


def user_conversions_daily(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trials and purchases per (user, report day), before attribution.

    Aggregating per user first collapses a hot device id map-side, so the
    join to first touch moves at most one row per user and day.
    """
    return (
        events.where(F.col("event_type").isin("trial_start", "purchase") & F.col("user_id").isNotNull())
        .groupBy(*by, "user_id", F.to_date("event_at_local").alias("day"))
        .agg(
            F.count_if(F.col("event_type") == "trial_start").alias("trials"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
    )


def user_revenue_daily(billing: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gross, refunded and net amounts per (user, report day), before attribution."""
    amount = F.col("amount_usd")
    return (
        billing.where(F.col("user_id").isNotNull())
        .groupBy(*by, "user_id", F.to_date("created_at_local").alias("day"))
        .agg(
            F.sum(F.when(F.col("type") == "charge", amount).otherwise(F.lit(0))).alias("gross_revenue"),
            F.sum(F.when(F.col("type") == "refund", amount).otherwise(F.lit(0))).alias("refunds_signed"),
            F.sum(amount).alias("net_revenue"),
        )
    )


def attribute(per_user: DataFrame, ft: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Credit per-user facts to the user's first-touch campaign (inner join)."""
    anchor = ft.select(*by, F.col("user_id").alias("__ft_user"), F.col("first_touch_campaign_id").alias("campaign_id"))
    return join_on(per_user, anchor, [("user_id", "__ft_user")], "inner", by).drop("__ft_user")


def _installs_and_facts(per_user: DataFrame, ft: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-user facts credited to the first-touch campaign, and one install on its own day for each first touch.

    Both come from one left join, so first touch is worked out once: an inner join beside a count of installs would
    leave out null users before the window, and Spark couldn't share the two.
    """
    measures = [c for c in per_user.columns if c not in {*by, "user_id", "day"}]
    in_order = Window.partitionBy(*by, "user_id").orderBy("day")
    numbered = per_user.withColumn("__number", F.row_number().over(in_order))
    anchor = ft.select(
        *by, F.col("user_id").alias("__ft_user"), F.col("first_touch_campaign_id").alias("campaign_id"),
        F.to_date("first_install_at_local").alias("__installed"),
    )
    joined = join_on(anchor, numbered, [("__ft_user", "user_id")], "left", by)
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    install = F.struct(
        F.col("__installed").alias("day"), one.alias("installs"), *[F.lit(0).cast(per_user.schema[c].dataType).alias(c) for c in measures]
    )
    fact = F.struct("day", zero.alias("installs"), *measures)
    # The user's first fact brings the install along.
    rows = F.when(F.col("__number").isNull(), F.array(install)).when(F.col("__number") == 1, F.array(install, fact)).otherwise(F.array(fact))
    return joined.select(*by, "campaign_id", F.inline(rows))


def events_daily(events: DataFrame, ft: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Installs, trials and purchases per report day and first-touch campaign.

    Each first-touch row is one install on its local day.  Trials and
    purchases of users with a first touch are credited to that campaign
    whatever their own campaign id and time; other users drop out.
    """
    facts = _installs_and_facts(user_conversions_daily(events, by), ft, by)
    return facts.groupBy(*by, F.col("day").alias("event_date"), "campaign_id").agg(
        F.sum("installs").cast("bigint").alias("installs"),
        F.sum("trials").cast("bigint").alias("trials"),
        F.sum("purchases").cast("bigint").alias("purchases"),
    )


def revenue_daily(billing: DataFrame, ft: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gross, refunded and net revenue per report day and first-touch campaign.

    Refunds arrive negative and are reported as a positive refund amount
    on their own day; any other transaction type counts in net only.
    """
    rev = attribute(user_revenue_daily(billing, by), ft, by)
    return rev.groupBy(*by, F.col("day").alias("transaction_date"), "campaign_id").agg(
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
        (-F.sum("refunds_signed")).cast(MONEY).alias("refund_amount"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
    )


def spend_reconciliation(spend: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Modelled spend per platform-day against the platforms' own totals.

    A missing side counts as 0.  ``diff_pct`` is |diff| / truth and is NULL
    when the truth is missing or zero, so a missing truth hides any spend
    while missing modelled spend gives 1.
    """
    ours = spend.groupBy(*by, "spend_date", "platform").agg(F.sum("spend_usd").cast(MONEY).alias("spend_ours"))
    truth = totals.select(*by, "spend_date", "platform", F.col("spend_usd").alias("spend_truth"))
    joined = reconcile(ours, truth, [*by, "spend_date", "platform"], "spend_ours", "spend_truth")
    diff = (F.col("spend_ours") - F.col("spend_truth")).cast(MONEY)
    return joined.select(
        *by, "spend_date", "platform",
        F.col("spend_ours").cast(MONEY).alias("spend_ours"),
        F.col("spend_truth").cast(MONEY).alias("spend_truth"),
        diff.alias("diff"),
        safe_ratio(F.abs(diff), F.col("spend_truth")).alias("diff_pct"),
    )


def daily_facts(events: DataFrame, billing: DataFrame, ft: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Installs, conversions and revenue per (day, campaign key) in one pass.

    Equivalent to the full join of events_daily and revenue_daily on
    (day, campaign), with organic as the '(organic)' key: both are unique
    per key, so one union and one aggregation replace the join, and the
    result is already partitioned for the join with spend.
    """
    zero_money = F.lit(0).cast(MONEY)
    zero = F.lit(0).cast("bigint")
    conv = user_conversions_daily(events, by).withColumns(
        {"gross_revenue": zero_money, "refunds_signed": zero_money, "net_revenue": zero_money}
    )
    rev = user_revenue_daily(billing, by).withColumns({"trials": zero, "purchases": zero})
    facts = _installs_and_facts(conv.unionByName(rev.select(*conv.columns)), ft, by).withColumnRenamed("day", "date")
    return facts.groupBy(*by, "date", F.coalesce("campaign_id", F.lit(ORGANIC_KEY)).alias("campaign_key")).agg(
        F.sum("installs").cast("bigint").alias("installs"),
        F.sum("trials").cast("bigint").alias("trials"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
        (-F.sum("refunds_signed")).cast(MONEY).alias("refund_amount"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
    )


def report_rows(spend: DataFrame, facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spend rows fully joined to the (day, campaign key) facts, zero-filled.

    Spend without a campaign matches nothing and stays its own row;
    repeated spend rows repeat the day's facts.
    """
    s = spend.select(
        *by,
        F.col("spend_date").alias("__s_date"),
        F.col("campaign_id").alias("__s_key"),
        F.col("spend_usd").alias("__spend"),
    )
    f = facts.select(*[F.col(c).alias(f"__f_{c}") for c in by], *[c for c in facts.columns if c not in by])
    cond = (s["__s_date"] == f["date"]) & (s["__s_key"] == f["campaign_key"])
    for c in by:
        cond = cond & (s[c] == f[f"__f_{c}"])
    joined = s.join(f, cond, "full")
    zero = F.lit(0)
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"__f_{c}")).alias(c) for c in by],
        F.coalesce("__s_date", "date").alias("date"),
        F.coalesce("__s_key", "campaign_key").alias("campaign_key"),
        F.coalesce("__spend", zero).cast(MONEY).alias("spend_usd"),
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("installs", "trials", "purchases")],
        *[F.coalesce(c, zero).cast(MONEY).alias(c) for c in ("gross_revenue", "refund_amount", "net_revenue")],
    )


def marketing_performance_daily(
    spend: DataFrame, facts: DataFrame, labels: DataFrame, sort: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """The daily report by date, channel and campaign.

    Spend rows join the (day, campaign) facts; unmatched rows on either
    side stay and missing measures become 0.  Labels come from the
    campaign's latest spend day; the organic key is labelled Organic.  CAC
    is spend per purchase event and ROAS net revenue per spend dollar.
    """
    metrics = report_rows(spend, facts, by)
    lab = labels.select(
        *by, F.col("campaign_id").alias("__label_key"),
        F.col("channel").alias("__channel"), F.col("platform").alias("__platform"),
        F.col("campaign_name").alias("__campaign_name"),
    )
    joined = join_on(metrics, lab, [("campaign_key", "__label_key")], "left", by)
    organic = F.col("campaign_key") == F.lit(ORGANIC_KEY)
    out = joined.select(
        *by,
        "date",
        F.when(organic, F.lit(ORGANIC_CHANNEL)).otherwise(F.col("__channel")).alias("channel"),
        F.when(organic, F.lit(None).cast("string")).otherwise(F.col("__platform")).alias("platform"),
        F.nullif(F.col("campaign_key"), F.lit(ORGANIC_KEY)).alias("campaign_id"),
        F.when(organic, F.lit(None).cast("string")).otherwise(F.col("__campaign_name")).alias("campaign_name"),
        "spend_usd", "installs", "trials", "purchases",
        "gross_revenue", "refund_amount", "net_revenue",
        safe_ratio("spend_usd", "purchases").alias("cac"),
        safe_ratio("net_revenue", "spend_usd").alias("roas"),
    )
    return out.orderBy(*by, "date", "channel", "campaign_id") if sort else out
