"""Which landing files stand behind each date and campaign of the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.config import ORGANIC_KEY
from acqlens.operators import keep_earliest
from acqlens.plans.pipeline import Pipeline

KEY = ("date", "campaign_id")


def _counted(rows: DataFrame, role: str) -> DataFrame:
    return rows.groupBy(*KEY, F.lit(role).alias("role"), "data_source").agg(F.count(F.lit(1)).alias("source_rows"))


def _spend(p: Pipeline) -> DataFrame:
    """Spend rows, and the exchange rates that convert them."""
    tiktok = p.tiktok_spend_hourly_latest.select(
        F.to_date("stat_hour_local").alias("date"), "campaign_id", "data_source", "currency"
    )
    daily = [t.select(F.col("spend_date").alias("date"), "campaign_id", "data_source") for t in (p.meta_spend_latest, p.google_spend_latest)]
    spend = daily[0].unionByName(daily[1]).unionByName(tiktok.drop("currency"))
    converted = tiktok.where(F.col("currency") != p.settings.reporting_currency).select(*KEY, "currency").distinct()
    rates = p.forex_rates_latest.select("rate_date", F.col("currency").alias("__currency"), "data_source")
    rates = converted.join(rates, (converted["date"] == rates["rate_date"]) & (converted["currency"] == rates["__currency"]))
    return _counted(spend, "spend").unionByName(_counted(rates, "rate"))


def _users(p: Pipeline) -> DataFrame:
    """Events and transactions, and the installs that credit them.

    Rows are counted per user, day and file before the join, so a user with very many rows is combined where they are read.
    """
    events = p.attribution_events_clean
    installs = events.where(F.col("event_type") == "install").select(
        "user_id", "event_at_utc", "event_id", "campaign_id", "event_at_local", "data_source"
    )
    first = keep_earliest(installs, ["user_id"], ["event_at_utc", "event_id"])

    def per_user(rows: DataFrame, time: str, role: str) -> DataFrame:
        rows = rows.where(F.col("user_id").isNotNull())
        return rows.groupBy("user_id", F.to_date(time).alias("date"), F.lit(role).alias("role"), "data_source").agg(F.count(F.lit(1)).alias("n"))

    counted = per_user(events.where(F.col("event_type").isin("trial_start", "purchase")), "event_at_local", "event").unionByName(
        per_user(p.billing_transactions_clean, "created_at_local", "transaction")
    )
    anchor = first.select(F.col("user_id").alias("__user"), "campaign_id", F.col("data_source").alias("credited_by"))
    credited = counted.join(anchor, counted["user_id"] == anchor["__user"])
    credits = credited.select("user_id", *KEY, F.col("credited_by").alias("data_source")).distinct()
    own = first.select(F.to_date("event_at_local").alias("date"), "campaign_id", "data_source")
    return (
        credited.groupBy(*KEY, "role", "data_source").agg(F.sum("n").alias("source_rows"))
        .unionByName(_counted(own, "event")).unionByName(_counted(credits, "first_touch"))
    )


def report_lineage(p: Pipeline) -> DataFrame:
    """Rows of each landing file behind each date and campaign of the daily report, by what they do there.

    Roles: ``spend``; ``rate``, the exchange rate of such spend; ``event`` and
    ``transaction``, the rows counted on that date; ``first_touch``, the
    installs that credit those rows to the campaign.  Only rows that the build
    keeps are traced, not the versions they replaced nor campaign labels.
    """
    rows = _spend(p).unionByName(_users(p))
    shown = F.nullif(F.col("campaign_id"), F.lit(ORGANIC_KEY)).alias("campaign_id")
    return rows.groupBy("date", shown, "role", "data_source").agg(F.sum("source_rows").cast("bigint").alias("source_rows"))


def affected_days(lineage: DataFrame, data_source: str) -> DataFrame:
    """The dates and campaigns to refresh when a landing file turns out to be faulty."""
    return lineage.where(F.col("data_source") == data_source).select(*KEY).distinct()
