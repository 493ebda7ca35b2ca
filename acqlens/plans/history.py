"""How the models looked after each load day, and what changed between builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import MONEY, Settings
from acqlens.operators import age_micros, bag_difference, freshness_status, whole_seconds
from acqlens.plans import prep, spend_history
from acqlens.plans.pipeline import Pipeline
from acqlens.plans.quality import freshness_column
from acqlens.sources.schemas import FEEDS
from acqlens.sources.storage import stored
from acqlens.sources.tables import SNAPSHOT, Feeds

# Tells apart the two builds that a data diff compares.
BUILD = "build"
BEFORE, AFTER = "before", "after"

RECONCILIATION_FEEDS = (
    "meta_spend_export", "tiktok_spend_hourly", "google_ads_spend", "forex_rates", "platform_daily_totals",
)


def reconciliation_history(feeds: Feeds, settings: Settings) -> DataFrame:
    """Reconciliation per platform as it stood after each load day of the spend feeds.

    Computed from version intervals (see ``spend_history``), without
    repeating rows per load day.
    """
    return spend_history.reconciliation_history(feeds, settings, RECONCILIATION_FEEDS)


def reconciliation_history_by_snapshots(feeds: Feeds, settings: Settings) -> DataFrame:
    """The same history by rebuilding the reconciliation for every snapshot.

    Spend rows are tagged with each later load day and the reconciliation
    runs keyed by that tag; suited to short histories and used as a check.
    """
    p = Pipeline(feeds.as_of_each_load(RECONCILIATION_FEEDS), settings, by=(SNAPSHOT,))
    tol = F.lit(settings.reconciliation_tolerance)
    return p.spend_reconciliation.groupBy(SNAPSHOT, "platform").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("diff_pct") > tol).cast("bigint").alias("days_over_tolerance"),
        F.count_if(F.col("diff_pct").isNull()).cast("bigint").alias("days_unchecked"),
        F.coalesce(F.sum("diff"), F.lit(0)).cast(MONEY).alias("diff"),
    )


def replay_by_snapshots(feeds: Feeds, settings: Settings) -> DataFrame:
    """Report totals after each load day, by running the whole build per snapshot.

    Every row is repeated for each later load day, so this is only suited
    to short histories; ``replay.replay_loads_daily`` computes the same
    totals from version intervals.  Days whose report is empty give no row.
    """
    p = Pipeline(feeds.as_of_each_load(), settings, by=(SNAPSHOT,))
    return p.report_unsorted.groupBy(SNAPSHOT).agg(
        F.coalesce(F.sum("spend_usd"), F.lit(0)).cast(MONEY).alias("spend_usd"),
        F.coalesce(F.sum("installs"), F.lit(0)).cast("bigint").alias("installs"),
        F.coalesce(F.sum("trials"), F.lit(0)).cast("bigint").alias("trials"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY).alias("net_revenue"),
    )


def _latest_events_by_build(events: DataFrame, early: Column) -> DataFrame:
    """The event rows that win deduplication in each build, found in one shuffle for both."""
    versions = ["received_at_utc", "load_epoch", "data_source"]
    row = F.struct(*versions, *[c for c in prep.EVENT_COLUMNS if c not in (*versions, "event_id")])
    winners = events.groupBy("event_id").agg(F.max(F.when(early, row)).alias(BEFORE), F.max(row).alias(AFTER))
    sides = F.array(*[F.struct(F.lit(side).alias(BUILD), F.col(side).alias("row")) for side in (BEFORE, AFTER)])
    return winners.select("event_id", F.inline(sides)).where(F.col("row").isNotNull()).select(BUILD, "event_id", "row.*")


def mart_data_diff(feeds: Feeds, settings: Settings, cutoff: date | str) -> DataFrame:
    """Report rows that differ between the build up to ``cutoff`` and the full build.

    One plan computes both builds, and their reports are written before they are compared.
    """
    early = F.col("load_date") <= F.lit(cutoff).cast("date")
    builds = F.explode(F.when(early, F.array(F.lit(BEFORE), F.lit(AFTER))).otherwise(F.array(F.lit(AFTER))))
    p = Pipeline(feeds.map_feeds(lambda _, df: df.withColumn(BUILD, builds)), settings, by=(BUILD,))
    p.latest_events = _latest_events_by_build(feeds.attribution_events, early)
    report = stored(p.report_unsorted, "report_diff")
    before, after = (report.where(F.col(BUILD) == side).drop(BUILD) for side in (BEFORE, AFTER))
    return bag_difference(before, after, "side")


def freshness_history(feeds: Feeds, first_day: date, last_day: date) -> DataFrame:
    """Each feed's freshness status as it stood at the end of every day (UTC).

    A row is known at the end of day D when its load time is before the
    next midnight; the newest data time per load day is folded into a
    running maximum over the calendar, so each feed is read once.
    """
    spark = feeds.account_channel_map.sparkSession
    parts = []
    for name, df in feeds.feeds().items():
        spec = FEEDS[name]
        known_day = F.date_from_unix_date(F.floor(F.col("load_epoch") / F.lit(86400)).cast("int"))
        per_day = df.groupBy(known_day.alias("__known")).agg(F.max(freshness_column(name, df)).alias("__newest"))
        calendar = spark.range(1).select(
            F.lit(name).alias("feed"),
            F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("as_of_date"),
        )
        first_seen = per_day.select(
            F.when(F.col("__known") < F.lit(first_day), F.lit(first_day)).otherwise(F.col("__known")).alias("__known"),
            "__newest",
        ).groupBy("__known").agg(F.max("__newest").alias("__newest"))
        joined = calendar.join(first_seen, calendar["as_of_date"] == first_seen["__known"], "left")
        running = Window.partitionBy("feed").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
        with_newest = joined.select("feed", "as_of_date", F.max("__newest").over(running).alias("newest_at"))
        as_of_us = (F.unix_date("as_of_date").cast("bigint") * F.lit(86400) + F.lit(86399)) * F.lit(1_000_000)
        age = age_micros(as_of_us, F.col("newest_at"))
        parts.append(
            with_newest.select(
                "feed", "as_of_date", "newest_at", whole_seconds(age).alias("age_seconds"),
                freshness_status(age, spec.warn_after, spec.error_after).alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
