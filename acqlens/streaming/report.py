"""The whole daily report kept current while loads of all feeds arrive.

Every feed is a stream of its own: spend and exchange rates are upserted by
key, events and transactions maintain first touch and the daily facts.  All of
these end in tables with a row for each day and campaign, whose size doesn't
follow that of the events.  The report is put together from them after each
round of loads and compared with the published one.

Only dates that differ are published again, beside a log of the rows that went
and came.  A round counts once its list of dates is written, its last write; a
run that stops earlier changes nothing, and the next one publishes what is
still missing.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.config import MONEY, ORGANIC_KEY, Settings
from acqlens.operators import bag_difference
from acqlens.plans import models, prep
from acqlens.sources.storage import exists
from acqlens.streaming import attribution
from acqlens.streaming.feeds import StreamPaths
from acqlens.streaming.upserts import read_stream, read_table, run, start_upsert

FEEDS = ("meta_spend_export", "google_ads_spend", "tiktok_spend_hourly", "forex_rates", "attribution_events", "billing_transactions")
VERSION = "version"
CHANGE = "change"
REMOVED, ADDED = "removed", "added"


@dataclass(frozen=True)
class Upsert:
    """How a spend or rate feed is upserted: its columns from the landed rows, its key and what orders its versions."""

    columns: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    versions: tuple[str, ...] = ("load_epoch", "data_source")


UPSERTS = {
    "meta_spend_export": Upsert(prep.meta_columns, prep.META_KEY, prep.META_VERSION),
    "google_ads_spend": Upsert(
        lambda raw: raw.select("date", "customer_id", "campaign_id", "campaign_name", "cost_micros", "load_epoch", "data_source"),
        ("date", "campaign_id"),
    ),
    "tiktok_spend_hourly": Upsert(prep.tiktok_columns, ("stat_hour_utc", "campaign_id")),
    "forex_rates": Upsert(lambda raw: raw.select("date", "currency", "usd_rate", "load_epoch", "data_source"), ("date", "currency")),
}


def consume(spark: SparkSession, landed: str, root: str, settings: Settings, files_per_batch: int = 64) -> None:
    """Take in all loads that have arrived under ``landed``, a folder with one table per feed."""
    for name, how in UPSERTS.items():
        paths, source = StreamPaths(f"{root}/{name}"), f"{landed}/{name}"
        stream = how.columns(read_stream(spark, source, spark.read.parquet(source).schema, files_per_batch))
        run(start_upsert(stream, paths.log, paths.checkpoint))
    state = attribution.AttributionState(f"{root}/attribution")
    attribution.run_events(spark, f"{landed}/attribution_events", state, settings, files_per_batch)
    attribution.run_billing(spark, f"{landed}/billing_transactions", state, settings, files_per_batch)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    """Installs, conversions and revenue per day and campaign key."""
    state = attribution.AttributionState(f"{root}/attribution")
    counts, amounts = attribution.EVENT_MEASURES, attribution.REVENUE_MEASURES
    events = attribution.events_daily(spark, state).withColumnRenamed("event_date", "date")
    revenue = attribution.revenue_daily(spark, state).withColumnRenamed("transaction_date", "date")
    return events.unionByName(revenue, allowMissingColumns=True).groupBy(
        "date", F.coalesce("campaign_id", F.lit(ORGANIC_KEY)).alias("campaign_key")
    ).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts], *[F.sum(c).cast(MONEY).alias(c) for c in amounts])


def current_report(spark: SparkSession, root: str, accounts: DataFrame, settings: Settings) -> DataFrame:
    """The daily report of all loads taken in so far."""
    table = {name: read_table(spark, StreamPaths(f"{root}/{name}").log, how.keys, how.versions) for name, how in UPSERTS.items()}
    hourly = prep.tiktok_finish(table["tiktok_spend_hourly"], settings)
    rates = prep.forex_rates_latest(table["forex_rates"])
    tiktok = models.tiktok_spend_usd(prep.tiktok_spend_daily_native(hourly), rates, settings)
    rows = models.spend_rows(table["meta_spend_export"], prep.google_spend_latest(table["google_ads_spend"]), tiktok)
    spend = models.spend_daily(rows, accounts)
    return models.marketing_performance_daily(spend, _facts(spark, root), models.campaign_labels(spend), sort=False)


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The published report: each date as the last round that changed it left it."""
    newest = spark.read.parquet(f"{table}/dates").groupBy(F.col("date").alias("__date")).agg(F.max(VERSION).alias("__newest"))
    rows = spark.read.parquet(f"{table}/rows")
    current = rows["date"].eqNullSafe(newest["__date"]) & (rows[VERSION] == newest["__newest"])
    return rows.join(newest, current, "left_semi").select(*models.REPORT_COLUMNS)


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """The report rows that each round, in the order of ``version``, removed and added; a repeated row is listed repeatedly."""
    published = spark.read.parquet(f"{table}/dates").select(VERSION).distinct()
    return spark.read.parquet(f"{table}/changes").join(published, VERSION, "left_semi")


def publish(report: DataFrame, table: str) -> None:
    """Publish the dates on which ``report`` differs from the published one, and log the difference."""
    spark, version = report.sparkSession, f"{VERSION}={time.time_ns()}"
    before = read_report(spark, table) if exists(spark, f"{table}/dates") else report.limit(0)
    side = F.when(F.col("side") == "before_only", REMOVED).otherwise(ADDED)
    bag_difference(before, report).withColumn(CHANGE, side).drop("side").write.parquet(f"{table}/changes/{version}")
    dates = spark.read.parquet(f"{table}/changes/{version}").select(F.col("date").alias("__date")).distinct()
    if dates.isEmpty():
        return
    report.join(dates, report["date"].eqNullSafe(dates["__date"]), "left_semi").write.parquet(f"{table}/rows/{version}")
    dates.withColumnRenamed("__date", "date").coalesce(1).write.parquet(f"{table}/dates/{version}")


def update_report(spark: SparkSession, landed: str, root: str, accounts: DataFrame, settings: Settings, files_per_batch: int = 64) -> DataFrame:
    """One round: take in what has landed, publish what it changes, and return the published report."""
    consume(spark, landed, root, settings, files_per_batch)
    publish(current_report(spark, root, accounts, settings), f"{root}/report")
    return read_report(spark, f"{root}/report")
