"""The daily report at a deadline, whatever has landed by then.

The report is published without waiting for late spend feeds; the days whose
spend is incomplete name the feeds that are missing.  Each deadline has its own
folder, and readers take the latest one, so a run with a later deadline puts
complete days in the place of the marked ones.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.config import DEFAULT, Settings
from acqlens.functions import date_start_utc, local_date
from acqlens.plans.models import REPORT_COLUMNS
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds

SPEND_FEEDS = ("google_ads_spend", "meta_spend_export", "tiktok_spend_hourly")


def landed_by(feeds: Feeds, deadline: datetime) -> Feeds:
    """Only the rows of loads up to the deadline, which needs a time zone (lookup whole)."""
    if deadline.tzinfo is None:
        raise ValueError("the deadline needs a time zone")
    return feeds.map_feeds(lambda _, df: df.where(F.col("load_epoch") <= F.lit(int(deadline.timestamp()))))


def delivered_dates(feeds: Feeds, settings: Settings) -> DataFrame:
    """(date, feeds): the spend feeds that have delivered each date.

    A daily feed has delivered a date once a later day's load holds it, because
    a load of the same day is only part of it; an hourly feed once a load after
    the date's end in the report zone does.
    """
    def daily(name: str) -> DataFrame:
        return feeds[name].where(F.col("load_date") > F.col("date")).select("date", F.lit(name).alias("feed"))

    day = local_date("stat_hour_utc", settings.report_timezone)
    end = F.to_utc_timestamp(date_start_utc(F.date_add("date", 1)), settings.report_timezone)
    hourly = feeds.tiktok_spend_hourly.select(day.alias("date"), "load_epoch").where(F.col("load_epoch") >= F.unix_seconds(end))
    found = daily("google_ads_spend").unionByName(daily("meta_spend_export")).unionByName(
        hourly.select("date", F.lit("tiktok_spend_hourly").alias("feed"))
    )
    return found.groupBy("date").agg(F.collect_set("feed").alias("feeds"))


def partial_report(feeds: Feeds, deadline: datetime, settings: Settings = DEFAULT) -> DataFrame:
    """The daily report of what had landed by the deadline, with ``late_feeds``: those still missing on a date, else NULL."""
    known = landed_by(feeds, deadline)
    report = Pipeline(known, settings).report_unsorted
    delivered = delivered_dates(known, settings).withColumnRenamed("date", "__date")
    late = F.array_except(F.array(*[F.lit(f) for f in SPEND_FEEDS]), F.coalesce("feeds", F.array().cast("array<string>")))
    return report.join(delivered, report["date"] == delivered["__date"], "left").select(
        *REPORT_COLUMNS, F.when(F.size(late) > 0, F.array_join(late, ",")).alias("late_feeds")
    )


def build_partial_mart(feeds: Feeds, deadline: datetime, table: str, settings: Settings = DEFAULT) -> DataFrame:
    """Publish the report at the deadline under ``table`` and return its rows."""
    version = f"{table}/deadline={int(deadline.timestamp())}/run={time.time_ns()}"
    partial_report(feeds, deadline, settings).write.parquet(version)
    return feeds.spark.read.parquet(version)


def read_partial_mart(spark: SparkSession, table: str) -> DataFrame:
    """The published report of the latest deadline, as its last run left it."""
    rows = spark.read.parquet(table)
    version = F.struct("deadline", "run")
    return rows.where(version == rows.agg(F.max(version)).scalar()).drop("deadline", "run")
