"""Refresh a window of the published daily report.

Nothing published is ever overwritten.  A publication writes its rows as a new version and then one line that says
which dates the version stands for; a date's rows are those of the newest version that covers it.  So a date that lost
all its rows is empty after a refresh, and a run that stops before its line is written changes nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.plans.models import REPORT_COLUMNS, marketing_performance_daily
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.storage import exists

VERSION = "version"
WINDOW_SCHEMA = f"first_date date, last_date date, {VERSION} bigint"


def is_published(spark: SparkSession, table_path: str) -> bool:
    return exists(spark, f"{table_path}/windows")


def _publish(rows: DataFrame, table_path: str, first: date | None, last: date | None) -> None:
    spark = rows.sparkSession
    parts = [f"{table_path}/rows", f"{table_path}/windows"]
    used = [spark.read.parquet(p).agg(F.max(VERSION)).first()[0] for p in parts if exists(spark, p)]
    version = max((v for v in used if v is not None), default=0) + 1
    rows.withColumn(VERSION, F.lit(version).cast("bigint")).write.mode("append").partitionBy(VERSION, "date").parquet(parts[0])
    spark.createDataFrame([(first, last, version)], WINDOW_SCHEMA).coalesce(1).write.mode("append").parquet(parts[1])


def publish_report(p: Pipeline, table_path: str) -> None:
    """Publish the whole daily report; it takes the place of everything published before."""
    _publish(p.report_unsorted, table_path, None, None)


def read_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The published report as it stands now."""
    windows = spark.read.parquet(f"{table_path}/windows")
    whole = windows.where(F.col("first_date").isNull()).agg(F.max(VERSION)).first()[0] or 0
    refreshed = (
        windows.where(F.col("first_date").isNotNull() & (F.col(VERSION) > whole))
        .select(F.explode(F.sequence("first_date", "last_date")).alias("__date"), VERSION)
        .groupBy("__date").agg(F.max(VERSION).alias("__newest"))
    )
    rows = spark.read.parquet(f"{table_path}/rows").where(F.col(VERSION) >= whole)
    current = rows.join(refreshed, rows["date"] == refreshed["__date"], "left")
    return current.where(F.col(VERSION) == F.coalesce("__newest", F.lit(whole))).select(*REPORT_COLUMNS)


def refresh_mart_incremental(
    p: Pipeline, table_path: str, start: date | None, end: date | None, lookback_days: int = 0
) -> DataFrame:
    """Rebuild the report for ``start - lookback_days`` … ``end`` and republish only those dates.

    First touch and campaign labels still come from the whole history, so
    a late, earlier install re-attributes a user's older days correctly.
    Other dates stay as they were, and rerunning the same window gives the
    same table.  Returns the window's rows as now published.
    """
    if start is None or end is None:
        raise ValueError("refresh needs both start and end dates")
    if lookback_days < 0:
        raise ValueError("lookback_days must be >= 0")
    if start > end:
        raise ValueError("start must not be after end")
    first = start - timedelta(days=lookback_days)
    lo, hi = F.lit(first), F.lit(end)
    spend = p.spend_daily.where(F.col("spend_date").between(lo, hi))
    facts = p.daily_facts.where(F.col("date").between(lo, hi))
    _publish(marketing_performance_daily(spend, facts, p.campaign_labels, sort=False), table_path, first, end)
    published = read_report(p.feeds.spark, table_path)
    return published.where(F.col("date").between(lo, hi)).orderBy("date", "channel", "campaign_id")
