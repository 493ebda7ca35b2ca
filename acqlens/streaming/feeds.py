"""Streaming upserts of the clean feed tables, and the Meta restatement merge."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acqlens.config import Settings
from acqlens.plans import prep
from acqlens.streaming.upserts import compact, read_stream, read_table, run, start_upsert


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its change log, checkpoint and table."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"


def _landed(spark: SparkSession, landed_path: str) -> DataFrame:
    return spark.read.parquet(landed_path)


def stream_attribution_events(spark: SparkSession, landed_path: str, paths: StreamPaths, settings: Settings) -> DataFrame:
    """Upsert arriving events by event id, newest receipt winning; return the clean table."""
    schema = _landed(spark, landed_path).schema
    stream = read_stream(spark, landed_path, schema).select(*prep.EVENT_COLUMNS)
    run(start_upsert(stream, paths.log, paths.checkpoint))
    table = compact(spark, paths.log, ["event_id"], ["received_at_utc", "load_epoch", "data_source"], paths.table)
    return prep.clean_events(table, settings)


def stream_billing_transactions(spark: SparkSession, landed_path: str, paths: StreamPaths, settings: Settings) -> DataFrame:
    """Upsert arriving transactions by id, newest load winning; return the clean table."""
    schema = _landed(spark, landed_path).schema
    stream = prep.billing_columns(read_stream(spark, landed_path, schema))
    run(start_upsert(stream, paths.log, paths.checkpoint))
    table = compact(spark, paths.log, ["transaction_id"], ["load_epoch", "data_source"], paths.table)
    return prep.billing_finish(table, settings)


def stream_tiktok_spend(spark: SparkSession, landed_path: str, paths: StreamPaths, settings: Settings) -> DataFrame:
    """Upsert arriving TikTok hours by (UTC hour, campaign), newest load winning."""
    schema = _landed(spark, landed_path).schema
    stream = prep.tiktok_columns(read_stream(spark, landed_path, schema))
    run(start_upsert(stream, paths.log, paths.checkpoint))
    table = compact(spark, paths.log, ["stat_hour_utc", "campaign_id"], ["load_epoch", "data_source"], paths.table)
    return prep.tiktok_finish(table, settings)


def merge_meta_restatements(spark: SparkSession, landed_path: str, paths: StreamPaths) -> DataFrame:
    """Merge Meta export loads into the Meta spend table by (day, campaign).

    A row replaces the stored one only when its export time is greater, or
    equal with a later load; reapplying a load changes nothing.
    """
    schema = _landed(spark, landed_path).schema
    stream = prep.meta_columns(read_stream(spark, landed_path, schema, files_per_batch=8))
    run(start_upsert(stream, paths.log, paths.checkpoint))
    table = compact(spark, paths.log, prep.META_KEY, prep.META_VERSION, paths.table)
    return table.select(
        "spend_date", "account_id", "campaign_id", "campaign_name", "spend_usd", "exported_at", "data_source"
    )


__all__ = [
    "StreamPaths",
    "merge_meta_restatements",
    "read_table",
    "stream_attribution_events",
    "stream_billing_transactions",
    "stream_tiktok_spend",
]
