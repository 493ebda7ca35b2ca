"""Distinct buyers over any range of days, from stored daily sketches.

Buyers of several days can't be added up, because a user who buys twice counts
once.  Each day's buyers are therefore kept as a HyperLogLog sketch of at most
a few kilobytes, and the sketches of a range are merged.  So the events are
read once, whatever ranges are asked for later.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.plans.models import attribute, user_conversions_daily

#: Sketches of 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def daily_buyers(events: DataFrame, ft: DataFrame) -> DataFrame:
    """Purchases and the sketch of their users, per day and first-touch campaign."""
    bought = attribute(user_conversions_daily(events).where(F.col("purchases") > 0), ft)
    return bought.groupBy(F.col("day").alias("event_date"), "campaign_id").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        # Hashed first, because sketches leave out empty texts.
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("buyers"),
    )


def store_daily_buyers(summaries: DataFrame, table: str) -> DataFrame:
    """Write the summaries as a new version under ``table`` and read them back; earlier versions stay."""
    version = f"{table}/version={time.time_ns()}"
    summaries.write.parquet(version)
    return summaries.sparkSession.read.parquet(version)


def _merged(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"),
    )


def buyers_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Purchases and estimated distinct buyers per campaign from ``first`` to ``last``, both included."""
    return _merged(summaries.where(F.col("event_date").between(F.lit(first), F.lit(last))), ["campaign_id"])


def rolling_buyers(summaries: DataFrame, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Purchases and estimated distinct buyers of the windows that end on each day, per campaign.

    Every calendar day up to the last one with a purchase ends a window of each length.
    """
    last = summaries.agg(F.max("event_date")).scalar()
    length = F.explode(F.array(*[F.lit(n) for n in windows])).alias("window_days")
    ends = F.sequence("event_date", F.least(F.date_add("event_date", F.col("window_days") - 1), last))
    spread = summaries.select("*", length).select("campaign_id", "purchases", "buyers", "window_days", F.explode(ends).alias("window_end"))
    return _merged(spread, ["window_end", "window_days", "campaign_id"]).select(
        "window_end", "window_days", "campaign_id", "purchases", "buyers"
    )
