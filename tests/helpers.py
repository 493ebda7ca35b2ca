"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

TABLES = (
    "attribution_events", "billing_transactions", "meta_spend_export", "tiktok_spend_hourly",
    "google_ads_spend", "forex_rates", "platform_daily_totals", "account_channel_map",
    "platform_hourly_totals", "campaign_budgets",
)


def norm(v):
    """A comparable form of one value from Spark or DuckDB."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def bag_diff(left, right, limit: int = 5) -> str:
    a, b = norm_rows(left), norm_rows(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly sql ({sum((b - a).values())}): {only_b}"


def same_bag(left, right) -> bool:
    return norm_rows(left) == norm_rows(right)


def counted(df, spark):
    """df, and a counter of how often its rows are read."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(value):
        reads.add(1)
        return value

    return df.withColumn("user_id", seen.asNondeterministic()("user_id")), reads
