"""User tables for analysts: the same rows with tokens in place of user ids."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.plans import models
from acqlens.plans.pipeline import Pipeline

_BLOCK = 64  # bytes that SHA-256 reads at once


def keyed_token(c: Column, key: bytes) -> Column:
    """The HMAC-SHA-256 of a text in hexadecimal; NULL stays NULL.

    Equal texts have equal tokens under one key, and nobody can compute or
    check a token without it.
    """
    if not key:
        raise ValueError("a secret key is needed to publish user tokens")
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, c.cast("binary")), 256))), 256)


def publish_pseudonymised(p: Pipeline, key: bytes, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean events and transactions with ``user_token`` in place of ``user_id``.

    Every run writes a new folder under ``target``, so readers of an earlier
    one are not disturbed.  Fails before writing when the key is missing.
    """
    tables = []
    run = f"{target.rstrip('/')}/{uuid.uuid4().hex}"
    token = keyed_token(F.col("user_id"), key)
    for name in ("attribution_events_clean", "billing_transactions_clean"):
        clean = getattr(p, name)
        columns = [token.alias("user_token") if c == "user_id" else F.col(c) for c in clean.columns]
        clean.select(*columns).write.parquet(f"{run}/{name}")
        tables.append(p.feeds.spark.read.parquet(f"{run}/{name}"))
    return tables[0], tables[1]


def token_index(events: DataFrame, billing: DataFrame) -> DataFrame:
    """One row per published event and transaction with its user's token."""
    return events.select(F.lit("event").alias("source"), F.col("event_id").alias("record_id"), "user_token").unionByName(
        billing.select(F.lit("transaction").alias("source"), F.col("transaction_id").alias("record_id"), "user_token")
    )


def report_from_published(p: Pipeline, events: DataFrame, billing: DataFrame) -> DataFrame:
    """The daily report over published events and transactions, with the spend of ``p``."""
    events, billing = (df.withColumnRenamed("user_token", "user_id") for df in (events, billing))
    facts = models.daily_facts(events, billing, models.first_touch(events))
    return models.marketing_performance_daily(p.spend_daily, facts, models.campaign_labels(p.spend_daily))
