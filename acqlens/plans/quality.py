"""Data tests of the build.  Each check returns its violating rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acqlens.config import (
    ACCEPTED_PLATFORMS,
    EVENT_TYPES,
    SPEND_CURRENCIES,
    TRANSACTION_TYPES,
    Settings,
)
from acqlens.functions import date_start_utc
from acqlens.operators import (
    accepted_values,
    age_micros,
    freshness_status,
    not_null,
    orphans,
    repeated_values,
    skew_safe_join,
    whole_seconds,
)
from acqlens.sources.schemas import FEEDS, declared_schemas
from acqlens.sources.tables import Feeds


# Lookup checks
def account_map_nulls(accounts: DataFrame) -> DataFrame:
    """Lookup rows with a NULL account, channel or platform (repeats kept)."""
    return accounts.where(
        F.col("account_id").isNull() | F.col("channel").isNull() | F.col("platform").isNull()
    ).select("account_id", "channel", "platform")


def account_map_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts listed in two or more lookup rows, with their row count."""
    return repeated_values(accounts, "account_id")


def account_map_unknown_platforms(accounts: DataFrame) -> DataFrame:
    """Lookup platforms outside meta, tiktok and google (case-sensitive)."""
    return accepted_values(accounts, "platform", ACCEPTED_PLATFORMS).where(F.col("platform").isNotNull())


# Grain and integrity checks
def first_touch_grain_check(ft: DataFrame) -> DataFrame:
    """Failures of the first-touch grain: NULL users and repeated users."""
    nulls = ft.agg(F.count_if(F.col("user_id").isNull()).cast("bigint").alias("failures"))
    dupes = repeated_values(ft, "user_id").agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return nulls.select(F.lit("user_id_not_null").alias("check_name"), "failures").unionByName(
        dupes.select(F.lit("user_id_unique").alias("check_name"), "failures")
    )


def unmapped_spend_rows(spend: DataFrame) -> DataFrame:
    """Spend rows whose account has no channel in the lookup."""
    return not_null(spend, "channel")


def event_users_without_install(events: DataFrame, ft: DataFrame) -> DataFrame:
    """Clean events of users that never installed (the report drops them)."""
    return orphans(events, "user_id", ft, "user_id").select("event_id", "user_id", "event_type")


def billing_users_without_install(billing: DataFrame, ft: DataFrame) -> DataFrame:
    """Clean transactions of users with no first touch (revenue the report drops)."""
    return orphans(billing, "user_id", ft, "user_id").select("transaction_id", "user_id", "type", "amount_usd")


def spend_grain_violations(spend: DataFrame) -> DataFrame:
    """Campaign-days with more than one spend row; they repeat events in the report."""
    return (
        spend.where(F.col("campaign_id").isNotNull())
        .groupBy("spend_date", "campaign_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("platform").alias("platforms"),
            F.sum("spend_usd").cast("decimal(22,9)").alias("spend_usd"),
        )
        .where(F.col("row_count") > 1)
    )


def orphan_refunds(billing: DataFrame) -> DataFrame:
    """Refunds that point at no known charge (or at nothing)."""
    charges = billing.where(F.col("type") == "charge").select(F.col("transaction_id").alias("__charge_id")).distinct()
    refunds = billing.where(F.col("type") == "refund")
    unmatched = refunds.join(charges, refunds["original_transaction_id"] == charges["__charge_id"], "left_anti")
    return unmatched.select("transaction_id", "user_id", "amount_usd", "original_transaction_id", "created_at_utc")


def conversions_before_install(events: DataFrame, ft: DataFrame) -> DataFrame:
    """Trials and purchases stamped before the user's first install."""
    anchor = ft.select(F.col("user_id").alias("__ft_user"), "first_install_at_utc")
    conv = events.where(F.col("event_type").isin("trial_start", "purchase"))
    joined = skew_safe_join(conv, anchor, [("user_id", "__ft_user")], "inner", spread=["event_id"]).where(
        F.col("first_install_at_utc") > F.col("event_at_utc")
    )
    gap = F.unix_micros("first_install_at_utc") - F.unix_micros("event_at_utc")
    return joined.select(
        "event_id", "user_id", "event_type", "event_at_utc", "first_install_at_utc",
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("seconds_before"),
    )


# Reconciliation
def reconciliation_gate(recon: DataFrame, settings: Settings) -> DataFrame:
    """Platform-days whose relative difference exceeds the tolerance.

    NULL ``diff_pct`` (missing or zero truth) passes: a known blind spot.
    """
    return recon.where(F.col("diff_pct") > F.lit(settings.reconciliation_tolerance))


def reconciliation_summary(recon: DataFrame, settings: Settings) -> DataFrame:
    """Per platform: modelled and true totals, difference and days over tolerance."""
    return recon.groupBy("platform").agg(
        F.sum("spend_ours").cast("decimal(22,9)").alias("spend_ours"),
        F.sum("spend_truth").cast("decimal(22,9)").alias("spend_truth"),
        F.sum("diff").cast("decimal(22,9)").alias("diff"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("diff_pct") > F.lit(settings.reconciliation_tolerance)).cast("bigint").alias("days_over_tolerance"),
    )


# Freshness
def freshness_column(name: str, df: DataFrame) -> F.Column:
    """A feed's data time as an instant; a date counts as its UTC midnight."""
    col = FEEDS[name].freshness_column
    return date_start_utc(col) if isinstance(df.schema[col].dataType, T.DateType) else F.col(col)


def source_freshness(feeds: Feeds, as_of: datetime) -> DataFrame:
    """Age of each feed's newest data time against its warn and error limits.

    Reads the raw feeds only, so it can run before the build.  ``as_of``
    is a UTC instant (naive values are taken as UTC).
    """
    as_of_us = F.lit(_utc_micros(as_of))
    parts = []
    for name, df in feeds.feeds().items():
        spec = FEEDS[name]
        newest = df.agg(F.max(freshness_column(name, df)).alias("newest_at"))
        age = age_micros(as_of_us, F.col("newest_at"))
        parts.append(
            newest.select(
                F.lit(name).alias("feed"),
                "newest_at",
                whole_seconds(age).alias("age_seconds"),
                freshness_status(age, spec.warn_after, spec.error_after).alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _utc_micros(ts: datetime) -> int:
    """Microseconds since the epoch, exactly; a naive value is taken as UTC."""
    aware = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    return (aware - _EPOCH) // timedelta(microseconds=1)


# Domains and contracts
ENUMERATED_COLUMNS = (
    ("attribution_events", "event_type", EVENT_TYPES),
    ("billing_transactions", "type", TRANSACTION_TYPES),
    ("tiktok_spend_hourly", "currency", SPEND_CURRENCIES),
    ("platform_daily_totals", "platform", ACCEPTED_PLATFORMS),
)


def accepted_value_drift(feeds: Feeds) -> DataFrame:
    """Raw values outside the known domains of enumerated columns, NULL included."""
    parts = [
        accepted_values(feeds[table], column, values, include_null=True).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
        for table, column, values in ENUMERATED_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _flatten(schema: T.StructType, prefix: str = "") -> dict[str, str]:
    cols: dict[str, str] = {}
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            cols.update(_flatten(f.dataType, f"{name}."))
        else:
            cols[name] = f.dataType.simpleString()
    return cols


SCHEMA_DRIFT_SCHEMA = "table_name string, column_name string, problem string, expected_type string, actual_type string"


def schema_contract_check(feeds: Feeds) -> DataFrame:
    """Every difference between delivered and declared columns and types.

    Nested fields count as columns named ``parent.field``.  Only the
    schemas are compared; no data is read.
    """
    rows = []
    for table, declared in declared_schemas().items():
        expected = _flatten(declared)
        actual = _flatten(feeds[table].schema)
        for col, typ in expected.items():
            if col not in actual:
                rows.append((table, col, "missing", typ, None))
            elif actual[col] != typ:
                rows.append((table, col, "retyped", typ, actual[col]))
        for col, typ in actual.items():
            if col not in expected:
                rows.append((table, col, "extra", None, typ))
    spark = feeds.account_channel_map.sparkSession
    return spark.createDataFrame(rows, SCHEMA_DRIFT_SCHEMA)
