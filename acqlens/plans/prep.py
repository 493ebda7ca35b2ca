"""Prep layer: one typed, deduplicated model per feed.

Every feed can deliver a key several times (reloads, restatements,
resends, exact copies).  Each model keeps the newest version of each key;
a key missing from a newer load survives from an older one.  Ties on the
version go to the later load, then the later landing file.

Every model takes ``by``: extra key columns carried through unchanged.
With ``by=()`` a model describes one build; with a snapshot column (see
``Feeds.as_of_each_load``) one plan computes many builds side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.config import MONEY, RATE, Settings
from acqlens.functions import clean_campaign_id, from_micros, to_local
from acqlens.operators import keep_latest


def meta_columns(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Meta export rows flattened and typed."""
    return raw.select(
        *by,
        F.col("date").alias("spend_date"),
        F.col("account_id").cast("string").alias("account_id"),
        F.col("campaign.id").cast("string").alias("campaign_id"),
        F.col("campaign.name").cast("string").alias("campaign_name"),
        F.col("metrics.spend_usd").cast(MONEY).alias("spend_usd"),
        F.col("export_ts").alias("exported_at"),
        "load_epoch",
        "data_source",
    )


META_KEY = ("spend_date", "campaign_id")
META_VERSION = ("exported_at", "load_epoch", "data_source")


def meta_spend_latest(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Meta daily spend: newest export per (day, campaign id).

    The account is not part of the key; the campaign id is taken as sent.
    """
    kept = keep_latest(meta_columns(raw, by), [*by, *META_KEY], list(META_VERSION))
    return kept.drop("load_epoch")


def google_spend_latest(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Google Ads daily cost in USD: newest load per (day, campaign id)."""
    slim = raw.select(
        *by,
        F.col("date").alias("spend_date"),
        F.col("customer_id").cast("string").alias("account_id"),
        F.col("campaign_id").cast("string").alias("campaign_id"),
        F.col("campaign_name").cast("string").alias("campaign_name"),
        "cost_micros",
        "load_epoch",
        "data_source",
    )
    kept = keep_latest(slim, [*by, "spend_date", "campaign_id"], ["load_epoch", "data_source"])
    return kept.select(
        *by, "spend_date", "account_id", "campaign_id", "campaign_name",
        from_micros("cost_micros").alias("spend_usd"),
        "data_source",
    )


def tiktok_columns(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The TikTok columns the models use, typed."""
    return raw.select(
        *by, "stat_hour_utc", "account_id", "campaign_id", "campaign_name", "currency",
        F.col("spend").cast(MONEY).alias("spend_native"),
        "load_epoch", "data_source",
    )


def tiktok_finish(kept: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """Shape kept TikTok rows: add the local hour, drop the load column."""
    return kept.select(
        *by,
        "stat_hour_utc",
        to_local("stat_hour_utc", settings.report_timezone).alias("stat_hour_local"),
        "account_id", "campaign_id", "campaign_name", "currency", "spend_native", "data_source",
    )


def tiktok_spend_hourly_latest(raw: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """TikTok hourly spend in account currency: newest load per (UTC hour, campaign).

    Deduplication uses the UTC hour; on the autumn clock change two UTC
    hours share a local hour and stay separate rows.
    """
    kept = keep_latest(tiktok_columns(raw, by), [*by, "stat_hour_utc", "campaign_id"], ["load_epoch", "data_source"])
    return tiktok_finish(kept, settings, by)


def tiktok_spend_daily_native(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """TikTok spend per report-zone day, account, campaign and currency.

    Still in account currency.  The name is the greatest of the day's names
    (code-point order), not the newest.  Daylight-saving days hold 23 or 25
    hours.
    """
    return (
        hourly.groupBy(
            *by, F.to_date("stat_hour_local").alias("spend_date"), "account_id", "campaign_id", "currency"
        )
        .agg(
            F.max("campaign_name").alias("campaign_name"),
            F.sum("spend_native").cast(MONEY).alias("spend_native"),
            F.max("data_source").alias("data_source"),
        )
    )


def forex_rates_latest(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily USD-per-unit exchange rates: newest load per (day, currency)."""
    slim = raw.select(
        *by,
        F.col("date").alias("rate_date"),
        "currency",
        F.col("usd_rate").cast(RATE).alias("usd_rate"),
        "load_epoch",
        "data_source",
    )
    kept = keep_latest(slim, [*by, "rate_date", "currency"], ["load_epoch", "data_source"])
    return kept.drop("load_epoch")


def platform_totals_latest(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each platform's own daily spend total: newest load per (day, platform)."""
    slim = raw.select(
        *by,
        F.col("date").alias("spend_date"),
        "platform",
        F.col("spend_usd").cast(MONEY).alias("spend_usd"),
        "load_epoch",
        "data_source",
    )
    kept = keep_latest(slim, [*by, "spend_date", "platform"], ["load_epoch", "data_source"])
    return kept.drop("load_epoch")


EVENT_COLUMNS = (
    "event_id", "user_id", "event_type", "platform", "event_time_utc",
    "received_at_utc", "campaign_id", "country", "load_epoch", "data_source",
)


def latest_events(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Raw event rows that win deduplication: newest receipt per event id."""
    slim = raw.select(*by, *EVENT_COLUMNS)
    return keep_latest(slim, [*by, "event_id"], ["received_at_utc", "load_epoch", "data_source"])


def clean_events(latest: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """Type and clean the kept event rows (see :func:`attribution_events_clean`)."""
    return latest.select(
        *by,
        "event_id",
        "user_id",
        "event_type",
        "platform",
        F.col("event_time_utc").alias("event_at_utc"),
        to_local("event_time_utc", settings.report_timezone).alias("event_at_local"),
        "received_at_utc",
        clean_campaign_id("campaign_id").alias("campaign_id"),
        "country",
        "data_source",
    )


def attribution_events_clean(raw: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """Attribution events: newest receipt per event id, local time, clean ids.

    The campaign id of the kept row is trimmed of white space, stripped of
    one platform prefix and one trailing ``.0``; empty becomes NULL
    (organic).
    """
    return clean_events(latest_events(raw, by), settings, by)


def billing_columns(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The billing columns the models use, typed."""
    return raw.select(
        *by, "transaction_id", "user_id", "type",
        F.col("amount_usd").cast(MONEY).alias("amount_usd"),
        "created_at_utc", "original_transaction_id", "load_epoch", "data_source",
    )


def billing_finish(kept: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """Shape kept billing rows: add local time, drop the load column."""
    return kept.select(
        *by, "transaction_id", "user_id", "type", "amount_usd", "created_at_utc",
        to_local("created_at_utc", settings.report_timezone).alias("created_at_local"),
        "original_transaction_id", "data_source",
    )


def billing_transactions_clean(raw: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """Billing transactions: newest load per transaction id, with local time.

    Amounts keep their sign as sent (refunds negative).
    """
    kept = keep_latest(billing_columns(raw, by), [*by, "transaction_id"], ["load_epoch", "data_source"])
    return billing_finish(kept, settings, by)
