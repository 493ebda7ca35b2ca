"""Declared schemas of the seven feeds and the account lookup.

The landing files are CSV or newline-delimited JSON whose ids look
numeric; letting Spark infer types would read them as doubles, so every
feed has an explicit schema.  Each feed also carries the landing columns
``load_date`` and ``load_epoch`` (from the folder path) and ``data_source``
(the landing file).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import types as T

LANDING_COLUMNS = "load_date DATE, load_epoch BIGINT, data_source STRING"


@dataclass(frozen=True)
class FeedSpec:
    """How one feed lands and how fresh it must be."""

    name: str
    source: str
    feed: str
    grain: str
    file_format: str  # "csv" or "json"
    ddl: str  # payload columns, without the landing columns
    dedup_key: tuple[str, ...]
    freshness_column: str
    warn_after: timedelta
    error_after: timedelta

    @property
    def payload_schema(self) -> T.StructType:
        return T._parse_datatype_string(self.ddl)

    @property
    def schema(self) -> T.StructType:
        return T._parse_datatype_string(f"{self.ddl}, {LANDING_COLUMNS}")

    def folder(self, root: str) -> str:
        """The feed's version folder under a landing root."""
        return f"{root.rstrip('/')}/source={self.source}/feed={self.feed}/type={self.grain}/v=1"


_DAY = timedelta(days=1)
_HOUR = timedelta(hours=1)

FEEDS: dict[str, FeedSpec] = {
    spec.name: spec
    for spec in (
        FeedSpec(
            "meta_spend_export", "meta", "spend", "daily", "json",
            "date DATE, account_id STRING, campaign STRUCT<id: STRING, name: STRING>, "
            "metrics STRUCT<spend_usd: DECIMAL(22,9)>, export_ts TIMESTAMP",
            ("date", "campaign.id"), "date", _DAY, 2 * _DAY,
        ),
        FeedSpec(
            "tiktok_spend_hourly", "tiktok", "spend", "hourly", "csv",
            "stat_hour_utc TIMESTAMP, account_id STRING, campaign_id STRING, campaign_name STRING, "
            "currency STRING, spend DECIMAL(22,9)",
            ("stat_hour_utc", "campaign_id"), "stat_hour_utc", _HOUR, 2 * _HOUR,
        ),
        FeedSpec(
            "google_ads_spend", "google", "spend", "daily", "csv",
            "date DATE, customer_id STRING, campaign_id STRING, campaign_name STRING, cost_micros BIGINT",
            ("date", "campaign_id"), "date", _DAY, 2 * _DAY,
        ),
        FeedSpec(
            "attribution_events", "measurement_partner", "events", "event", "csv",
            "event_id STRING, user_id STRING, event_type STRING, platform STRING, "
            "event_time_utc TIMESTAMP, received_at_utc TIMESTAMP, campaign_id STRING, country STRING",
            ("event_id",), "received_at_utc", _HOUR, 2 * _HOUR,
        ),
        FeedSpec(
            "billing_transactions", "billing_partner", "transactions", "transaction", "json",
            "transaction_id STRING, user_id STRING, type STRING, amount_usd DECIMAL(22,9), "
            "created_at_utc TIMESTAMP, original_transaction_id STRING",
            ("transaction_id",), "created_at_utc", _HOUR, 2 * _HOUR,
        ),
        FeedSpec(
            "forex_rates", "forex_partner", "rates", "daily", "csv",
            "date DATE, currency STRING, usd_rate DECIMAL(15,9)",
            ("date", "currency"), "date", _DAY, 2 * _DAY,
        ),
        FeedSpec(
            "platform_daily_totals", "platform", "totals", "daily", "csv",
            "date DATE, platform STRING, spend_usd DECIMAL(22,9)",
            ("date", "platform"), "date", _DAY, 2 * _DAY,
        ),
    )
}

FEED_NAMES: tuple[str, ...] = tuple(FEEDS)

ACCOUNT_MAP = "account_channel_map"
ACCOUNT_MAP_DDL = "account_id STRING, channel STRING, platform STRING"



def declared_schemas() -> dict[str, T.StructType]:
    """Declared schema of every table, landing columns included."""
    return {
        **{name: spec.schema for name, spec in FEEDS.items()},
        ACCOUNT_MAP: T._parse_datatype_string(ACCOUNT_MAP_DDL),
    }
