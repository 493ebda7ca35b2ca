"""A hand-worked example covering the report's main rules.

All rows are made up for the tests.  Dates are in 2026, times UTC; New
York is UTC-4 on both days.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal as D

from acqlens.sources.tables import Feeds


def ts(month: int, day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2026, month, day, hour, minute, tzinfo=timezone.utc)


L1 = (date(2026, 4, 3), 1775200000, "load1")
L2 = (date(2026, 4, 4), 1775290000, "load2")

SCHEMAS = {
    "meta_spend_export": "date date, account_id string, campaign struct<id: string, name: string>, "
    "metrics struct<spend_usd: decimal(22,9)>, export_ts timestamp, load_date date, load_epoch bigint, data_source string",
    "tiktok_spend_hourly": "stat_hour_utc timestamp, account_id string, campaign_id string, campaign_name string, "
    "currency string, spend decimal(22,9), load_date date, load_epoch bigint, data_source string",
    "google_ads_spend": "date date, customer_id string, campaign_id string, campaign_name string, cost_micros bigint, "
    "load_date date, load_epoch bigint, data_source string",
    "attribution_events": "event_id string, user_id string, event_type string, platform string, event_time_utc timestamp, "
    "received_at_utc timestamp, campaign_id string, country string, load_date date, load_epoch bigint, data_source string",
    "billing_transactions": "transaction_id string, user_id string, type string, amount_usd decimal(22,9), "
    "created_at_utc timestamp, original_transaction_id string, load_date date, load_epoch bigint, data_source string",
    "forex_rates": "date date, currency string, usd_rate decimal(15,9), load_date date, load_epoch bigint, data_source string",
    "platform_daily_totals": "date date, platform string, spend_usd decimal(22,9), load_date date, load_epoch bigint, data_source string",
    "account_channel_map": "account_id string, channel string, platform string",
}


def _ev(eid, user, kind, t, campaign, received=None):
    return (eid, user, kind, "ios", t, received or t, campaign, "US", *L1)


ROWS = {
    "meta_spend_export": [
        (date(2026, 4, 1), "m1", ("101", "Broad"), (D("90.00"),), ts(4, 2, 6), *L1),
        (date(2026, 4, 1), "m1", ("101", "Broad"), (D("100.00"),), ts(4, 3, 6), *L2),
        (date(2026, 4, 2), "m1", ("101", "Broad v2"), (D("60.00"),), ts(4, 3, 6), *L2),
    ],
    "tiktok_spend_hourly": [
        (ts(4, 1, 12), "t1", "201", "EU", "EUR", D("10.00"), *L1),
        (ts(4, 2, 3), "t1", "201", "EU", "EUR", D("20.00"), *L1),
        (ts(4, 2, 4), "t1", "201", "EU", "EUR", D("5.00"), *L1),
    ],
    "google_ads_spend": [
        (date(2026, 4, 1), "g1", "301", "Search", 40_000_000, *L1),
        (date(2026, 4, 1), "g1", "301", "Search", 45_500_000, *L2),
    ],
    "attribution_events": [
        _ev("e1", "u1", "install", ts(4, 1, 14), "meta_101"),
        _ev("e1", "u1", "install", ts(4, 1, 14), "meta_101", received=ts(4, 1, 15)),
        _ev("e2", "u1", "install", ts(4, 2, 14), "301"),
        _ev("e3", "u1", "trial_start", ts(4, 1, 15), ""),
        _ev("e4", "u1", "purchase", ts(4, 2, 15), "301"),
        _ev("e5", "u2", "install", ts(4, 2, 2), ""),
        _ev("e6", "u2", "purchase", ts(4, 2, 16), ""),
        _ev("e7", "u3", "install", ts(4, 1, 18), "tiktok_201.0 "),
        _ev("e8", "u4", "install", ts(4, 2, 18), "999"),
        _ev("e9", "u9", "purchase", ts(4, 2, 19), "101"),
    ],
    "billing_transactions": [
        ("b1", "u1", "charge", D("30.00"), ts(4, 2, 20), None, *L1),
        ("b2", "u1", "refund", D("-6.00"), ts(4, 2, 20), "b1", *L1),
        ("b3", "u2", "charge", D("10.00"), ts(4, 2, 20), None, *L1),
        ("b4", "u9", "charge", D("99.00"), ts(4, 2, 20), None, *L1),
    ],
    "forex_rates": [(date(2026, 4, 1), "EUR", D("1.10"), *L1)],
    "platform_daily_totals": [
        (date(2026, 4, 1), "meta", D("100.00"), *L1),
        (date(2026, 4, 1), "tiktok", D("33.00"), *L1),
        (date(2026, 4, 1), "google", D("45.50"), *L1),
        (date(2026, 4, 2), "tiktok", D("5.60"), *L1),
        (date(2026, 4, 2), "google", D("44.00"), *L1),
    ],
    "account_channel_map": [("m1", "Meta A", "meta"), ("t1", "TikTok EU", "tiktok"), ("g1", "Google", "google")],
}

N = None
EXPECTED_REPORT = [
    (date(2026, 4, 1), "Google", "google", "301", "Search", D("45.5"), 0, 0, 0, D(0), D(0), D(0), N, D(0)),
    (date(2026, 4, 1), "Meta A", "meta", "101", "Broad v2", D(100), 1, 1, 0, D(0), D(0), D(0), N, D(0)),
    (date(2026, 4, 1), "Organic", N, N, N, D(0), 1, 0, 0, D(0), D(0), D(0), N, N),
    (date(2026, 4, 1), "TikTok EU", "tiktok", "201", "EU", D(33), 1, 0, 0, D(0), D(0), D(0), N, D(0)),
    (date(2026, 4, 2), N, N, "999", N, D(0), 1, 0, 0, D(0), D(0), D(0), N, N),
    (date(2026, 4, 2), "Meta A", "meta", "101", "Broad v2", D(60), 0, 0, 1, D(30), D(6), D(24), D(60), D("0.4")),
    (date(2026, 4, 2), "Organic", N, N, N, D(0), 0, 0, 1, D(10), D(0), D(10), D(0), N),
    (date(2026, 4, 2), "TikTok EU", "tiktok", "201", "EU", D(0), 0, 0, 0, D(0), D(0), D(0), N, N),
]


def golden_feeds(spark) -> Feeds:
    return Feeds({name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()})
