"""Column helpers on edge cases."""

from datetime import datetime, timezone
from decimal import Decimal as D


from acqlens.functions import clean_campaign_id, hour_start_utc, safe_ratio, to_local


def test_campaign_id_cleaning(spark):
    # Raw ids as the measurement partner writes them (made up for the test).
    cases = [
        (" meta_123.0 ", "123"), ("tiktok_201.0\t", "201"), ("  ", None), ("", None), (None, None),
        ("Meta_5", "Meta_5"), ("7.0.0", "7.0"), ("google_meta_9", "meta_9"), (" google_42 ", "42"),
        ("2000000000.0 ", "2000000000"), ("meta_", None),
    ]
    df = spark.createDataFrame([(raw,) for raw, _ in cases], "raw string")
    got = [r[0] for r in df.select(clean_campaign_id("raw")).collect()]
    assert got == [want for _, want in cases]


def test_local_time_follows_dst_whatever_the_session_zone(spark):
    instants = [
        datetime(2026, 3, 8, 6, 30, tzinfo=timezone.utc), datetime(2026, 3, 8, 7, 30, tzinfo=timezone.utc),
        datetime(2026, 11, 1, 5, 30, tzinfo=timezone.utc), datetime(2026, 11, 1, 6, 30, tzinfo=timezone.utc),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = [r[0] for r in df.select(to_local("ts", "America/New_York")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 3, 30),
        datetime(2026, 11, 1, 1, 30), datetime(2026, 11, 1, 1, 30),
    ]


def test_hour_start_is_utc(spark):
    df = spark.createDataFrame([(datetime(2026, 4, 1, 10, 59, 59, tzinfo=timezone.utc),)], "ts timestamp")
    assert df.select(hour_start_utc("ts")).first()[0] == datetime(2026, 4, 1, 10, 0, 0)


def test_safe_ratio_rounds_half_away_and_nulls_zero(spark):
    df = spark.createDataFrame(
        [(D("1"), D("3")), (D("-0.000000001"), D("2")), (D("1"), D("0")), (D("5"), None)],
        "a decimal(22,9), b decimal(22,9)",
    )
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert got == [D("0.333333333"), D("-0.000000001"), None, None]
