"""Landing-zone readers and the raw zone, on load folders written by the test."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acqlens.config import DEFAULT
from acqlens.plans.pipeline import Pipeline
from acqlens.sources import landing
from acqlens.sources.schemas import FEEDS
from tests.golden import EXPECTED_REPORT, ROWS, golden_feeds
from tests.helpers import bag_diff, norm, same_bag


def _csv_value(v):
    if v is None:
        return ""
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def _write_landing(root: str) -> str:
    """Write the golden rows as landing loads: one folder per (load_date, load_epoch)."""
    for name, rows in ROWS.items():
        if name == "account_channel_map":
            continue
        spec = FEEDS[name]
        payload = [f.name for f in spec.payload_schema.fields]
        by_load = {}
        for row in rows:
            values = row[: len(payload)]
            by_load.setdefault((row[-3], row[-2]), []).append(values)
        for (load_date, epoch), values in by_load.items():
            folder = f"{spec.folder(root)}/load_date={load_date.isoformat()}/load_epoch={epoch}"
            os.makedirs(folder, exist_ok=True)
            if spec.file_format == "csv":
                lines = [",".join(payload)] + [",".join(_csv_value(v) for v in vals) for vals in values]
                with open(f"{folder}/{name}-000.csv", "w") as fh:
                    fh.write("\n".join(lines) + "\n")
            else:
                with open(f"{folder}/{name}-000.json", "w") as fh:
                    for vals in values:
                        rec = {}
                        for field, v in zip(payload, vals):
                            if field == "campaign":
                                v = {"id": v[0], "name": v[1]}
                            elif field == "metrics":
                                v = {"spend_usd": str(v[0])}
                            elif v is not None and not isinstance(v, (str, int)):
                                v = _csv_value(v)
                            rec[field] = v
                        fh.write(json.dumps(rec) + "\n")
    lookup = f"{root}/account_channel_map.csv"
    with open(lookup, "w") as fh:
        fh.write("account_id,channel,platform\n")
        for r in ROWS["account_channel_map"]:
            fh.write(",".join(r) + "\n")
    return lookup


@pytest.fixture(scope="module")
def landing_root():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lookup = _write_landing(root)
    return root, lookup


def test_report_from_landing_files(spark, landing_root):
    root, lookup = landing_root
    feeds = landing.read_landing(spark, root, lookup)
    report = Pipeline(feeds, DEFAULT).marketing_performance_daily.collect()
    assert [tuple(norm(v) for v in r) for r in report] == [tuple(norm(v) for v in r) for r in EXPECTED_REPORT]


def test_partition_columns_and_lineage(spark, landing_root):
    root, _ = landing_root
    google = landing.read_landing_feed(spark, root, FEEDS["google_ads_spend"])
    rows = google.select("load_date", "load_epoch", "data_source", "cost_micros").orderBy("load_epoch").collect()
    assert [r.load_epoch for r in rows] == [1775200000, 1775290000]
    assert all(r.data_source.endswith("google_ads_spend-000.csv") and "load_epoch=" in r.data_source for r in rows)
    assert dict(google.dtypes)["campaign_id"] == "string"


def test_ids_stay_text(spark, landing_root):
    root, _ = landing_root
    events = landing.read_landing_feed(spark, root, FEEDS["attribution_events"])
    assert dict(events.dtypes)["campaign_id"] == "string"
    assert events.where(F.col("campaign_id") == "tiktok_201.0 ").count() == 1


def test_malformed_value_fails_instead_of_nulling(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spec = FEEDS["forex_rates"]
    folder = f"{spec.folder(root)}/load_date=2026-04-01/load_epoch=1"
    os.makedirs(folder)
    with open(f"{folder}/forex_rates-000.csv", "w") as fh:
        fh.write("date,currency,usd_rate\n2026-04-01,EUR,not-a-rate\n")
    with pytest.raises(Exception):
        landing.read_landing_feed(spark, root, spec).collect()


def test_raw_zone_appends_each_load_once(spark):
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds = golden_feeds(spark)
    first = landing.land_tables(feeds, raw, register=False)
    counts = {n: df.count() for n, df in first.feeds().items()}
    again = landing.land_tables(feeds, raw, register=False)
    assert {n: df.count() for n, df in again.feeds().items()} == counts
    assert os.path.isdir(f"{raw}/google_ads_spend/load_date=2026-04-04")
    summary = {(r.feed, r.load_epoch): r.row_count for r in landing.load_summary(again).collect()}
    assert summary[("google_ads_spend", 1775290000)] == 1
    assert summary[("attribution_events", 1775200000)] == 10


def test_late_file_of_a_landed_load_is_taken_once(spark):
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rates"
    first = spark.createDataFrame([(1, "2026-04-01", "a.csv")], "load_epoch long, load_date string, data_source string")
    late = first.withColumn("data_source", F.lit("b.csv"))
    for df in (first, first.union(late), first.union(late)):
        landing.land_feed(df, raw)
    assert sorted(r.data_source for r in spark.read.parquet(raw).collect()) == ["a.csv", "b.csv"]


@pytest.mark.parametrize("feed", ["attribution_events", "billing_transactions"])
def test_times_without_an_offset_are_utc(spark, feed):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spec = FEEDS[feed]
    names = [f.name for f in spec.payload_schema.fields]
    time = next(f.name for f in spec.payload_schema.fields if f.dataType.simpleString() == "timestamp")
    folder = f"{spec.folder(root)}/load_date=2026-04-01/load_epoch=1"
    os.makedirs(folder)
    with open(f"{folder}/part", "w") as fh:
        if spec.file_format == "csv":
            fh.write(",".join(names) + "\n" + ",".join("2026-04-01 12:00:00" if n == time else "" for n in names) + "\n")
        else:
            fh.write(json.dumps({time: "2026-04-01 12:00:00"}) + "\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = landing.read_landing_feed(spark, root, spec).select(F.unix_timestamp(time)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == 1775044800


def test_load_day_cut_prunes_raw_zone_partitions(spark):
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = landing.land_tables(golden_feeds(spark), raw, register=False)
    cut = landed.loaded_through("2026-04-03").google_ads_spend
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_date" in plan and "<= 2026-04-03" in plan
    assert cut.count() == 1


def test_written_files_are_read_back_without_loss(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    odd = [None, "", " ", "  a\t", 'say "x", y', "two\nlines", "cr\r\nlf", ",", '"', "\\", "\\\"", "é\u00a0", "1.0", "null"]
    time = dt.datetime(2026, 3, 8, 7, 30, 0, 123456, tzinfo=dt.timezone.utc)
    for feed in ("attribution_events", "billing_transactions", "meta_spend_export", "google_ads_spend"):
        spec = FEEDS[feed]

        def value(kind, text):
            plain = {"date": dt.date(2026, 3, 8), "timestamp": time, "decimal(22,9)": Decimal("-12.345678901"), "bigint": 2**60}
            if kind.typeName() == "struct":
                return tuple(value(f.dataType, text) for f in kind.fields)
            return plain.get(kind.simpleString(), text)

        rows = [
            (*[value(f.dataType, t) for f in spec.payload_schema.fields], dt.date(2026, 3, 9), 7 + i % 2, f"in/{feed}-00{i % 3}.x")
            for i, t in enumerate(odd) if t is not None or feed != "meta_spend_export"
        ]
        df = spark.createDataFrame(rows, spec.schema)
        landing.write_landing_feed(df, root, spec)
        back = landing.read_landing_feed(spark, root, spec)
        assert back.columns == df.columns
        name = F.substring_index("data_source", "/", -1)
        got, want = (t.withColumn("data_source", name).collect() for t in (back, df))
        assert same_bag(got, want), bag_diff(got, want)
