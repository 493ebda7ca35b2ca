"""Version intervals agree with newest-per-key selection at every load-day cut."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acqlens.config import ORGANIC_KEY
from acqlens.operators import keep_latest, newest_as_of
from acqlens.plans import replay
from acqlens.sources.tables import Feeds
from tests.helpers import same_bag


@pytest.mark.parametrize(
    "table, keys, versions",
    [
        ("google_ads_spend", ["date", "campaign_id"], ["load_epoch", "data_source"]),
        ("billing_transactions", ["transaction_id"], ["load_epoch", "data_source"]),
    ],
)
def test_intervals_match_keep_latest(spark, sf001, table, keys, versions):
    raw = Feeds.from_folder(spark, sf001)[table]
    intervals = newest_as_of(raw, keys, versions).cache()
    days = sorted(r[0] for r in raw.select("load_date").distinct().collect())
    cols = [c for c in raw.columns if c != "load_date"]
    for day in (days[0], days[len(days) // 3], days[-1]):
        want = keep_latest(raw.where(F.col("load_date") <= day), keys, versions).select(*cols)
        valid = (F.col("valid_from") <= day) & (F.col("valid_until").isNull() | (F.col("valid_until") > day))
        got = intervals.where(valid).select(*cols)
        assert same_bag(got.collect(), want.collect()), day
    intervals.unpersist()


def _shuffles(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_intervals_move_each_row_once(spark, sf001, capsys):
    raw = Feeds.from_folder(spark, sf001)["billing_transactions"]
    assert _shuffles(newest_as_of(raw, ["transaction_id"], ["load_epoch", "data_source"]), capsys) == 1


def test_rows_of_one_cut_give_one_interval(spark):
    # Made-up rows: k comes twice on the first day, an older version of it on the second, a newer one on the third.
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    rows = [("k", 1, "a", days[0]), ("k", 2, "b", days[0]), ("k", 1, "late", days[1]), ("k", 3, "c", days[2]), (None, 1, "n", days[1])]
    found = newest_as_of(spark.createDataFrame(rows, "key string, version int, value string, load_date date"), ["key"], ["version"])
    assert {(r.key, r.value, r.valid_from, r.valid_until) for r in found.collect()} == {
        ("k", "b", days[0], days[1]), ("k", "b", days[1], days[2]), ("k", "c", days[2], None), (None, "n", days[1], None)
    }
    assert found.count() == 4


def test_first_touch_over_time_lists_only_changes(spark, capsys):
    # Made-up installs of one user: the second comes late but is earlier, and its next version moves it behind the first.
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    at = [dt.datetime(2026, 2, d, 12) for d in range(1, 6)]
    rows = [
        ("u", "install", "i1", at[2], "A", days[0], None), ("u", "install", "i2", at[0], "B", days[1], days[3]),
        ("u", "install", "i2", at[4], "B", days[3], None), ("u", "install", "i3", at[3], "C", days[2], None),
        ("v", "install", "i4", at[0], None, days[0], days[1]),
    ]
    schema = "user_id string, event_type string, event_id string, event_at_utc timestamp, campaign_id string, valid_from date, valid_until date"
    timeline = replay.first_touch_timeline(spark.createDataFrame(rows, schema).withColumn("event_at_local", F.col("event_at_utc")))
    assert _shuffles(timeline, capsys) == 2
    assert {r.user_id: [(s.since, s.until, s.campaign_key) for s in r.spans] for r in timeline.collect()} == {
        "u": [(days[0], days[1], "A"), (days[1], days[3], "B"), (days[3], None, "A")],
        "v": [(days[0], days[1], ORGANIC_KEY)],
    }
