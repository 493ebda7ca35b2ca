"""Partial builds, lineage and refund forecasts: what the daily report rests on."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from acqlens import queries
from acqlens.config import DEFAULT
from acqlens.plans import partial_build, refund_forecast, report_lineage
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.schemas import FEEDS
from acqlens.sources.tables import Feeds
from tests.helpers import bag_diff, same_bag

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def pipe(spark, sf001):
    return Pipeline(Feeds.from_folder(spark, sf001), DEFAULT)


def test_late_feeds_by_hand(spark, sf001, pipe, duck):
    deadline = dt.datetime(2026, 5, 12, 5, 30, tzinfo=UTC)
    known = int(deadline.timestamp())
    delivered = defaultdict(set)
    for feed in ("google_ads_spend", "meta_spend_export"):
        for day, in duck.execute(f"SELECT DISTINCT date FROM {feed} WHERE load_epoch <= {known} AND load_date > date").fetchall():
            delivered[day].add(feed)
    new_york = ZoneInfo("America/New_York")
    for hour, epoch in duck.execute(f"SELECT DISTINCT stat_hour_utc, load_epoch FROM tiktok_spend_hourly WHERE load_epoch <= {known}").fetchall():
        day = hour.astimezone(new_york).date()
        if epoch >= dt.datetime.combine(day + dt.timedelta(1), dt.time(), new_york).timestamp():
            delivered[day].add("tiktok_spend_hourly")
    got = partial_build.partial_report(pipe.feeds, deadline).collect()
    assert {r.late_feeds is None for r in got} == {True, False}
    for r in got:
        assert (r.late_feeds or "") == ",".join(sorted(set(partial_build.SPEND_FEEDS) - delivered[r.date]))


def test_partial_build_after_all_loads_is_the_whole_report(pipe):
    got = partial_build.partial_report(pipe.feeds, dt.datetime(2027, 1, 1, tzinfo=UTC)).drop("late_feeds").collect()
    want = pipe.report_unsorted.collect()
    assert same_bag(got, want), bag_diff(got, want)


def test_a_later_deadline_replaces_the_marked_days(spark, data_dir, tmp_path):
    feeds = Feeds.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    early, late = dt.datetime(2026, 5, 12, 5, 30, tzinfo=UTC), dt.datetime(2026, 5, 14, 5, 30, tzinfo=UTC)
    table = str(tmp_path / "report")
    first = partial_build.build_partial_mart(feeds, early, table).collect()
    assert same_bag(partial_build.read_partial_mart(spark, table).collect(), first)
    second = partial_build.build_partial_mart(feeds, late, table).collect()
    partial_build.build_partial_mart(feeds, early, table)  # a repeated early run doesn't bring the gaps back
    assert same_bag(partial_build.read_partial_mart(spark, table).collect(), second) and not same_bag(first, second)
    with pytest.raises(ValueError):
        partial_build.landed_by(feeds, dt.datetime(2026, 5, 12))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lineage_covers_the_report(spark, data_dir, folder):
    p = Pipeline(Feeds.from_folder(spark, os.path.join(data_dir, folder)), DEFAULT)
    rows = report_lineage.report_lineage(p).collect()
    assert {(r.date, r.campaign_id) for r in rows} == {tuple(r) for r in p.report_unsorted.select("date", "campaign_id").collect()}
    events = Counter()
    for r in rows:
        if r.role == "event":
            events[r.date, r.campaign_id] += r.source_rows
    assert events == {(r.event_date, r.campaign_id): r.installs + r.trials + r.purchases for r in p.events_daily.collect()}


def test_a_file_leads_to_the_days_to_refresh(spark):
    from tests.golden import golden_feeds

    p = Pipeline(golden_feeds(spark), DEFAULT)
    lineage = report_lineage.report_lineage(p)
    row = lineage.first()
    days = {tuple(r) for r in report_lineage.affected_days(lineage, row.data_source).collect()}
    assert (row.date, row.campaign_id) in days
    assert report_lineage.affected_days(lineage, "no such file").count() == 0


def test_forecast_ignores_later_loads(spark, sf001, pipe):
    raw, as_of = pipe.feeds.billing_transactions, dt.date(2026, 4, 20)
    got = refund_forecast.forecast_pending_refunds(raw, DEFAULT, as_of).collect()
    want = refund_forecast.forecast_pending_refunds(raw.where(F.col("load_date") <= F.lit(as_of)), DEFAULT, as_of).collect()
    assert got and same_bag(got, want)
    assert all(r.expected_refunds_usd >= 0 for r in got)


def test_forecast_by_hand(spark):
    # Made-up charges of 100 on days 1 to 4; those of days 1 and 2 were refunded by 10 and 30, one and two days later.
    def row(key, kind, amount, day, load, of=None):
        time = dt.datetime(2026, 3, day, 12, tzinfo=UTC)
        return (key, "u", kind, Decimal(amount), time, of, dt.date(2026, 3, load), load, f"load-{load}")

    rows = [row(f"c{d}", "charge", 100, d, d) for d in range(1, 5)]
    rows += [row("r1", "refund", -10, 2, 2, "c1"), row("r2", "refund", -30, 4, 4, "c2"), row("r3", "refund", -99, 4, 4, "unknown")]
    raw = spark.createDataFrame(rows, FEEDS["billing_transactions"].schema)
    got = {r.charge_date.day: r for r in refund_forecast.forecast_pending_refunds(raw, DEFAULT, dt.date(2026, 3, 4)).collect()}
    assert [int(got[d].refunded_usd) for d in range(1, 5)] == [10, 30, 0, 0]
    # After one day 10 of the 300 charged up to day 3 came back, after two days 30 of 200.
    want = {1: 0, 2: 0, 3: 100 * 30 / 200, 4: 100 * (30 / 200 + 10 / 300)}
    assert {d: r.expected_refunds_usd for d, r in got.items()} == pytest.approx(want)
    empty = refund_forecast.forecast_pending_refunds(raw.limit(0), DEFAULT, dt.date(2026, 3, 4))
    assert empty.collect() == []


def test_forecast_comes_close_to_later_refunds(spark, data_dir):
    folder, as_of = os.path.join(data_dir, "sf0.1"), dt.date(2026, 5, 17)
    billing = spark.read.parquet(f"{folder}/billing_transactions.parquet").toPandas()
    first = billing.groupby("transaction_id").load_date.min()
    newest = billing.sort_values(["load_epoch", "data_source"]).drop_duplicates("transaction_id", keep="last").set_index("transaction_id")
    charges = newest[(newest.type == "charge") & (first.reindex(newest.index) <= as_of)]
    refunds = newest[(newest.type == "refund") & (first.reindex(newest.index) > as_of) & newest.original_transaction_id.isin(charges.index)]
    created = charges.created_at_utc
    created = created.dt.tz_localize("UTC") if created.dt.tz is None else created
    day = created.dt.tz_convert("America/New_York").dt.date
    later = (-refunds.amount_usd.astype(float)).groupby(refunds.original_transaction_id.map(day)).sum()
    assert len(refunds) >= 300
    got = queries.forecast_pending_refunds(spark, folder, as_of).toPandas().set_index("charge_date").expected_refunds_usd
    later = later.reindex(got.index).fillna(0.0)
    assert abs(got.sum() / later.sum() - 1) <= 0.3
    assert (got - later).abs().sum() <= 0.6 * later.sum()


def test_any_range_of_days_and_an_empty_user_id(spark, tmp_path):
    from acqlens.plans import rolling_buyers

    # Made-up users: the empty id is a user too, and u buys on two days.
    day = dt.datetime(2026, 3, 5, 12)
    events = spark.createDataFrame(
        [(u, "purchase", day + dt.timedelta(d)) for u, d in [("u", 0), ("u", 2), ("U", 1), ("", 2), (None, 1)]],
        "user_id string, event_type string, event_at_local timestamp_ntz",
    )
    ft = spark.createDataFrame([(u, "A") for u in ("u", "U", "")], "user_id string, first_touch_campaign_id string")
    daily = rolling_buyers.store_daily_buyers(rolling_buyers.daily_buyers(events, ft), str(tmp_path))
    assert [tuple(r) for r in rolling_buyers.buyers_between(daily, dt.date(2026, 3, 5), dt.date(2026, 3, 7)).collect()] == [("A", 4, 3.0)]
    assert [tuple(r) for r in rolling_buyers.buyers_between(daily, dt.date(2026, 3, 6), dt.date(2026, 3, 6)).collect()] == [("A", 1, 1.0)]
