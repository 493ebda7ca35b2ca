"""Jobs without reference SQL, checked against the batch models they must equal."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acqlens import queries
from acqlens.config import DEFAULT
from acqlens.plans import build, history
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds
from tests.helpers import bag_diff, same_bag


@pytest.fixture(scope="module")
def pipe(spark, sf001):
    return Pipeline(Feeds.from_folder(spark, sf001), DEFAULT)


@pytest.mark.parametrize(
    "job, model",
    [
        ("stream_attribution_events", "attribution_events_clean"),
        ("stream_billing_transactions", "billing_transactions_clean"),
        ("stream_tiktok_spend", "tiktok_spend_hourly_latest"),
        ("merge_meta_restatements", "meta_spend_latest"),
        ("build_marketing_mart", "marketing_performance_daily"),
    ],
)
def test_incremental_job_equals_batch_model(job, model, spark, sf001, pipe):
    got = getattr(queries, job)(spark, sf001)
    want = getattr(pipe, model)
    assert got.columns == want.columns
    a, b = got.collect(), want.collect()
    assert same_bag(a, b), bag_diff(a, b)


def test_rerunning_a_stream_changes_nothing(spark, sf001):
    first = queries.stream_tiktok_spend(spark, sf001).collect()
    again = queries.stream_tiktok_spend(spark, sf001).collect()
    assert same_bag(first, again)


def test_replay_last_day_equals_full_build(spark, sf001, pipe):
    replay = queries.replay_loads_daily(spark, sf001).orderBy(F.desc("as_of_load_date")).first()
    totals = pipe.report_unsorted.agg(
        F.sum("spend_usd"), F.sum("installs"), F.sum("trials"), F.sum("purchases"), F.sum("net_revenue")
    ).first()
    assert (replay.spend_usd, replay.installs, replay.trials, replay.purchases, replay.net_revenue) == tuple(totals)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_rebuilding_every_snapshot(spark, data_dir, folder):
    import os

    from acqlens.plans import replay

    feeds = Feeds.from_folder(spark, os.path.join(data_dir, folder))
    fast = {r[0]: tuple(r) for r in replay.replay_loads_daily(feeds, DEFAULT).collect()}
    slow = {r[0]: tuple(r) for r in history.replay_by_snapshots(feeds, DEFAULT).collect()}
    assert set(slow) <= set(fast)
    for day, row in fast.items():
        assert row == slow.get(day, (day, Decimal(0), 0, 0, 0, Decimal(0)))


def test_replay_matches_fresh_builds_on_sampled_days(spark, sf001, pipe):
    replay = {r.as_of_load_date: r for r in queries.replay_loads_daily(spark, sf001).collect()}
    days = sorted(replay)
    for day in (days[0], days[len(days) // 2]):
        fresh = Pipeline(pipe.feeds.loaded_through(day), DEFAULT).report_unsorted.agg(
            F.sum("spend_usd"), F.sum("installs"), F.sum("net_revenue")
        ).first()
        r = replay[day]
        assert (r.spend_usd, r.installs, r.net_revenue) == (fresh[0] or Decimal(0), fresh[1] or 0, fresh[2] or Decimal(0))


def test_reconciliation_history_matches_fresh_build(spark, sf001, pipe):
    hist = queries.reconciliation_history(spark, sf001)
    days = sorted(r[0] for r in hist.select("as_of_load_date").distinct().collect())
    day = days[len(days) // 3]
    fresh = Pipeline(pipe.feeds.loaded_through(day), DEFAULT).spend_reconciliation.groupBy("platform").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("diff_pct") > F.lit(Decimal("0.005"))).alias("over"),
        F.count_if(F.col("diff_pct").isNull()).alias("unchecked"),
        F.sum("diff").cast("decimal(22,9)").alias("diff"),
    )
    got = hist.where(F.col("as_of_load_date") == day).drop("as_of_load_date").collect()
    assert same_bag(got, fresh.collect()), bag_diff(got, fresh.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_history_equals_rebuilding_every_snapshot(spark, data_dir, folder):
    import os

    feeds = Feeds.from_folder(spark, os.path.join(data_dir, folder))
    fast = history.reconciliation_history(feeds, DEFAULT).collect()
    slow = history.reconciliation_history_by_snapshots(feeds, DEFAULT).collect()
    assert same_bag(fast, slow), bag_diff(fast, slow)


def test_mart_data_diff_is_the_bag_difference(spark, sf001, pipe):
    cut = queries.DIFF_CUTOFF
    before = Pipeline(pipe.feeds.loaded_through(cut), DEFAULT).report_unsorted
    after = pipe.report_unsorted
    want = before.exceptAll(after).withColumn("side", F.lit("before_only")).unionByName(
        after.exceptAll(before).withColumn("side", F.lit("after_only"))
    )
    got = history.mart_data_diff(pipe.feeds, DEFAULT, cut)
    assert same_bag(got.collect(), want.collect())


def test_data_tests_count_each_check(spark, sf001, pipe):
    results = {r.test: (r.failures, r.status) for r in build.run_data_tests(pipe).collect()}
    assert len(results) == 11
    for name, df in build.data_tests(pipe).items():
        n = df.count()
        assert results[name] == (n, "pass" if n == 0 else "fail")
    assert results["account_map_account_id_unique"][0] == 1
    assert results["spend_reconciles_within_0_5pct"][1] == "fail"


def test_integrity_check_passes_without_fan_out(spark, sf001, pipe):
    rows = {r.measure: r for r in build.mart_integrity_check(pipe).collect()}
    assert rows["spend_usd"].status == "pass"
    assert set(rows) == {"spend_usd", "installs", "trials", "purchases", "gross_revenue", "refund_amount", "net_revenue"}
    for r in rows.values():
        assert r.difference == r.mart_total - r.upstream_total
