"""The streamed report equals the batch report however its loads arrive."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from acqlens.config import DEFAULT
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds
from acqlens.streaming import report
from tests.helpers import bag_diff, norm_rows, same_bag


class Stopped(Exception):
    """The made-up failure that stops a run."""


def test_rounds_in_any_order_end_at_the_batch_report(spark, data_dir, tmp_path, monkeypatch):
    feeds = Feeds.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    landed, root = f"{tmp_path}/landed", f"{tmp_path}/state"
    table = f"{root}/report"
    middle = F.lit("2026-04-10").cast("date")

    def land(rows_of):
        for name in report.FEEDS:
            feeds[name].where(rows_of).coalesce(1).write.mode("append").parquet(f"{landed}/{name}")

    def update():
        return report.update_report(spark, landed, root, feeds.account_channel_map, DEFAULT)

    def expected(rows_of):
        return Pipeline(feeds.map_feeds(lambda _, df: df.where(rows_of)), DEFAULT).report_unsorted.collect()

    land(F.col("load_date") > middle)  # the later loads come first
    got, want = update().collect(), expected(F.col("load_date") > middle)
    assert same_bag(got, want), bag_diff(got, want)

    # The older loads arrive, and the run stops before their changes are published.
    land(F.col("load_date") <= middle)
    with monkeypatch.context() as m:
        m.setattr(report, "publish", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            update()
    assert same_bag(report.read_report(spark, table).collect(), want)
    got, want = update().collect(), expected(F.lit(True))
    assert same_bag(got, want), bag_diff(got, want)

    # Nothing new, or a load read twice, changes no row.
    rounds = report.read_changes(spark, table).select(report.VERSION).distinct().count()
    land(F.col("load_date") == middle)
    assert same_bag(update().collect(), want)
    assert report.read_changes(spark, table).select(report.VERSION).distinct().count() == rounds == 2

    # The log, applied in order to an empty report, gives the published one, and no row goes that wasn't there.
    rows = Counter()
    by_round = {}
    for r in report.read_changes(spark, table).collect():
        by_round.setdefault(r.version, {report.REMOVED: [], report.ADDED: []})[r.change].append(tuple(r[c] for c in got[0].__fields__))
    for _, changes in sorted(by_round.items()):
        gone = norm_rows(changes[report.REMOVED])
        assert gone <= rows
        rows = rows - gone + norm_rows(changes[report.ADDED])
    assert rows == norm_rows(want)


def test_dates_without_a_change_stay_unwritten(spark, tmp_path):
    from tests.golden import golden_feeds

    whole = Pipeline(golden_feeds(spark), DEFAULT).report_unsorted.cache()
    days = sorted({r.date for r in whole.select("date").collect()})
    table = str(tmp_path)
    report.publish(whole, table)
    report.publish(whole.where(F.col("date") != days[0]), table)  # all rows of one date disappear
    assert {r.date for r in report.read_report(spark, table).select("date").collect()} == set(days[1:])
    last = spark.read.parquet(f"{table}/dates").orderBy(F.desc(report.VERSION)).first()
    assert last.date == days[0]
    assert spark.read.parquet(f"{table}/rows").where(F.col(report.VERSION) == last.version).isEmpty()
    whole.unpersist()
