"""In-place refresh of a date window of the published report."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from acqlens.config import DEFAULT
from acqlens.plans import incremental
from acqlens.plans.models import REPORT_COLUMNS
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds
from tests.helpers import same_bag


@pytest.fixture(scope="module")
def pipe(spark, sf001):
    return Pipeline(Feeds.from_folder(spark, sf001), DEFAULT)


def test_refresh_replaces_only_the_window(spark, pipe):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    incremental.publish_report(pipe, table)
    outside_before = incremental.read_report(spark, table).where(F.col("date") < date(2026, 4, 27)).select(*REPORT_COLUMNS).collect()
    got = incremental.refresh_mart_incremental(pipe, table, date(2026, 5, 1), date(2026, 5, 10), 4)
    want = pipe.report_unsorted.where(F.col("date").between(date(2026, 4, 27), date(2026, 5, 10)))
    assert same_bag(got.collect(), want.collect())
    outside_after = incremental.read_report(spark, table).where(F.col("date") < date(2026, 4, 27)).select(*REPORT_COLUMNS).collect()
    assert same_bag(outside_before, outside_after)
    again = incremental.refresh_mart_incremental(pipe, table, date(2026, 5, 1), date(2026, 5, 10), 4)
    assert same_bag(again.collect(), got.collect())
    assert incremental.read_report(spark, table).count() == pipe.report_unsorted.count()


def test_a_date_that_lost_its_rows_is_empty_after_a_refresh(spark, pipe):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    incremental.publish_report(pipe, table)
    gone = date(2026, 5, 6)
    later = Pipeline(pipe.feeds, DEFAULT)
    later.spend_daily = pipe.spend_daily.where(F.col("spend_date") != gone)
    later.daily_facts = pipe.daily_facts.where(F.col("date") != gone)
    got = incremental.refresh_mart_incremental(later, table, date(2026, 5, 5), date(2026, 5, 7))
    assert {r.date for r in got.collect()} == {date(2026, 5, 5), date(2026, 5, 7)}
    want = pipe.report_unsorted.where(F.col("date") != gone)
    assert same_bag(incremental.read_report(spark, table).collect(), want.collect())


def test_refresh_fails_before_writing_without_bounds(pipe):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/never"
    with pytest.raises(ValueError):
        incremental.refresh_mart_incremental(pipe, table, None, date(2026, 5, 10), 0)
    with pytest.raises(ValueError):
        incremental.refresh_mart_incremental(pipe, table, date(2026, 5, 1), None, 0)
