"""The command-line entry point lists and runs jobs."""

import os
import tempfile

from acqlens.__main__ import jobs, main


def test_writes_a_job_result(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "summary")
    assert main(["reconciliation_summary", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_report_zone_of_the_session(spark, data_dir):
    from acqlens import queries
    from acqlens.config import Settings
    from acqlens.plans.pipeline import Pipeline
    from acqlens.sources.tables import Feeds

    folder = os.path.join(data_dir, "sf0.001")
    default = queries.events_daily(spark, folder).collect()
    spark.conf.set("spark.acqlens.reportTimezone", "Asia/Tokyo")
    try:
        found = queries.events_daily(spark, folder).collect()
    finally:
        spark.conf.unset("spark.acqlens.reportTimezone")
    expected = Pipeline(Feeds.from_folder(spark, folder), Settings(report_timezone="Asia/Tokyo")).events_daily.collect()
    assert set(found) == set(expected) != set(default)
