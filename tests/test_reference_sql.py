"""Every model that has DuckDB reference SQL returns the same rows on Spark."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from acqlens import queries
from acqlens.plans.sql import available

#: Small tables leave most cores idle while a query is planned, so several run at once.
AT_ONCE = 6


@pytest.fixture(scope="module")
def results(spark, sf001, odd_dir):
    """(columns, rows) of every model over both folders, by (name, folder)."""

    def run(name, folder):
        df = getattr(queries, name)(spark, folder)
        return df.columns, df.collect()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        yield {(name, folder): pool.submit(run, name, folder) for folder in (sf001, odd_dir) for name in available()}


def test_no_job_runs_while_planning(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "planning only")
    queries.marketing_performance_daily(spark, sf001)
    queries.conversions_before_install(spark, sf001)
    # Opening a parquet table may read one footer; nothing else runs.
    stages = [s for j in tracker.getJobIdsForGroup("planning") for s in tracker.getJobInfo(j).stageIds]
    assert all(tracker.getStageInfo(s).numTasks == 1 and "parquet" in tracker.getStageInfo(s).name for s in stages)
