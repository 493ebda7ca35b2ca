"""Laws of the build: reloads, input order and partitioning change no measure."""

import pytest
from pyspark.sql import functions as F

from acqlens.config import DEFAULT
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds
from tests.helpers import same_bag

MEASURES = ["date", "channel", "platform", "campaign_id", "campaign_name", "spend_usd", "installs", "trials",
            "purchases", "gross_revenue", "refund_amount", "net_revenue", "cac", "roas"]


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    return Feeds.from_folder(spark, sf001)


def test_reloading_the_newest_load_changes_no_measure(feeds):
    def reload(name, df):
        newest = df.agg(F.max("load_epoch")).first()[0]
        again = df.where(F.col("load_epoch") == newest).withColumn("data_source", F.concat("data_source", F.lit(".again")))
        return df.unionByName(again)

    base = Pipeline(feeds, DEFAULT).report_unsorted.select(*MEASURES).collect()
    reloaded = Pipeline(feeds.map_feeds(reload), DEFAULT).report_unsorted.select(*MEASURES).collect()
    assert same_bag(base, reloaded)


def test_input_order_and_partitioning_change_nothing(feeds):
    shuffled = feeds.map_feeds(lambda _, df: df.repartition(13).orderBy(F.rand(7)))
    a = Pipeline(feeds, DEFAULT).marketing_performance_daily.collect()
    b = Pipeline(shuffled, DEFAULT).marketing_performance_daily.collect()
    assert a == b


def test_mart_totals_equal_upstream_when_spend_is_unique(feeds):
    accounts = feeds.account_channel_map.dropDuplicates(["account_id"])
    p = Pipeline(feeds.replace(account_channel_map=accounts), DEFAULT)
    mart = p.report_unsorted.agg(F.sum("installs"), F.sum("purchases"), F.sum("net_revenue")).first()
    ev = p.events_daily.agg(F.sum("installs"), F.sum("purchases")).first()
    rev = p.revenue_daily.agg(F.sum("net_revenue")).first()
    assert (mart[0], mart[1], mart[2]) == (ev[0], ev[1], rev[0])


def test_no_python_udf_or_cartesian_product_in_models(feeds):
    p = Pipeline(feeds, DEFAULT)
    for name in ("marketing_performance_daily", "spend_reconciliation", "campaign_channel_map", "events_daily"):
        plan = getattr(p, name)._jdf.queryExecution().executedPlan().toString()
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in plan, (name, forbidden)


def test_filters_and_columns_reach_the_scan(feeds):
    p = Pipeline(feeds, DEFAULT)
    plan = p.first_touch._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_id:string,user_id:string,event_type:string" in plan
    recon = p.spend_reconciliation._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(account_id)]" in recon or "BroadcastHashJoin" in recon
