"""Schema and value-domain checks find exactly the drift put into the tables."""

from pyspark.sql import functions as F

from acqlens.plans import quality
from tests.golden import golden_feeds


def test_matching_tables_have_no_schema_drift(spark):
    assert quality.schema_contract_check(golden_feeds(spark)).count() == 0


def test_schema_drift_is_reported_per_column(spark):
    feeds = golden_feeds(spark)
    google = feeds.google_ads_spend.withColumn("cost_micros", F.col("cost_micros").cast("double")).withColumn("extra", F.lit(1))
    meta = feeds.meta_spend_export.withColumn("campaign", F.struct(F.col("campaign.id").alias("id")))
    events = feeds.attribution_events.drop("country")
    drifted = feeds.replace(google_ads_spend=google, meta_spend_export=meta, attribution_events=events)
    got = {(r.table_name, r.column_name): (r.problem, r.expected_type, r.actual_type) for r in quality.schema_contract_check(drifted).collect()}
    assert got == {
        ("google_ads_spend", "cost_micros"): ("retyped", "bigint", "double"),
        ("google_ads_spend", "extra"): ("extra", None, "int"),
        ("meta_spend_export", "campaign.name"): ("missing", "string", None),
        ("attribution_events", "country"): ("missing", "string", None),
    }


def test_accepted_value_drift_counts_bad_values_and_nulls(spark):
    feeds = golden_feeds(spark)
    events = feeds.attribution_events.withColumn(
        "event_type",
        F.when(F.col("event_id") == "e3", F.lit("Install")).when(F.col("event_id") == "e4", F.lit(None)).otherwise(F.col("event_type")),
    )
    totals = feeds.platform_daily_totals.withColumn(
        "platform", F.when(F.col("platform") == "google", F.lit("snapchat")).otherwise(F.col("platform"))
    )
    got = {(r.table_name, r.column_name, r.bad_value): r.row_count
           for r in quality.accepted_value_drift(feeds.replace(attribution_events=events, platform_daily_totals=totals)).collect()}
    assert got == {
        ("attribution_events", "event_type", "Install"): 1,
        ("attribution_events", "event_type", None): 1,
        ("platform_daily_totals", "platform", "snapchat"): 2,
    }


def test_feeds_register_views(spark):
    golden_feeds(spark).register("golden_")
    assert spark.table("golden_account_channel_map").count() == 3
