"""The whole build: publish every model by layer and run the data tests."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.config import Settings
from acqlens.operators import not_null, repeated_values
from acqlens.plans import quality
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.schemas import declared_schemas
from acqlens.sources.tables import Feeds

log = logging.getLogger(__name__)

PREP_MODELS = (
    "meta_spend_latest", "google_spend_latest", "tiktok_spend_hourly_latest", "tiktok_spend_daily_native",
    "forex_rates_latest", "platform_totals_latest", "attribution_events_clean", "billing_transactions_clean",
)
INTERMEDIATE_MODELS = (
    "tiktok_spend_usd", "spend_daily", "campaign_channel_map", "first_touch", "events_daily",
    "revenue_daily", "spend_reconciliation",
)
MART_MODELS = ("marketing_performance_daily",)


def typed_feeds(feeds: Feeds) -> Feeds:
    """Each table restricted to its declared columns, cast to the declared types.

    Undeclared columns are dropped; a missing declared column fails here,
    before any model runs.
    """
    schemas = declared_schemas()
    tables = {}
    for name, schema in schemas.items():
        df = feeds[name]
        # Columns of the right type stay as they are: new names for them would keep Spark from using a shuffle twice.
        found = {f.name: f.dataType for f in df.schema.fields}
        tables[name] = df.select(
            *[f.name if found.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    return Feeds(tables)


def data_tests(p: Pipeline) -> dict[str, DataFrame]:
    """The eleven data tests of the build, each as its violating rows."""
    accounts = p.feeds.account_channel_map
    return {
        "account_map_account_id_not_null": not_null(accounts, "account_id"),
        "account_map_channel_not_null": not_null(accounts, "channel"),
        "account_map_platform_not_null": not_null(accounts, "platform"),
        "account_map_account_id_unique": repeated_values(accounts, "account_id"),
        "account_map_platform_accepted": quality.account_map_unknown_platforms(accounts),
        "first_touch_user_id_not_null": not_null(p.first_touch, "user_id"),
        "first_touch_user_id_unique": repeated_values(p.first_touch, "user_id"),
        "spend_daily_channel_not_null": quality.unmapped_spend_rows(p.spend_daily),
        "events_user_has_install": quality.event_users_without_install(p.attribution_events_clean, p.first_touch),
        "billing_user_has_install": quality.billing_users_without_install(p.billing_transactions_clean, p.first_touch),
        "spend_reconciles_within_0_5pct": quality.reconciliation_gate(p.spend_reconciliation, p.settings),
    }


def run_data_tests(p: Pipeline) -> DataFrame:
    """One row per data test with its failure count and pass/fail status."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(F.lit(name).alias("test"), "failures")
        for name, df in data_tests(p).items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def mart_integrity_check(p: Pipeline) -> DataFrame:
    """Report totals against the same totals upstream, per measure."""
    report = p.report_unsorted
    measures = {
        "spend_usd": p.spend_daily,
        "installs": p.events_daily,
        "trials": p.events_daily,
        "purchases": p.events_daily,
        "gross_revenue": p.revenue_daily,
        "refund_amount": p.revenue_daily,
        "net_revenue": p.revenue_daily,
    }
    wide = "decimal(38,9)"
    mart = report.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(wide).alias(m) for m in measures])
    stack = ", ".join(f"'{m}', {m}" for m in measures)
    parts = [mart.selectExpr(f"stack({len(measures)}, {stack}) as (measure, total)").withColumn("side", F.lit("mart"))]
    for source in {id(df): df for df in measures.values()}.values():
        cols = [m for m, df in measures.items() if df is source]
        agg = source.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(wide).alias(m) for m in cols])
        pairs = ", ".join(f"'{m}', {m}" for m in cols)
        parts.append(agg.selectExpr(f"stack({len(cols)}, {pairs}) as (measure, total)").withColumn("side", F.lit("upstream")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    totals = stacked.groupBy("measure").agg(
        F.max(F.when(F.col("side") == "mart", F.col("total"))).alias("mart_total"),
        F.max(F.when(F.col("side") == "upstream", F.col("total"))).alias("upstream_total"),
    )
    diff = (F.col("mart_total") - F.col("upstream_total")).cast(wide)
    return totals.select(
        "measure", "mart_total", "upstream_total", diff.alias("difference"),
        F.when(diff == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


@dataclass
class Build:
    """A finished build: the pipeline, the report and the data-test results."""

    pipeline: Pipeline
    report: DataFrame
    tests: DataFrame
    results: dict[str, tuple[int, str]]


def build_marketing_mart(feeds: Feeds, settings: Settings, publish: bool = True, run_tests: bool = True) -> Build:
    """Type the inputs, build every model, publish them by layer and run the data tests.

    Published names are ``prep_<model>``, ``intermediate_<model>`` and
    ``mart_<model>`` as temporary views, plus ``raw_<feed>`` for the typed
    inputs and ``tests_data_test_results`` for the test outcomes.  Each
    test's failure count and status is logged and kept in ``results``; a
    failing test does not stop the build (the reconciliation test is
    expected to fail on days a feed never delivered).
    """
    typed = typed_feeds(feeds)
    p = Pipeline(typed, settings)
    tests = run_data_tests(p)
    results: dict[str, tuple[int, str]] = {}
    if run_tests:
        for row in tests.collect():
            results[row.test] = (row.failures, row.status)
            log.log(logging.INFO if row.status == "pass" else logging.WARNING, "data test %s: %s (%d failures)", row.test, row.status, row.failures)
    if publish:
        for name, df in typed.feeds().items():
            df.createOrReplaceTempView(f"raw_{name}")
        typed.account_channel_map.createOrReplaceTempView("seed_account_channel_map")
        for layer, names in (("prep", PREP_MODELS), ("intermediate", INTERMEDIATE_MODELS), ("mart", MART_MODELS)):
            for name in names:
                getattr(p, name).createOrReplaceTempView(f"{layer}_{name}")
        tests.createOrReplaceTempView("tests_data_test_results")
    return Build(p, p.marketing_performance_daily, tests, results)

