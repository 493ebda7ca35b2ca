"""Named jobs: each takes a SparkSession and the folder holding the input
tables (one ``<table>.parquet`` per feed plus the account lookup) and
returns the result as a lazy DataFrame."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from acqlens.config import DEFAULT, Settings
from acqlens.plans import (
    attribution_reports, audits, build, cohorts, history, incremental, labels, lookback, monitoring, partial_build, pseudonyms, quality,
    refund_forecast, renewals, replay, report_lineage as lineage, reports, rolling_buyers as buyers, spend_control, user_value,
)
from acqlens.plans.pipeline import Pipeline
from acqlens.sources import landing, storage
from acqlens.sources.tables import Feeds
from acqlens.streaming import feeds as stream_feeds
from acqlens.streaming import report as stream_report


def session_settings(spark: SparkSession) -> Settings:
    """The settings of batch jobs; the session's spark.acqlens.reportTimezone replaces the default report zone.

    Streams keep the default zone, because their state holds local times of earlier runs.
    """
    return Settings(report_timezone=spark.conf.get("spark.acqlens.reportTimezone", DEFAULT.report_timezone))


def input_feeds(spark: SparkSession, root: str) -> Feeds:
    """The tables under root, or its landing files where spark.acqlens.accountMap names the lookup's CSV file.

    Landing files are taken into the raw zone first, each once.
    """
    lookup = spark.conf.get("spark.acqlens.accountMap", None)
    if not lookup:
        return Feeds.from_folder(spark, root)
    return landing.land_tables(landing.read_landing(spark, root, lookup), storage.job_dir(spark, "raw", root), register=False)


def pipeline(spark: SparkSession, root: str) -> Pipeline:
    return Pipeline(input_feeds(spark, root), session_settings(spark))


# Prep models
def meta_spend_latest(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).meta_spend_latest


def google_spend_latest(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).google_spend_latest


def tiktok_spend_hourly_latest(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).tiktok_spend_hourly_latest


def tiktok_spend_daily_native(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).tiktok_spend_daily_native


def forex_rates_latest(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).forex_rates_latest


def platform_totals_latest(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).platform_totals_latest


def attribution_events_clean(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).attribution_events_clean


def billing_transactions_clean(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).billing_transactions_clean


# Intermediate models
def tiktok_spend_usd(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).tiktok_spend_usd


def spend_daily(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).spend_daily


def campaign_channel_map(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).campaign_channel_map


def first_touch(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).first_touch


def events_daily(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).events_daily


def revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).revenue_daily


def spend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).spend_reconciliation


# Mart
def marketing_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).marketing_performance_daily


# Checks
def account_map_nulls(spark: SparkSession, root: str) -> DataFrame:
    return quality.account_map_nulls(pipeline(spark, root).feeds.account_channel_map)


def account_map_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.account_map_duplicate_accounts(pipeline(spark, root).feeds.account_channel_map)


def account_map_unknown_platforms(spark: SparkSession, root: str) -> DataFrame:
    return quality.account_map_unknown_platforms(pipeline(spark, root).feeds.account_channel_map)


def first_touch_grain_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.first_touch_grain_check(pipeline(spark, root).first_touch)


def unmapped_spend_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmapped_spend_rows(pipeline(spark, root).spend_daily)


def event_users_without_install(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return quality.event_users_without_install(p.attribution_events_clean, p.first_touch)


def billing_users_without_install(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return quality.billing_users_without_install(p.billing_transactions_clean, p.first_touch)


def spend_grain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.spend_grain_violations(pipeline(spark, root).spend_daily)


def orphan_refunds(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_refunds(pipeline(spark, root).billing_transactions_clean)


def conversions_before_install(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return quality.conversions_before_install(p.attribution_events_clean, p.first_touch)


def reconciliation_gate(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return quality.reconciliation_gate(p.spend_reconciliation, p.settings)


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return quality.reconciliation_summary(p.spend_reconciliation, p.settings)


def accepted_value_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.accepted_value_drift(pipeline(spark, root).feeds)


def schema_contract_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_contract_check(pipeline(spark, root).feeds)


# Freshness is graded at a fixed instant here so that reruns agree; a
# scheduled run passes the current time to quality.source_freshness.
FRESHNESS_AS_OF = datetime(2026, 5, 18, 6, 0, 0)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_freshness(pipeline(spark, root).feeds, FRESHNESS_AS_OF)


# Reports
def campaign_period_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_period_summary(pipeline(spark, root).report_unsorted)


def channel_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_daily_summary(pipeline(spark, root).report_unsorted)


def top_campaigns_by_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_campaigns_by_net_revenue(reports.campaign_period_summary(pipeline(spark, root).report_unsorted))


def account_spend_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_spend_daily(pipeline(spark, root).spend_rows)


def user_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return reports.user_revenue_summary(p.first_touch, p.billing_transactions_clean)


def organic_install_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.organic_install_share_daily(pipeline(spark, root).events_daily)


def distinct_buyers_daily(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return reports.distinct_buyers_daily(p.attribution_events_clean, p.first_touch)


def approx_distinct_buyers_daily(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return reports.approx_distinct_buyers_daily(p.attribution_events_clean, p.first_touch)


def approx_purchase_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return reports.approx_purchase_delay_quantiles(p.attribution_events_clean, p.first_touch)


def refund_rate_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return reports.refund_rate_by_campaign(pipeline(spark, root).revenue_daily)


def unlabelled_converting_campaigns(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return reports.unlabelled_converting_campaigns(p.report_unsorted, p.campaign_channel_map)


def tiktok_hourly_performance(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return reports.tiktok_hourly_performance(
        p.tiktok_spend_hourly_latest, p.forex_rates_latest, p.attribution_events_clean,
        p.billing_transactions_clean, p.first_touch, p.settings,
    )


# Audits
def campaign_id_cleaning_profile(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return audits.campaign_id_cleaning_profile(p.feeds.attribution_events, p.spend_daily)


def spend_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return audits.spend_join_coverage(p.latest_events, p.spend_daily)


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_event_report(pipeline(spark, root).feeds.attribution_events)


def spend_restatement_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.spend_restatement_report(pipeline(spark, root).feeds)


def campaign_rename_report(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return audits.campaign_rename_report(p.meta_spend_latest, p.google_spend_latest, p.tiktok_spend_hourly_latest)


def missing_spend_days(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return audits.missing_spend_days(p.meta_spend_latest, p.google_spend_latest, p.tiktok_spend_daily_native)


def missing_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return audits.missing_fx_rates(p.tiktok_spend_daily_native, p.forex_rates_latest, p.settings)


def late_event_counts(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return audits.late_event_counts(p.attribution_events_clean, p.settings)


def feed_row_count_deltas(spark: SparkSession, root: str) -> DataFrame:
    return audits.feed_row_count_deltas(pipeline(spark, root).feeds)


def feed_dedup_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.feed_dedup_summary(pipeline(spark, root).feeds)


# History and change tracking
def reconciliation_history(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return history.reconciliation_history(p.feeds, p.settings)


def replay_loads_daily(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return replay.replay_loads_daily(p.feeds, p.settings)


# The data diff compares the report built from loads up to this day with
# the report built from every load.
DIFF_CUTOFF = date(2026, 5, 10)


def mart_data_diff(spark: SparkSession, root: str, cutoff: date = DIFF_CUTOFF) -> DataFrame:
    p = pipeline(spark, root)
    return history.mart_data_diff(p.feeds, p.settings, cutoff)


# Calendar over which daily freshness is tracked.
FRESHNESS_FIRST_DAY = date(2026, 2, 16)
FRESHNESS_LAST_DAY = date(2026, 5, 18)


def freshness_history(
    spark: SparkSession, root: str, first_day: date = FRESHNESS_FIRST_DAY, last_day: date = FRESHNESS_LAST_DAY
) -> DataFrame:
    return history.freshness_history(pipeline(spark, root).feeds, first_day, last_day)


# Labels over time
def campaign_mapping_scd2(spark: SparkSession, root: str) -> DataFrame:
    return labels.campaign_mapping_scd2(pipeline(spark, root).spend_daily)


def marketing_performance_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return labels.marketing_performance_point_in_time(
        p.spend_daily, p.daily_facts, labels.campaign_mapping_scd2(p.spend_daily)
    )


# Cohorts, integrity, monitoring
def cohort_roas(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return cohorts.cohort_roas(p.first_touch, p.billing_transactions_clean, p.spend_daily)


def mart_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return build.mart_integrity_check(pipeline(spark, root))


def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    return build.run_data_tests(pipeline(spark, root))


def metric_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.metric_anomaly_alerts(pipeline(spark, root).report_unsorted)


def build_marketing_mart(spark: SparkSession, root: str) -> DataFrame:
    return build.build_marketing_mart(input_feeds(spark, root), session_settings(spark)).report


# Landing and incremental jobs.  Written tables live under the session's
# checkpoint folder, one folder per job and input location.
def land_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds.from_folder(spark, root)
    landed = landing.land_tables(feeds, storage.job_dir(spark, "raw", root))
    return landing.load_summary(landed)


def _landed(spark: SparkSession, root: str, *names: str) -> str:
    """The raw zone, with the named feeds landed."""
    raw_root = storage.job_dir(spark, "raw", root)
    feeds = Feeds.from_folder(spark, root)
    for name in names:
        landing.land_table(feeds, name, raw_root)
    return raw_root


def stream_attribution_events(spark: SparkSession, root: str) -> DataFrame:
    raw = _landed(spark, root, "attribution_events")
    paths = stream_feeds.StreamPaths(storage.job_dir(spark, "stream_attribution_events", root))
    return stream_feeds.stream_attribution_events(spark, f"{raw}/attribution_events", paths, DEFAULT)


def stream_billing_transactions(spark: SparkSession, root: str) -> DataFrame:
    raw = _landed(spark, root, "billing_transactions")
    paths = stream_feeds.StreamPaths(storage.job_dir(spark, "stream_billing_transactions", root))
    return stream_feeds.stream_billing_transactions(spark, f"{raw}/billing_transactions", paths, DEFAULT)


def stream_tiktok_spend(spark: SparkSession, root: str) -> DataFrame:
    raw = _landed(spark, root, "tiktok_spend_hourly")
    paths = stream_feeds.StreamPaths(storage.job_dir(spark, "stream_tiktok_spend", root))
    return stream_feeds.stream_tiktok_spend(spark, f"{raw}/tiktok_spend_hourly", paths, DEFAULT)


def merge_meta_restatements(spark: SparkSession, root: str) -> DataFrame:
    raw = _landed(spark, root, "meta_spend_export")
    paths = stream_feeds.StreamPaths(storage.job_dir(spark, "merge_meta_restatements", root))
    return stream_feeds.merge_meta_restatements(spark, f"{raw}/meta_spend_export", paths)


# Incremental refresh of the published report: the window below is the
# one a daily scheduler would pass (the last two weeks, three days back).
REFRESH_START = date(2026, 5, 4)
REFRESH_END = date(2026, 5, 17)
REFRESH_LOOKBACK_DAYS = 3


def refresh_mart_incremental(
    spark: SparkSession, root: str, start: date = REFRESH_START, end: date = REFRESH_END, lookback_days: int = REFRESH_LOOKBACK_DAYS
) -> DataFrame:
    p = pipeline(spark, root)
    table = f"{storage.job_dir(spark, 'published_report', root)}/marketing_performance_daily"
    if not incremental.is_published(spark, table):
        # The first publication and the refresh need the same facts.
        p.daily_facts = storage.stored(p.daily_facts, "daily_facts")
        incremental.publish_report(p, table)
    return incremental.refresh_mart_incremental(p, table, start, end, lookback_days)


def cohort_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return cohorts.cohort_purchase_rate(p.first_touch, p.attribution_events_clean)


def cohort_ltv_curve(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return cohorts.cohort_ltv_curve(p.first_touch, p.billing_transactions_clean)


def trial_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return attribution_reports.trial_conversion_funnel(p.attribution_events_clean, p.first_touch)


def shared_device_report(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return attribution_reports.shared_device_report(
        p.attribution_events_clean, p.billing_transactions_clean, p.first_touch, p.events_daily
    )


def attribution_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return attribution_reports.attribution_model_comparison(
        p.attribution_events_clean, p.billing_transactions_clean, p.first_touch
    )


def hourly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    totals = spark.read.parquet(f"{root.rstrip('/')}/platform_hourly_totals.parquet")
    gate = quality.reconciliation_gate(p.spend_reconciliation, p.settings)
    return spend_control.hourly_reconciliation(p.tiktok_spend_hourly_latest, p.forex_rates_latest, totals, gate, p.settings)


def campaign_spend_pacing(spark: SparkSession, root: str) -> DataFrame:
    budgets = spark.read.parquet(f"{root.rstrip('/')}/campaign_budgets.parquet")
    return spend_control.campaign_spend_pacing(pipeline(spark, root).spend_rows, budgets)


def lookback_window_sizing(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return lookback.lookback_window_sizing(p.feeds, p.settings)


def predict_user_value(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return user_value.predict_user_value(p.first_touch, p.attribution_events_clean, p.billing_transactions_clean)


def pseudonymise_users(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Publish events and transactions under user tokens; the key defaults to the environment variable ACQLENS_USER_KEY."""
    secret = (key or os.environ.get("ACQLENS_USER_KEY", "")).encode()
    target = storage.job_dir(spark, "pseudonymised", root)
    return pseudonyms.token_index(*pseudonyms.publish_pseudonymised(pipeline(spark, root), secret, target))


def rolling_buyers(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    daily = buyers.daily_buyers(p.attribution_events_clean, p.first_touch)
    return buyers.rolling_buyers(buyers.store_daily_buyers(daily, storage.job_dir(spark, "daily_buyers", root)))


def renewal_retention(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return renewals.renewal_retention(p.billing_transactions_clean, p.first_touch)


def report_lineage(spark: SparkSession, root: str) -> DataFrame:
    return lineage.report_lineage(pipeline(spark, root))


# The last day whose loads the refund forecast knows, and the time at which the partial build stops waiting.
FORECAST_AS_OF = date(2026, 5, 17)
BUILD_DEADLINE = datetime(2026, 5, 12, 5, 30, tzinfo=timezone.utc)


def forecast_pending_refunds(spark: SparkSession, root: str, as_of: date = FORECAST_AS_OF) -> DataFrame:
    feeds = input_feeds(spark, root)
    return refund_forecast.forecast_pending_refunds(feeds.billing_transactions, session_settings(spark), as_of)


def build_partial_mart(spark: SparkSession, root: str, deadline: datetime = BUILD_DEADLINE) -> DataFrame:
    table = storage.job_dir(spark, "partial_report", root)
    return partial_build.build_partial_mart(input_feeds(spark, root), deadline, table, session_settings(spark))


def stream_marketing_mart(spark: SparkSession, root: str) -> DataFrame:
    raw = _landed(spark, root, *stream_report.FEEDS)
    state = storage.job_dir(spark, "stream_report", root)
    return stream_report.update_report(spark, raw, state, input_feeds(spark, root).account_channel_map, DEFAULT)
