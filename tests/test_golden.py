"""The hand-worked example end to end."""

from datetime import date
from decimal import Decimal as D

import pytest

from acqlens.config import DEFAULT
from acqlens.plans import build, quality
from acqlens.plans.pipeline import Pipeline
from tests.golden import EXPECTED_REPORT, golden_feeds
from tests.helpers import norm


@pytest.fixture(scope="module")
def golden(spark):
    return Pipeline(golden_feeds(spark), DEFAULT)


def _rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def test_report_matches_hand_worked_rows_in_order(golden):
    assert _rows(golden.marketing_performance_daily) == [tuple(norm(v) for v in r) for r in EXPECTED_REPORT]


def test_reconciliation_and_gate(golden):
    recon = {(r.spend_date, r.platform): r for r in golden.spend_reconciliation.collect()}
    day2 = date(2026, 4, 2)
    assert recon[(day2, "google")].diff_pct == 1 and recon[(day2, "google")].diff == D("-44")
    assert recon[(day2, "tiktok")].diff_pct == 1 and recon[(day2, "tiktok")].spend_ours == 0
    assert recon[(day2, "meta")].diff_pct is None and recon[(day2, "meta")].diff == 60
    assert all(r.diff_pct == 0 for (d, _), r in recon.items() if d == date(2026, 4, 1))
    gate = {(r.spend_date, r.platform) for r in quality.reconciliation_gate(golden.spend_reconciliation, DEFAULT).collect()}
    assert gate == {(day2, "google"), (day2, "tiktok")}


def test_orphans_and_clean_lookup(golden):
    tests = {r.test: r.failures for r in build.run_data_tests(golden).collect()}
    assert tests["events_user_has_install"] == 1
    assert tests["billing_user_has_install"] == 1
    events = quality.event_users_without_install(golden.attribution_events_clean, golden.first_touch).collect()
    billing = quality.billing_users_without_install(golden.billing_transactions_clean, golden.first_touch).collect()
    assert [r.event_id for r in events] == ["e9"]
    assert [r.transaction_id for r in billing] == ["b4"]
    for name in ("account_map_account_id_not_null", "account_map_account_id_unique", "account_map_platform_accepted"):
        assert tests[name] == 0


def test_first_touch_ignores_reinstall_and_cleans_ids(golden):
    ft = {r.user_id: r for r in golden.first_touch.collect()}
    assert ft["u1"].first_touch_campaign_id == "101"
    assert ft["u2"].first_touch_campaign_id is None
    assert ft["u3"].first_touch_campaign_id == "201"
    assert ft["u4"].first_touch_campaign_id == "999"
    assert "u9" not in ft


def test_tiktok_conversion_uses_same_day_rate_only(golden):
    usd = {r.spend_date: r for r in golden.tiktok_spend_usd.collect()}
    assert usd[date(2026, 4, 1)].spend_usd == D("33")
    assert usd[date(2026, 4, 1)].data_source == "load1|load1"
    assert usd[date(2026, 4, 2)].spend_usd is None
    assert usd[date(2026, 4, 2)].data_source == "load1"


def test_build_runs_and_reports_each_data_test(spark):
    result = build.build_marketing_mart(golden_feeds(spark), DEFAULT, publish=True)
    assert result.results["spend_reconciles_within_0_5pct"] == (2, "fail")
    assert result.results["events_user_has_install"] == (1, "fail")
    assert result.results["account_map_account_id_unique"] == (0, "pass")
    assert len(result.results) == 11
    assert spark.table("intermediate_first_touch").count() == 4
    assert spark.table("tests_data_test_results").count() == 11


def test_reporting_currency_must_be_usd():
    from acqlens.config import Settings

    with pytest.raises(ValueError):
        Settings(reporting_currency="EUR")


def test_account_listed_twice_repeats_the_days_events(spark):
    feeds = golden_feeds(spark)
    doubled = feeds.account_channel_map.unionByName(feeds.account_channel_map.where("account_id = 'm1'"))
    p = Pipeline(feeds.replace(account_channel_map=doubled), DEFAULT)
    rows = [r for r in p.marketing_performance_daily.collect() if r.campaign_id == "101"]
    assert len(rows) == 4 and sum(r.installs for r in rows) == 2
    checks = {r.measure: r for r in build.mart_integrity_check(p).collect()}
    assert checks["installs"].status == "fail" and checks["installs"].difference == 1
    assert checks["net_revenue"].difference == 24
    assert checks["spend_usd"].status == "pass"
