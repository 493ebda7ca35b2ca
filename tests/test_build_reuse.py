"""Jobs work out once what several of their models or steps read."""

from datetime import date

from acqlens import queries
from acqlens.config import DEFAULT
from acqlens.plans import build, history
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds


def plan_of(df, spark, capsys):
    adaptive = "spark.sql.adaptive.enabled"  # which finds shuffles to reuse only while it runs
    spark.conf.set(adaptive, "false")
    try:
        capsys.readouterr()
        df.explain()
    finally:
        spark.conf.set(adaptive, "true")
    return capsys.readouterr().out.splitlines()


def test_first_touch_is_worked_out_once_for_installs_and_credits(spark, sf001, capsys):
    plan = plan_of(Pipeline(Feeds.from_folder(spark, sf001), DEFAULT).daily_facts, spark, capsys)
    assert sum("Window [row_number()" in line and "event_at_utc" in line for line in plan) == 1


def test_the_data_diff_reads_the_events_once_for_both_builds(spark, sf001, capsys, monkeypatch):
    built = []
    monkeypatch.setattr(history, "stored", lambda df, job: built.append(df) or df)
    history.mart_data_diff(Feeds.from_folder(spark, sf001), DEFAULT, date(2026, 5, 10))
    scans = [line for line in plan_of(built[0], spark, capsys) if "FileScan parquet" in line and "received_at_utc" in line]
    assert len(scans) == 1


def test_the_report_reads_the_events_once(spark, sf001, capsys):
    adaptive = "spark.sql.adaptive.enabled"  # which finds shuffles to reuse only while it runs
    spark.conf.set(adaptive, "false")
    try:
        build.build_marketing_mart(Feeds.from_folder(spark, sf001), DEFAULT, publish=False, run_tests=False).report.explain()
    finally:
        spark.conf.set(adaptive, "true")
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan parquet" in line and "received_at_utc" in line]
    assert len(scans) == 1


def test_the_device_report_works_out_first_touch_once(spark, sf001, capsys):
    plan = plan_of(queries.shared_device_report(spark, sf001), spark, capsys)
    assert sum("WindowGroupLimit" in line and "Partial" in line and "event_at_utc" in line for line in plan) == 1
