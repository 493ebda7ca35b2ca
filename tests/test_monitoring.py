"""Anomaly alerts against a brute-force baseline on made-up report rows."""

import statistics
from datetime import date, timedelta
from decimal import Decimal as D

from acqlens.plans.monitoring import metric_anomaly_alerts

SCHEMA = (
    "date date, channel string, platform string, campaign_id string, campaign_name string, spend_usd decimal(22,9), "
    "installs bigint, trials bigint, purchases bigint, gross_revenue decimal(22,9), refund_amount decimal(22,9), "
    "net_revenue decimal(22,9), cac decimal(38,9), roas decimal(38,9)"
)


def _row(day, campaign, spend, installs, net):
    return (day, "Paid", "meta", campaign, "c", D(spend), installs, 0, 0, D(net), D(0), D(net), None, None)


def _report(spark):
    start = date(2026, 4, 1)
    rows = []
    # Campaign A: steady spend with small noise, then a spike on day 15.
    for i in range(15):
        spend = 100 + (i % 3) if i < 14 else 1000
        rows.append(_row(start + timedelta(days=i), "A", spend, 10 + (i % 2), 50))
    # Campaign B: only five days of history, so nothing can be flagged.
    for i in range(5):
        rows.append(_row(start + timedelta(days=i), "B", 100 if i < 4 else 5000, 1, 0))
    # Campaign C: constant installs, then a different value.
    for i in range(10):
        rows.append(_row(start + timedelta(days=i), "C", 10, 3 if i < 9 else 4, 0))
    return spark.createDataFrame(rows, SCHEMA)


def _brute_force(report_rows, lookback=14, min_history=7, threshold=3.0):
    series = {}
    for r in report_rows:
        roas = None if r.spend_usd == 0 else round(float(r.net_revenue) / float(r.spend_usd), 9)
        for metric, value in (("spend_usd", float(r.spend_usd)), ("installs", float(r.installs)), ("roas", roas)):
            if value is not None:
                series.setdefault((r.campaign_id, metric), {})[r.date] = value
    alerts = set()
    for (campaign, metric), by_day in series.items():
        for day, value in by_day.items():
            history = [v for d, v in by_day.items() if 1 <= (day - d).days <= lookback]
            if len(history) < min_history:
                continue
            mean, sd = statistics.mean(history), statistics.stdev(history)
            if (sd > 0 and abs(value - mean) / sd > threshold) or (sd == 0 and value != mean):
                alerts.add((day, campaign, metric))
    return alerts


def test_alerts_match_brute_force(spark):
    report = _report(spark)
    got = {(r.date, r.campaign_id, r.metric) for r in metric_anomaly_alerts(report).collect()}
    want = _brute_force(report.collect())
    assert got == want
    assert (date(2026, 4, 15), "A", "spend_usd") in got
    assert (date(2026, 4, 10), "C", "installs") in got
    assert not any(c == "B" for _, c, _ in got)
