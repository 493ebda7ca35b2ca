"""Approximate queries stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from acqlens.config import DEFAULT
from acqlens.plans import reports
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds


@pytest.fixture(scope="module")
def pipe(spark, sf001):
    return Pipeline(Feeds.from_folder(spark, sf001), DEFAULT)


def test_approx_buyers_within_tolerance(pipe):
    exact = {(r.event_date, r.campaign_id): r for r in reports.distinct_buyers_daily(pipe.attribution_events_clean, pipe.first_touch).collect()}
    approx = {(r.event_date, r.campaign_id): r for r in reports.approx_distinct_buyers_daily(pipe.attribution_events_clean, pipe.first_touch).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.purchases == e.purchases
        assert a.buyers >= 0
        limit = 1 if e.buyers < 20 else 0.05 * e.buyers
        assert abs(a.buyers - e.buyers) <= limit, (k, a.buyers, e.buyers)


def test_approx_delay_quantiles_within_tolerance(pipe):
    ft = pipe.first_touch.select(F.col("user_id").alias("u"), "first_touch_campaign_id", "first_install_at_utc")
    ev = pipe.attribution_events_clean.where(F.col("event_type") == "purchase")
    delays = ev.join(ft, ev["user_id"] == ft["u"]).select(
        "first_touch_campaign_id",
        ((F.unix_micros("event_at_utc") - F.unix_micros("first_install_at_utc")) / 3.6e9).alias("h"),
    ).where("h >= 0")
    by_campaign = {}
    for r in delays.collect():
        by_campaign.setdefault(r[0], []).append(r[1])
    got = {r.campaign_id: r for r in reports.approx_purchase_delay_quantiles(pipe.attribution_events_clean, pipe.first_touch).collect()}
    assert got.keys() == by_campaign.keys()
    for c, values in by_campaign.items():
        values.sort()
        n = len(values)
        assert got[c].purchases == n
        for q, v in ((0.5, got[c].p50_hours), (0.9, got[c].p90_hours), (0.99, got[c].p99_hours)):
            share = sum(1 for x in values if x <= v) / n
            nearest = values[max(0, math.ceil(q * n) - 1)]
            assert abs(share - q) <= 0.01 or abs(v - nearest) <= 0.05 * abs(nearest), (c, q, v, nearest)
