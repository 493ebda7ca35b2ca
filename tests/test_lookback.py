"""Changes by age equal those found by comparing whole builds."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from acqlens.config import DEFAULT
from acqlens.plans.lookback import lookback_window_sizing
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import SNAPSHOT, Feeds

MEASURES = ["spend_usd", "installs", "trials", "purchases", "gross_revenue", "refund_amount", "net_revenue"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_comparing_builds(spark, data_dir, folder):
    feeds = Feeds.from_folder(spark, os.path.join(data_dir, folder))
    builds = Pipeline(feeds.as_of_each_load(), DEFAULT, by=(SNAPSHOT,)).report_unsorted
    states = defaultdict(dict)
    for r in builds.groupBy(SNAPSHOT, "date", "campaign_id").agg(*[F.sum(m).alias(m) for m in MEASURES]).collect():
        states[r[0]][r.date, r.campaign_id] = tuple(r[m] for m in MEASURES)
    want, before, nothing = defaultdict(lambda: [0, 0, 0]), {}, (0,) * len(MEASURES)
    for day in sorted(r[0] for r in feeds.load_dates().collect()):
        for key in before.keys() | states[day].keys():
            old, new = before.get(key, nothing), states[day].get(key, nothing)
            if old != new:
                row = want[(day - key[0]).days]
                row[0] += 1
                row[1] += abs(new[0] - old[0])
                row[2] += abs(new[-1] - old[-1])
        before = states[day]
    got = {r.days_back: [r.changed_groups, r.spend_change, r.net_revenue_change] for r in lookback_window_sizing(feeds, DEFAULT).collect()}
    assert got == want
