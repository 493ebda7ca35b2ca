"""Cohort purchase rate against a brute-force count over collected rows."""

from collections import defaultdict

from acqlens.config import DEFAULT
from acqlens.plans.cohorts import cohort_purchase_rate
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds


def test_matches_brute_force(spark, data_dir):
    p = Pipeline(Feeds.from_folder(spark, f"{data_dir}/sf0.001"), DEFAULT)
    events = p.attribution_events_clean.select("user_id", "event_type", "event_at_local").collect()
    ft = p.first_touch.collect()
    as_of = max(e.event_at_local.date() for e in events)
    purchase_days = defaultdict(list)
    for e in events:
        if e.event_type == "purchase" and e.user_id is not None:
            purchase_days[e.user_id].append(e.event_at_local.date())
    want = defaultdict(lambda: [0, 0])
    for f in ft:
        install = f.first_install_at_local.date()
        offsets = [(d - install).days for d in purchase_days.get(f.user_id, []) if d >= install]
        for n in (1, 7, 30):
            if (as_of - install).days >= n:
                cell = want[(f.first_touch_campaign_id, n)]
                cell[0] += 1
                cell[1] += int(bool(offsets) and min(offsets) <= n)
    got = {(r.campaign_id, r.window_days): (r.users, r.buyers, r.purchase_rate) for r in cohort_purchase_rate(p.first_touch, p.attribution_events_clean).collect()}
    assert got == {k: (u, b, b / u) for k, (u, b) in want.items()}
