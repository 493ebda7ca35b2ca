"""Cohort LTV curve against a brute-force sum over collected rows."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from acqlens.config import DEFAULT
from acqlens.plans.cohorts import cohort_ltv_curve
from acqlens.plans.pipeline import Pipeline
from acqlens.sources.tables import Feeds


def test_matches_brute_force(spark, data_dir):
    p = Pipeline(Feeds.from_folder(spark, f"{data_dir}/sf0.001"), DEFAULT)
    billing = p.billing_transactions_clean.select("user_id", "amount_usd", "created_at_local").collect()
    ft = p.first_touch.collect()
    as_of = max(b.created_at_local.date() for b in billing)
    by_user = defaultdict(list)
    for b in billing:
        if b.user_id is not None:
            by_user[b.user_id].append((b.created_at_local.date(), b.amount_usd))
    want = defaultdict(lambda: [0, Decimal(0)])
    for f in ft:
        install = f.first_install_at_local.date()
        for n in range(31):
            if (as_of - install).days < n:
                continue
            cell = want[(f.first_touch_campaign_id, n)]
            cell[0] += 1
            cell[1] += sum((a for d, a in by_user.get(f.user_id, []) if 0 <= (d - install).days <= n), Decimal(0))
    got = {(r.campaign_id, r.days_since_install): (r.users, r.net_revenue, r.net_revenue_per_user)
           for r in cohort_ltv_curve(p.first_touch, p.billing_transactions_clean).collect()}
    expected = {
        k: (u, v, (v / u).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)) for k, (u, v) in want.items()
    }
    assert got == expected
