"""How far back new loads still change the daily report."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.config import MONEY, ORGANIC_KEY, Settings
from acqlens.plans import replay
from acqlens.sources.tables import Feeds


def lookback_window_sizing(feeds: Feeds, settings: Settings) -> DataFrame:
    """Per distance between a load day and a report date: how many campaign-days changed, and by how much.

    An incremental refresh that goes back N days misses exactly the changes
    of more than N days.  Builds are never compared: every version of a row
    is valid from one load day to another, so its value enters the report
    and leaves it on known days, and a campaign-day has changed on the load
    days on which these entries don't cancel out.
    """
    amount, none = F.col("amount_usd"), F.lit(0).cast(MONEY)
    revenue = {
        "gross_revenue": F.when(F.col("type") == "charge", amount).otherwise(none),
        "refund_amount": F.when(F.col("type") == "refund", -amount).otherwise(none),
        "net_revenue": amount,
    }
    deltas = replay.report_deltas(feeds, settings, revenue)
    measures = ("spend_usd", *replay.COUNTS, *revenue)
    campaign = F.nullif(F.col("campaign_key"), F.lit(ORGANIC_KEY)).alias("campaign_id")
    changes = deltas.groupBy(F.col(replay.CUT).alias("load_date"), "date", campaign).agg(*[F.sum(m).alias(m) for m in measures])
    changed = changes.where(reduce(or_, [F.col(m) != 0 for m in measures]))
    return changed.groupBy(F.datediff("load_date", "date").alias("days_back")).agg(
        F.count(F.lit(1)).alias("changed_groups"),
        F.sum(F.abs("spend_usd")).cast(MONEY).alias("spend_change"),
        F.sum(F.abs("net_revenue")).cast(MONEY).alias("net_revenue_change"),
    )
