"""Cohort ROAS: revenue of mature install cohorts within N days, over their spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.config import MONEY
from acqlens.functions import safe_ratio
from acqlens.plans.models import user_revenue_daily

WINDOWS = (0, 7, 30)


def cohort_roas(ft: DataFrame, billing: DataFrame, spend: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Per (first-touch campaign, N): users, spend and N-day net revenue of mature cohorts.

    ``as_of`` is the latest local transaction day.  A cohort (install day,
    campaign) is mature for N when install day + N ≤ as_of; spend counts on
    the same mature days, whether or not anyone installed.  Organic users
    form the NULL campaign with no spend.
    """
    as_of = billing.agg(F.max(F.to_date("created_at_local"))).first()[0]
    if as_of is None:
        return ft.sparkSession.createDataFrame(
            [], "campaign_id string, window_days int, users bigint, spend_usd decimal(22,9), net_revenue decimal(22,9), roas decimal(38,9)"
        )
    n = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")
    limit = F.lit(as_of)
    zero_money = F.lit(0).cast(MONEY)
    zero = F.lit(0).cast("bigint")

    cohorts = ft.select(
        F.col("first_touch_campaign_id").alias("campaign_id"),
        F.to_date("first_install_at_local").alias("install_date"), n,
    ).where(F.date_add("install_date", F.col("window_days")) <= limit)
    users = cohorts.select("campaign_id", "window_days", F.lit(1).cast("bigint").alias("users"), zero_money.alias("spend_usd"), zero_money.alias("net_revenue"))

    anchor = ft.select(
        F.col("user_id").alias("__ft_user"),
        F.col("first_touch_campaign_id").alias("campaign_id"),
        F.to_date("first_install_at_local").alias("install_date"),
    )
    per_user = user_revenue_daily(billing)
    rev = per_user.join(anchor, per_user["user_id"] == anchor["__ft_user"], "inner").select(
        "campaign_id", "install_date", "day", "net_revenue", n
    )
    age = F.datediff("day", "install_date")
    rev = rev.where(
        (F.date_add("install_date", F.col("window_days")) <= limit) & (age >= 0) & (age <= F.col("window_days"))
    ).select("campaign_id", "window_days", zero.alias("users"), zero_money.alias("spend_usd"), F.col("net_revenue").cast(MONEY).alias("net_revenue"))

    daily_spend = spend.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id", "spend_date").agg(
        F.sum("spend_usd").alias("spend_usd")
    )
    spent = daily_spend.select("campaign_id", "spend_date", "spend_usd", n).where(
        F.date_add("spend_date", F.col("window_days")) <= limit
    ).select("campaign_id", "window_days", zero.alias("users"), F.coalesce("spend_usd", zero_money).cast(MONEY).alias("spend_usd"), zero_money.alias("net_revenue"))

    agg = users.unionByName(rev).unionByName(spent).groupBy("campaign_id", "window_days").agg(
        F.sum("users").cast("bigint").alias("users"),
        F.sum("spend_usd").cast(MONEY).alias("spend_usd"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
    )
    return agg.select(
        "campaign_id", F.col("window_days").cast("int").alias("window_days"), "users", "spend_usd", "net_revenue",
        safe_ratio("net_revenue", "spend_usd").alias("roas"),
    )


PURCHASE_WINDOWS = (1, 7, 30)


def cohort_purchase_rate(ft: DataFrame, events: DataFrame, windows: Sequence[int] = PURCHASE_WINDOWS) -> DataFrame:
    """Share of each campaign's mature install cohorts that purchased within N days.

    ``as_of`` is the latest local event day.  A user counts as a buyer for N
    when a purchase event falls 0 to N local days after the install day
    (earlier purchases do not count).  Cohorts are mature when install day +
    N ≤ as_of.  Purchases are first reduced to each user's earliest
    qualifying day, so a heavy user is one row before the join.
    """
    as_of = events.agg(F.max(F.to_date("event_at_local"))).first()[0]
    if as_of is None:
        return ft.sparkSession.createDataFrame(
            [], "campaign_id string, window_days int, users bigint, buyers bigint, purchase_rate double"
        )
    anchor = ft.select(
        F.col("user_id").alias("__ft_user"),
        F.col("first_touch_campaign_id").alias("campaign_id"),
        F.to_date("first_install_at_local").alias("install_date"),
    )
    purchases = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()).select(
        "user_id", F.to_date("event_at_local").alias("day")
    )
    per_user_day = purchases.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    joined = per_user_day.join(anchor, per_user_day["user_id"] == anchor["__ft_user"], "inner")
    first_offset = (
        joined.where(F.col("day") >= F.col("install_date"))
        .groupBy(F.col("user_id").alias("__buyer"))
        .agg(F.min(F.datediff("day", "install_date")).alias("offset"))
    )
    users = ft.join(first_offset, ft["user_id"] == first_offset["__buyer"], "left").select(
        F.col("first_touch_campaign_id").alias("campaign_id"),
        F.to_date("first_install_at_local").alias("install_date"),
        "offset",
        F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days"),
    )
    mature = users.where(F.date_add("install_date", F.col("window_days")) <= F.lit(as_of))
    agg = mature.groupBy("campaign_id", "window_days").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("offset") <= F.col("window_days")).alias("buyers"),
    )
    return agg.select(
        "campaign_id", F.col("window_days").cast("int"), F.col("users").cast("bigint"), F.col("buyers").cast("bigint"),
        (F.col("buyers") / F.col("users")).cast("double").alias("purchase_rate"),
    )


def cohort_ltv_curve(ft: DataFrame, billing: DataFrame, max_days: int = 30) -> DataFrame:
    """Cumulative net revenue per installed user by days since install, per first-touch campaign.

    For each day N from 0 to ``max_days``, over users whose install day + N
    ≤ as_of (the latest local transaction day): users, the net revenue of
    their transactions 0 to N local days after install, and that revenue per
    user.  Organic users form the NULL campaign.  The N axis is a fixed
    parameter, so each revenue row is repeated at most ``max_days + 1`` times.
    """
    as_of = billing.agg(F.max(F.to_date("created_at_local"))).first()[0]
    if as_of is None:
        return ft.sparkSession.createDataFrame(
            [], "campaign_id string, days_since_install int, users bigint, net_revenue decimal(22,9), net_revenue_per_user decimal(38,9)"
        )
    limit = F.lit(as_of)
    axis = F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days_since_install")
    zero_money = F.lit(0).cast(MONEY)
    cohort = ft.select(
        F.col("first_touch_campaign_id").alias("campaign_id"), F.to_date("first_install_at_local").alias("install_date"), axis
    ).where(F.date_add("install_date", F.col("days_since_install")) <= limit).select(
        "campaign_id", "days_since_install", F.lit(1).cast("bigint").alias("users"), zero_money.alias("net_revenue")
    )
    anchor = ft.select(
        F.col("user_id").alias("__ft_user"), F.col("first_touch_campaign_id").alias("campaign_id"),
        F.to_date("first_install_at_local").alias("install_date"),
    )
    per_user = user_revenue_daily(billing)
    rev = per_user.join(anchor, per_user["user_id"] == anchor["__ft_user"], "inner").select(
        "campaign_id", "install_date", F.datediff("day", "install_date").alias("offset"), "net_revenue"
    ).where(F.col("offset").between(0, max_days))
    rev = rev.select("campaign_id", "install_date", "offset", "net_revenue", axis).where(
        (F.col("offset") <= F.col("days_since_install"))
        & (F.date_add("install_date", F.col("days_since_install")) <= limit)
    ).select("campaign_id", "days_since_install", F.lit(0).cast("bigint").alias("users"), F.col("net_revenue").cast(MONEY).alias("net_revenue"))
    agg = cohort.unionByName(rev).groupBy("campaign_id", "days_since_install").agg(
        F.sum("users").alias("users"), F.sum("net_revenue").cast(MONEY).alias("net_revenue")
    ).where(F.col("users") > 0)
    return agg.select(
        "campaign_id", F.col("days_since_install").cast("int"), F.col("users").cast("bigint"), "net_revenue",
        safe_ratio("net_revenue", "users").alias("net_revenue_per_user"),
    )
