"""Reports on how users convert and whom attribution credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import MONEY
from acqlens.functions import safe_ratio
from acqlens.operators import skew_safe_join


def trial_conversion_funnel(events: DataFrame, ft: DataFrame) -> DataFrame:
    """How many users of each first-touch campaign install, then start a trial, then purchase.

    Steps count only in this order.  Users who purchase after their install
    without a trial are the direct buyers.
    """
    steps = events.where(F.col("event_type").isin("trial_start", "purchase") & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("__user"), "event_type", "event_at_utc"
    ).distinct()
    installed = F.col("first_install_at_utc")
    anchor = ft.select("user_id", "first_install_at_utc")
    after = skew_safe_join(steps, anchor, [("__user", "user_id")], "inner", spread=["event_at_utc"]).where(
        F.col("event_at_utc") >= installed
    )
    trial = F.when(F.col("event_type") == "trial_start", F.col("event_at_utc"))
    purchase = F.when(F.col("event_type") == "purchase", F.col("event_at_utc"))
    # The latest purchase tells whether any came at or after the first trial.
    per_user = after.groupBy("__user").agg(F.min(trial).alias("trial_at"), F.max(purchase).alias("purchase_at"))
    users = ft.join(per_user, ft["user_id"] == per_user["__user"], "left")
    counts = users.groupBy(F.col("first_touch_campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("installed_users"),
        F.count("trial_at").alias("trial_users"),
        F.count_if(F.col("purchase_at") >= F.col("trial_at")).alias("paid_users"),
        F.count_if(F.col("trial_at").isNull() & F.col("purchase_at").isNotNull()).alias("direct_buyers"),
    )
    return counts.withColumns({
        "trial_rate": safe_ratio("trial_users", "installed_users"), "paid_rate": safe_ratio("paid_users", "trial_users"),
    })


def shared_device_report(
    events: DataFrame, billing: DataFrame, ft: DataFrame, events_daily: DataFrame, min_installs: int = 10
) -> DataFrame:
    """Device ids with many installs, what they convert, and the one campaign that is credited for it all."""
    kind = F.col("event_type")
    per_id = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(kind == "install").alias("installs"),
        F.count_if(kind == "trial_start").alias("trials"),
        F.count_if(kind == "purchase").alias("purchases"),
    ).where(F.col("installs") >= min_installs)
    # Distinct campaigns by two aggregations, so that a hot id's rows are combined before they move.
    campaigns = (
        events.where((kind == "install") & F.col("user_id").isNotNull()).select("user_id", "campaign_id").distinct()
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("install_campaigns"))
    )
    revenue = billing.groupBy("user_id").agg(F.sum("amount_usd").alias("__net"))
    credited = ft.select(F.col("user_id").alias("__user"), F.col("first_touch_campaign_id").alias("credited_campaign_id"))
    total = events_daily.agg(F.sum("purchases")).scalar()
    return (
        # No id is null here; a null-safe join keeps first touch as the daily events have it, so that it is worked out once.
        per_id.join(campaigns, "user_id").join(credited, F.col("user_id").eqNullSafe(F.col("__user"))).drop("__user")
        .join(revenue, "user_id", "left")
        .select(
            "user_id", "installs", "install_campaigns", "credited_campaign_id", "trials", "purchases",
            F.coalesce("__net", F.lit(0)).cast(MONEY).alias("net_revenue"),
            safe_ratio(F.col("purchases"), total).alias("purchase_share"),
        )
    )


def attribution_model_comparison(events: DataFrame, billing: DataFrame, ft: DataFrame) -> DataFrame:
    """Net revenue per campaign when the first or the latest install before the charge gets the credit.

    A refund follows its charge.  Installs and charges of a user are merged in
    time order and the latest install is carried forward, first from day to day
    and then within each day, so a device id shared by many users never has
    more than one day's rows in a task.
    """
    charge = billing.where(F.col("type") == "charge").select(
        F.col("transaction_id").alias("__charge"), F.col("created_at_utc").alias("__charged_at")
    )
    refunds = billing.where((F.col("type") == "refund") & F.col("original_transaction_id").isNotNull())
    others = billing.where(~((F.col("type") == "refund") & F.col("original_transaction_id").isNotNull()) | F.col("type").isNull())
    touched = refunds.join(charge, refunds["original_transaction_id"] == charge["__charge"], "left").select(
        "user_id", F.coalesce("__charged_at", "created_at_utc").alias("at"), "amount_usd"
    ).unionByName(others.select("user_id", F.col("created_at_utc").alias("at"), "amount_usd"))
    amounts = touched.where(F.col("user_id").isNotNull()).groupBy("user_id", "at").agg(F.sum("amount_usd").alias("amount"))

    no_touch = F.lit(None).cast("struct<campaign_id: string>")
    # One row per user and install time: the greatest event id wins a tie.
    installs = events.where((F.col("event_type") == "install") & F.col("user_id").isNotNull()).groupBy(
        "user_id", F.col("event_at_utc").alias("at")
    ).agg(F.max_by(F.struct("campaign_id"), "event_id").alias("touch"))
    line = installs.select("user_id", "at", "touch", F.lit(None).cast(amounts.schema["amount"].dataType).alias("amount")).unionByName(
        amounts.select("user_id", "at", no_touch.alias("touch"), "amount")
    )
    line = line.withColumn("day", F.to_date("at"))
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("user_id", "day").agg(F.max_by("touch", F.when(F.col("touch").isNotNull(), F.col("at"))).alias("touch"))
    carried = days.select("user_id", "day", F.last("touch", ignorenulls=True).over(earlier_days).alias("carried"))
    # Installs come before charges of the same moment.
    same_day = Window.partitionBy("user_id", "day").orderBy("at", F.col("touch").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = line.withColumn("today", F.last("touch", ignorenulls=True).over(same_day)).where(F.col("amount").isNotNull())
    last = so_far.join(carried, ["user_id", "day"]).withColumn("last", F.coalesce("today", "carried"))
    anchor = ft.select(F.col("user_id").alias("__user"), F.col("first_touch_campaign_id").alias("first"))
    both = last.groupBy("user_id", "last").agg(F.sum("amount").alias("amount")).join(anchor, F.col("user_id") == F.col("__user"))
    by_last = F.when(F.col("last").isNotNull(), F.col("last.campaign_id")).otherwise(F.col("first"))
    zero = F.lit(0).cast("decimal(38,9)")
    sides = both.select(F.explode(F.array(
        F.struct(F.col("first").alias("campaign_id"), F.col("amount").cast("decimal(38,9)").alias("f"), zero.alias("l")),
        F.struct(by_last.alias("campaign_id"), zero.alias("f"), F.col("amount").cast("decimal(38,9)").alias("l")),
    )).alias("side")).select("side.*")
    return sides.groupBy("campaign_id").agg(
        F.sum("f").cast(MONEY).alias("first_touch_revenue"), F.sum("l").cast(MONEY).alias("last_touch_revenue"),
        (F.sum("l") - F.sum("f")).cast(MONEY).alias("revenue_shift"),
    )
