"""Renewals of subscriptions by the campaign that brought the user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.config import MONEY
from acqlens.functions import round_ratio
from acqlens.plans.models import attribute

PERIOD_DAYS = 30


def renewal_retention(billing: DataFrame, ft: DataFrame) -> DataFrame:
    """Share of paying starts with a renewal in each 30-day period, per first-touch campaign.

    A start is a charge that renews nothing; the charges that name it are its
    renewals, whoever pays them.  Period 1 begins on the day of the start.  A
    start counts in the periods that ended by the latest charge, so young ones
    don't lower the rate.

    Renewals are summed per start and day, and starts per user and day, before
    they are joined: neither a start nor a user with very many charges goes to
    one task row by row.
    """
    charges = billing.where(F.col("type") == "charge").withColumn("day", F.to_date("created_at_local"))
    last = charges.agg(F.max("day")).scalar()
    renews = F.col("original_transaction_id")
    starts = charges.where(renews.isNull() & F.col("user_id").isNotNull()).select("transaction_id", "user_id", F.col("day").alias("start_date"))
    renewals = charges.where(renews.isNotNull()).groupBy(renews.alias("__start"), "day").agg(F.sum("amount_usd").alias("revenue"))

    age = F.datediff("day", "start_date")
    renewed = (
        starts.join(renewals, starts["transaction_id"] == renewals["__start"]).where(age >= 0)
        .groupBy("transaction_id", "user_id", "start_date", (F.floor(age / PERIOD_DAYS) + 1).cast("int").alias("period"))
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("user_id", "start_date", "period")
        .agg(F.lit(0).cast("bigint").alias("starts"), F.count(F.lit(1)).alias("renewed"), F.sum("revenue").alias("revenue"))
    )
    begun = starts.groupBy("user_id", "start_date").agg(F.count(F.lit(1)).alias("starts")).select(
        "user_id", "start_date", F.lit(None).cast("int").alias("period"), "starts",
        F.lit(0).cast("bigint").alias("renewed"), F.lit(0).cast(MONEY).alias("revenue"),
    )
    measures = ("starts", "renewed", "revenue")
    daily = attribute(begun.unionByName(renewed), ft).groupBy("campaign_id", "start_date", "period").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    over = F.floor((F.datediff(last, F.col("start_date")) + 1) / PERIOD_DAYS).cast("int")
    periods = F.when(F.col("period").isNull(), F.sequence(F.lit(1), "__over")).otherwise(F.array("period"))
    mature = daily.withColumn("__over", over).where((F.col("__over") >= 1) & (F.coalesce("period", F.lit(1)) <= F.col("__over")))
    totals = mature.select("campaign_id", F.explode(periods).alias("period"), *measures).groupBy("campaign_id", "period").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    count = "decimal(18,0)"
    return totals.select(
        "campaign_id", "period", F.col("starts").cast("bigint").alias("starts"), F.col("renewed").cast("bigint").alias("renewed"),
        F.col("revenue").cast(MONEY).alias("renewal_revenue"),
        round_ratio(F.col("renewed").cast(count) / F.col("starts").cast(count)).alias("renewal_rate"),
    )
