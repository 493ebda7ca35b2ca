"""Metric anomaly alerts on the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions import safe_ratio

ANOMALY_METRICS = ("spend_usd", "installs", "roas")


def metric_anomaly_alerts(
    report: DataFrame, lookback_days: int = 14, min_history: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Campaign-days whose spend, installs or ROAS stray far from their own history.

    Per campaign (organic included) and metric, the baseline is the mean
    and standard deviation of the previous ``lookback_days`` calendar days
    that have a value.  A day is flagged when at least ``min_history`` such
    days exist and the value lies more than ``threshold`` deviations from
    the mean, or differs from a constant history.
    """
    daily = report.groupBy("date", "campaign_id").agg(
        F.max("channel").alias("channel"),
        F.sum("spend_usd").alias("spend_usd"),
        F.sum("installs").alias("installs"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    daily = daily.withColumn("roas", safe_ratio("net_revenue", "spend_usd"))
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in ANOMALY_METRICS)
    long = daily.selectExpr("date", "campaign_id", "channel", f"stack({len(ANOMALY_METRICS)}, {stack}) as (metric, value)")
    long = long.where(F.col("value").isNotNull())
    day_index = F.unix_date("date")
    w = (
        Window.partitionBy("campaign_id", "metric")
        .orderBy(day_index)
        .rangeBetween(-lookback_days, -1)
    )
    with_base = long.select(
        "date", "campaign_id", "channel", "metric", "value",
        F.count("value").over(w).alias("history_days"),
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_stddev"),
    )
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_stddev")
    flagged = with_base.where(F.col("history_days") >= min_history).withColumn(
        "z_score", F.when(F.col("baseline_stddev") > 0, z)
    )
    alert = (F.abs(F.col("z_score")) > threshold) | (
        (F.col("baseline_stddev") == 0) & (F.col("value") != F.col("baseline_mean"))
    )
    return flagged.where(alert).select(
        "date", "campaign_id", "channel", "metric", "value", "baseline_mean", "baseline_stddev", "z_score",
        "history_days",
        F.when(F.col("value") > F.col("baseline_mean"), F.lit("above")).otherwise(F.lit("below")).alias("direction"),
    )

