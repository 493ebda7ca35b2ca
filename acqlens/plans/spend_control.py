"""Spend against hourly platform totals and monthly budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.config import MONEY, Settings
from acqlens.functions import local_date, money, safe_ratio
from acqlens.operators import keep_latest, reconcile


def hourly_reconciliation(
    hourly: DataFrame, rates: DataFrame, totals: DataFrame, gate: DataFrame, settings: Settings
) -> DataFrame:
    """TikTok spend per UTC hour against the platform's own total, to find the hours behind a failing day."""
    day = local_date("stat_hour_utc", settings.report_timezone)
    rate = rates.select(F.col("currency").alias("__currency"), F.col("rate_date").alias("__day"), "usd_rate")
    spend = hourly.withColumn("__spend_day", day)
    priced = spend.join(rate, (F.col("currency") == F.col("__currency")) & (F.col("__spend_day") == F.col("__day")), "left")
    usd = F.when(F.col("currency") == settings.reporting_currency, F.col("spend_native")).otherwise(
        money(F.col("spend_native") * F.col("usd_rate"))
    )
    ours = priced.groupBy("stat_hour_utc").agg(F.sum(usd).cast(MONEY).alias("spend_ours"))
    truth = keep_latest(
        totals.where(F.col("platform") == "tiktok").select("stat_hour_utc", "spend_usd", "load_epoch", "data_source"),
        ["stat_hour_utc"], ["load_epoch", "data_source", "spend_usd"],
    ).select("stat_hour_utc", F.col("spend_usd").alias("spend_truth"))
    diff = (F.col("spend_ours") - F.col("spend_truth")).cast(MONEY)
    hours = reconcile(ours, truth, ["stat_hour_utc"], "spend_ours", "spend_truth").select(
        "stat_hour_utc", day.alias("spend_date"), F.col("spend_ours").cast(MONEY).alias("spend_ours"),
        F.col("spend_truth").cast(MONEY).alias("spend_truth"), diff.alias("diff"),
        safe_ratio(F.abs(diff), F.col("spend_truth")).alias("diff_pct"),
    )
    failing = gate.where(F.col("platform") == "tiktok").select(F.col("spend_date").alias("__failing")).distinct()
    return hours.join(failing, F.col("spend_date") == F.col("__failing"), "left").select(
        *hours.columns,
        F.coalesce(F.col("diff_pct") > settings.reconciliation_tolerance, F.lit(False)).alias("over_tolerance"),
        F.col("__failing").isNotNull().alias("day_fails"),
    )


def campaign_spend_pacing(spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """Each campaign's spend in a month against the share of its budget for the days so far.

    More than a tenth above or below that share is over- or under-delivery.
    """
    def month(day: str) -> Column:
        return F.trunc(day, "month")

    latest = spend.agg(F.max("spend_date")).scalar()
    spent = spend.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id", month("spend_date").alias("month")).agg(
        F.coalesce(F.sum("spend_usd"), F.lit(0)).cast(MONEY).alias("spend_usd")
    )
    planned = keep_latest(
        budgets.where(F.col("campaign_id").isNotNull())
        .select("campaign_id", month("month").alias("month"), "budget_usd", "load_epoch", "data_source"),
        ["campaign_id", "month"], ["load_epoch", "data_source", "budget_usd"],
    ).select("campaign_id", "month", "budget_usd")
    rows = spent.join(planned, ["campaign_id", "month"], "full").withColumn(
        "through_date", F.least(F.last_day("month"), latest)
    )
    days = F.greatest(F.datediff("through_date", "month") + 1, F.lit(0))
    expected = money(F.col("budget_usd") * days / F.day(F.last_day("month")))
    rows = rows.select(
        "campaign_id", "month", "through_date", F.coalesce("spend_usd", F.lit(0)).cast(MONEY).alias("spend_usd"),
        "budget_usd", expected.alias("expected_usd"),
    )
    spend_tenths, expected_usd = F.col("spend_usd") * 10, F.col("expected_usd")
    return rows.withColumn(
        "status",
        F.when(expected_usd.isNull(), "no_budget").when(spend_tenths > expected_usd * 11, "over")
        .when(spend_tenths < expected_usd * 9, "under").otherwise("on_track"),
    )
