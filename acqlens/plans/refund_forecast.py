"""Refunds still to come on recent charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import MONEY, Settings
from acqlens.plans.prep import billing_transactions_clean


def forecast_pending_refunds(raw: DataFrame, settings: Settings, as_of: date) -> DataFrame:
    """Charged, refunded and still expected refunds per charge day, as known after the loads of ``as_of``.

    For each number of days after a charge, the refunds that arrived then are
    set against the charges old enough to have shown them.  A charge day can
    still expect the rates of all ages that it hasn't reached.  Each rate rests
    on all charge days that can tell it, so young days don't pull it down.

    Without refunds so far nothing is expected.  Refunds whose charge isn't
    known are left out.
    """
    known = raw.where(F.col("load_date") <= F.lit(as_of))
    clean = billing_transactions_clean(known, settings)
    charges = clean.where(F.col("type") == "charge").select(
        "transaction_id", F.to_date("created_at_local").alias("charge_date"), "amount_usd"
    )
    arrived = known.groupBy(F.col("transaction_id").alias("__refund")).agg(F.min("load_date").alias("arrived"))
    refunds = clean.where((F.col("type") == "refund") & F.col("original_transaction_id").isNotNull())
    refunds = refunds.join(arrived, refunds["transaction_id"] == arrived["__refund"]).groupBy(
        F.col("original_transaction_id").alias("__charge"), "arrived"
    ).agg((-F.sum("amount_usd")).alias("refunded"))
    refunds = refunds.join(charges, refunds["__charge"] == charges["transaction_id"]).groupBy("charge_date", "arrived").agg(
        F.sum("refunded").alias("refunded")
    )

    # From here on rows are days, not transactions, so one task can order them.
    age, none = F.datediff(F.lit(as_of), F.col("charge_date")), F.lit(0).cast(MONEY)
    charged = charges.groupBy("charge_date").agg(F.sum("amount_usd").alias("charged"))
    lags = refunds.groupBy(F.greatest(F.datediff("arrived", "charge_date"), F.lit(0)).alias("days")).agg(F.sum("refunded").alias("late"))
    days = charged.select(age.alias("days"), "charge_date", "charged", none.alias("late")).unionByName(
        lags.select("days", F.lit(None).cast("date").alias("charge_date"), none.alias("charged"), "late")
    )
    oldest_first = Window.orderBy(F.desc("days"))
    shown = F.sum("charged").over(oldest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rates = days.withColumn("rate", F.coalesce(F.try_divide(F.col("late").cast("double"), shown.cast("double")), F.lit(0.0)))
    to_come = F.sum("rate").over(oldest_first.rangeBetween(Window.unboundedPreceding, -1))
    rates = rates.withColumn("to_come", F.coalesce(to_come, F.lit(0.0))).where(F.col("charge_date").isNotNull())

    so_far = refunds.groupBy(F.col("charge_date").alias("__date")).agg(F.sum("refunded").alias("refunded"))
    return rates.join(so_far, rates["charge_date"] == so_far["__date"], "left").select(
        "charge_date", F.col("charged").cast(MONEY).alias("charged_usd"),
        F.coalesce("refunded", none).cast(MONEY).alias("refunded_usd"),
        F.greatest(F.col("charged").cast("double") * F.col("to_come"), F.lit(0.0)).alias("expected_refunds_usd"),
    )
