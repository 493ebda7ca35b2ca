"""Expected revenue of users who are too new to have earned it yet."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.config import MONEY
from acqlens.plans import models
from acqlens.sources.storage import stored

#: Days after the install whose data a prediction may use, and the day it is made for.
KNOWN_DAYS, TARGET_DAYS = 3, 30
#: Users whose revenue became final in the last two weeks test the model; older ones train it.
TEST_DAYS = 14
#: Devices without an advertising id share this one, which therefore is no single user.
NO_DEVICE = "00000000-0000-0000-0000-000000000000"
FEATURES = ["trials", "purchases", "gross_d3", "revenue_d3"]


def early_behaviour(ft: DataFrame, events: DataFrame, billing: DataFrame) -> DataFrame:
    """Per installed user: what they did and paid up to day 3, and their net revenue up to day 30.

    Everything is summed per user and day before the join, so one device id with a
    large share of the rows is combined where it is read.
    """
    zero, no_money = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)
    paid = models.user_revenue_daily(billing).select(
        "user_id", "day", zero.alias("trials"), zero.alias("purchases"), "gross_revenue", "net_revenue"
    )
    done = models.user_conversions_daily(events).select(
        "user_id", "day", "trials", "purchases", no_money.alias("gross_revenue"), no_money.alias("net_revenue")
    )
    daily = paid.unionByName(done).withColumnRenamed("user_id", "__user")
    users = ft.where(F.col("user_id").isNotNull()).select("user_id", F.to_date("first_install_at_local").alias("install_date"))
    age = F.datediff("day", "install_date")
    early, whole = age.between(0, KNOWN_DAYS), age.between(0, TARGET_DAYS)

    def total(column, days, kind):
        return F.coalesce(F.sum(F.when(days, F.col(column))), F.lit(0)).cast(kind)

    return users.join(daily, users["user_id"] == daily["__user"], "left").groupBy("user_id", "install_date").agg(
        total("trials", early, "bigint").alias("trials"),
        total("purchases", early, "bigint").alias("purchases"),
        total("gross_revenue", early, MONEY).alias("gross_d3"),
        total("net_revenue", early, MONEY).alias("revenue_d3"),
        total("net_revenue", whole, MONEY).alias("revenue_d30"),
    )


def predict_user_value(ft: DataFrame, events: DataFrame, billing: DataFrame) -> DataFrame:
    """Each installed user's expected net revenue up to day 30, from what they did up to day 3.

    A linear model learns from users whose day 30 lies at least two weeks
    back.  ``split`` says whether a user trained it, tests it or is still to
    be scored.  Without training users the revenue so far is the prediction.
    """
    as_of = billing.where(F.col("type") == "charge").agg(F.max(F.to_date("created_at_local"))).first()[0]
    due = F.date_add("install_date", TARGET_DAYS)
    last = F.lit(as_of).cast("date")
    split = F.when(due > last, "score").when(F.date_add(due, TEST_DAYS) > last, "test").otherwise("train")
    users = early_behaviour(ft, events, billing).where(F.date_add("install_date", KNOWN_DAYS) <= last).withColumn("split", split)
    users = stored(users, "user_value")  # learning and predicting read them again and again
    inputs = users.withColumns({f"__{c}": F.col(c).cast("double") for c in [*FEATURES, "revenue_d30"]})
    inputs = VectorAssembler(inputCols=[f"__{c}" for c in FEATURES], outputCol="__features").transform(inputs)
    train = inputs.where((F.col("split") == "train") & (F.col("user_id") != NO_DEVICE))
    if train.isEmpty():
        predicted = inputs.withColumn("predicted_d30", F.col("__revenue_d3"))
    else:
        model = LinearRegression(
            featuresCol="__features", labelCol="__revenue_d30", predictionCol="predicted_d30", regParam=0.01, solver="normal"
        )
        predicted = model.fit(train).transform(inputs)
    return predicted.select("user_id", "install_date", "split", "revenue_d3", "predicted_d30")
