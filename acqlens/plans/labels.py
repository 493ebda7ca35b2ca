"""Historized campaign labels and the report labelled as of each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import ORGANIC_CHANNEL, ORGANIC_KEY
from acqlens.plans.models import REPORT_COLUMNS, report_rows
from acqlens.functions import safe_ratio

_LABEL = ("channel", "platform", "campaign_name")


def campaign_mapping_scd2(spend: DataFrame) -> DataFrame:
    """Validity intervals of each campaign's (channel, platform, name).

    A campaign's label on a spend day is the greatest label among that
    day's rows (NULL lowest).  Consecutive spend days with equal labels
    (NULL equal to NULL) form one version; gaps between spend days are
    ignored.  ``valid_to`` is the day before the next version starts.
    """
    daily = (
        spend.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "spend_date")
        .agg(F.max(F.struct(*[F.col(c) for c in _LABEL])).alias("label"))
    )
    by_campaign = Window.partitionBy("campaign_id").orderBy("spend_date")
    changed = ~F.lag("label").over(by_campaign).eqNullSafe(F.col("label"))
    flagged = daily.withColumn("__new", F.when(changed, 1).otherwise(0))
    numbered = flagged.withColumn(
        "__version", F.sum("__new").over(by_campaign.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = numbered.groupBy("campaign_id", "__version").agg(
        F.min("spend_date").alias("valid_from"), F.first("label").alias("label")
    )
    by_version = Window.partitionBy("campaign_id").orderBy("valid_from")
    next_from = F.lead("valid_from").over(by_version)
    return versions.select(
        "campaign_id",
        "valid_from",
        F.date_sub(next_from, 1).alias("valid_to"),
        *[F.col(f"label.{c}").alias(c) for c in _LABEL],
        next_from.isNull().alias("is_current"),
    )


def labels_by_date(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two equi-joinable views of the label history.

    ``closed``: one row per (campaign, day) covered by a closed version.
    ``ends``: one row per campaign with its first and its current version,
    which label days before the history and days from the current version
    on.  Together they label any date without a range join.
    """
    closed = versions.where(~F.col("is_current")).select(
        F.col("campaign_id").alias("__c_campaign"),
        F.explode(F.sequence("valid_from", "valid_to")).alias("__c_date"),
        *[F.col(c).alias(f"__c_{c}") for c in _LABEL],
    )
    w = Window.partitionBy("campaign_id").orderBy("valid_from")
    ranked = versions.withColumn("__rank", F.row_number().over(w))
    first = ranked.where(F.col("__rank") == 1).select(
        F.col("campaign_id").alias("__e_campaign"), F.col("valid_from").alias("__first_from"),
        *[F.col(c).alias(f"__first_{c}") for c in _LABEL],
    )
    current = versions.where(F.col("is_current")).select(
        F.col("campaign_id").alias("__cur_campaign"), F.col("valid_from").alias("__current_from"),
        *[F.col(c).alias(f"__current_{c}") for c in _LABEL],
    )
    ends = first.join(current, first["__e_campaign"] == current["__cur_campaign"], "inner").drop("__cur_campaign")
    return closed, ends


def marketing_performance_point_in_time(spend: DataFrame, facts: DataFrame, versions: DataFrame) -> DataFrame:
    """The daily report with each row labelled as its campaign was on that date.

    Dates before a campaign's first version take the first version; the
    organic key keeps the Organic channel; campaigns that never spent keep
    NULL labels.
    """
    metrics = report_rows(spend, facts)
    closed, ends = labels_by_date(versions)
    j = metrics.join(ends, metrics["campaign_key"] == ends["__e_campaign"], "left").join(
        closed,
        (F.col("campaign_key") == closed["__c_campaign"]) & (F.col("date") == closed["__c_date"]),
        "left",
    )
    organic = F.col("campaign_key") == F.lit(ORGANIC_KEY)

    def label(c: str) -> F.Column:
        chosen = (
            F.when(F.col("__e_campaign").isNull(), F.lit(None).cast("string"))
            .when(F.col("date") >= F.col("__current_from"), F.col(f"__current_{c}"))
            .when(F.col("date") < F.col("__first_from"), F.col(f"__first_{c}"))
            .otherwise(F.col(f"__c_{c}"))
        )
        organic_value = F.lit(ORGANIC_CHANNEL) if c == "channel" else F.lit(None).cast("string")
        return F.when(organic, organic_value).otherwise(chosen).alias(c)

    out = j.select(
        "date", label("channel"), label("platform"),
        F.nullif(F.col("campaign_key"), F.lit(ORGANIC_KEY)).alias("campaign_id"),
        label("campaign_name"),
        "spend_usd", "installs", "trials", "purchases", "gross_revenue", "refund_amount", "net_revenue",
        safe_ratio("spend_usd", "purchases").alias("cac"),
        safe_ratio("net_revenue", "spend_usd").alias("roas"),
    )
    return out.select(*REPORT_COLUMNS).orderBy("date", "channel", "campaign_id")
