"""Spend and reconciliation after each load day, from version intervals.

Every spend row version is valid over [valid_from, valid_until) load days.
A TikTok daily row is the sum of its valid hourly versions converted at the
rate valid for its day, so its timeline merges the hourly changes with the
rate changes of that currency-day.  Values enter as +v when a state starts
and -v when it ends, and running sums over load days give each snapshot;
no row is repeated per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import MONEY, Settings
from acqlens.functions import from_micros, money, safe_ratio
from acqlens.operators import newest_as_of
from acqlens.plans import prep
from acqlens.sources.tables import SNAPSHOT, Feeds

CUT = "__cut"
NEXT = "__next"


def steps(df: DataFrame, keys: Sequence[str | Column], values: dict[str, Column], start: str = CUT, end: str = NEXT) -> DataFrame:
    """+values at ``start`` and -values at ``end`` (when set), keyed by ``keys`` and ``CUT``."""
    on = F.struct(F.col(start).alias(CUT), *[v.alias(n) for n, v in values.items()])
    off = F.struct(F.col(end).alias(CUT), *[(-v).alias(n) for n, v in values.items()])
    # Both come from one pass; a union would work out df twice.
    both = F.array_compact(F.array(on, F.when(F.col(end).isNotNull(), off)))
    rows = df.select(*keys, F.explode(both).alias("__step"))
    return rows.select(*[c for c in rows.columns if c != "__step"], *[F.col(f"__step.{c}").alias(c) for c in (CUT, *values)])


def with_next(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the key's next load day of change as ``NEXT``."""
    return df.withColumn(NEXT, F.lead(CUT).over(Window.partitionBy(*keys).orderBy(CUT)))


def running(df: DataFrame, keys: Sequence[str], sums: Sequence[str], lasts: Sequence[str] = ()) -> DataFrame:
    """Per key and load day: running sums of ``sums`` and the last non-NULL ``lasts``."""
    w = Window.partitionBy(*keys).orderBy(CUT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_cut = df.groupBy(*keys, CUT).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in lasts])
    return per_cut.select(
        *keys, CUT,
        *[F.sum(c).over(w).alias(c) for c in sums],
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in lasts],
    )


def _versions(raw: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return newest_as_of(raw, keys, order).withColumnRenamed("valid_from", CUT).withColumnRenamed("valid_until", NEXT)


def spend_row_deltas(feeds: Feeds, settings: Settings) -> DataFrame:
    """Signed changes of spend rows: (CUT, spend_date, account_id, campaign_id, spend, rows).

    ``spend`` counts NULL (unconverted) spend as 0; ``rows`` counts rows.
    """
    keys = ["spend_date", "account_id", "campaign_id"]
    one = F.lit(1).cast("bigint")
    meta = _versions(prep.meta_columns(feeds.meta_spend_export, by=("load_date",)), list(prep.META_KEY), list(prep.META_VERSION))
    meta_d = steps(meta, keys, {"spend": F.coalesce(F.col("spend_usd"), F.lit(0)).cast(MONEY), "rows": one})
    google_slim = feeds.google_ads_spend.select(
        "load_date", F.col("date").alias("spend_date"), F.col("customer_id").alias("account_id"), "campaign_id",
        "campaign_name", "cost_micros", "load_epoch", "data_source",
    )
    google = _versions(google_slim, ["spend_date", "campaign_id"], ["load_epoch", "data_source"])
    google_d = steps(google, keys, {"spend": from_micros("cost_micros"), "rows": one})
    return meta_d.unionByName(google_d).unionByName(_tiktok_deltas(feeds, settings))


def _tiktok_deltas(feeds: Feeds, settings: Settings) -> DataFrame:
    hourly = _versions(prep.tiktok_columns(feeds.tiktok_spend_hourly, by=("load_date",)), ["stat_hour_utc", "campaign_id"], ["load_epoch", "data_source"])
    hourly = prep.tiktok_finish(hourly, settings, by=(CUT, NEXT))
    group = ["spend_date", "account_id", "campaign_id", "currency"]
    day = hourly.withColumn("spend_date", F.to_date("stat_hour_local"))
    native = steps(day, group, {"native": F.col("spend_native"), "active": F.lit(1).cast("bigint")})

    rates = _versions(
        feeds.forex_rates.select("load_date", F.col("date").alias("rate_date"), "currency", F.col("usd_rate").cast("decimal(15,9)").alias("usd_rate"), "load_epoch", "data_source"),
        ["rate_date", "currency"], ["load_epoch", "data_source"],
    ).select(F.col("rate_date").alias("__r_date"), F.col("currency").alias("__r_cur"), CUT, F.struct(F.col("usd_rate").alias("rate")).alias("rate"))
    groups = native.select(*group).distinct()
    rate_rows = groups.join(rates, (groups["spend_date"] == rates["__r_date"]) & (groups["currency"] == rates["__r_cur"]), "inner").select(
        *group, CUT, F.lit(None).cast(native.schema["native"].dataType).alias("native"), F.lit(0).cast("bigint").alias("active"), "rate"
    )
    timeline = running(
        native.withColumn("rate", F.lit(None).cast(rates.schema["rate"].dataType)).unionByName(rate_rows),
        group, ["native", "active"], ["rate"],
    )
    usd = F.when(F.col("currency") == F.lit(settings.reporting_currency), F.col("native").cast(MONEY)).otherwise(
        money(F.col("native").cast(MONEY) * F.col("rate.rate"))
    )
    live = with_next(timeline, group).where(F.col("active") > 0)
    return steps(
        live, ["spend_date", "account_id", "campaign_id"],
        {"spend": F.coalesce(usd, F.lit(0)).cast(MONEY), "rows": F.lit(1).cast("bigint")},
    )


def labelled_deltas(deltas: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spend deltas joined to the lookup like spend_daily: k listings repeat a row k times."""
    lookup = accounts.select(F.col("account_id").alias("__account_id"), "platform")
    return deltas.join(lookup, deltas["account_id"] == lookup["__account_id"], "left").drop("__account_id")


def snapshot_grid(feeds: Feeds, names: Sequence[str] | None, keys: DataFrame) -> DataFrame:
    """Every snapshot for every row of ``keys`` (a small set such as platforms).

    The snapshot list is bounded by calendar days and is embedded in the plan.
    """
    days = sorted(r[0] for r in feeds.load_dates(names).collect())
    return keys.select("*", F.explode(F.array(*[F.lit(d) for d in days])).alias(SNAPSHOT))


def reconciliation_history(feeds: Feeds, settings: Settings, names: Sequence[str]) -> DataFrame:
    """Per snapshot and platform: reconciled days, days over tolerance, unchecked days, summed diff."""
    ours = labelled_deltas(spend_row_deltas(feeds, settings), feeds.account_channel_map)
    ours = ours.select(F.col(CUT), "spend_date", "platform", "spend", "rows", F.lit(None).cast("struct<truth:decimal(22,9)>").alias("truth"))
    totals = _versions(
        feeds.platform_daily_totals.select("load_date", F.col("date").alias("spend_date"), "platform", F.col("spend_usd").cast(MONEY).alias("spend_usd"), "load_epoch", "data_source"),
        ["spend_date", "platform"], ["load_epoch", "data_source"],
    ).select(CUT, "spend_date", "platform", F.lit(0).cast(MONEY).alias("spend"), F.lit(0).cast("bigint").alias("rows"),
             F.struct(F.col("spend_usd").alias("truth")).alias("truth"))
    timeline = with_next(running(ours.unionByName(totals), ["spend_date", "platform"], ["spend", "rows"], ["truth"]), ["spend_date", "platform"])
    has_ours = F.col("rows") > 0
    spend_ours = F.when(has_ours, F.col("spend")).otherwise(F.lit(0)).cast(MONEY)
    truth = F.coalesce(F.col("truth.truth"), F.lit(0)).cast(MONEY)
    diff = (spend_ours - truth).cast(MONEY)
    pct = safe_ratio(F.abs(diff), truth)
    live = timeline.where(has_ours | F.col("truth").isNotNull()).select(
        "platform", CUT, NEXT, diff.alias("diff"), pct.alias("pct")
    )
    tol = F.lit(settings.reconciliation_tolerance)
    d = steps(live, ["platform"], {
        "days": F.lit(1).cast("bigint"),
        "over": F.when(F.col("pct") > tol, 1).otherwise(0).cast("bigint"),
        "unchecked": F.when(F.col("pct").isNull(), 1).otherwise(0).cast("bigint"),
        "diff": F.col("diff"),
    })
    per_cut = d.groupBy("platform", CUT).agg(*[F.sum(c).alias(c) for c in ("days", "over", "unchecked", "diff")])
    grid = snapshot_grid(feeds, names, per_cut.select("platform").distinct())
    events = per_cut.select("platform", F.col(CUT).alias(SNAPSHOT), "days", "over", "unchecked", "diff", F.lit(0).alias("__kind"))
    queries = grid.select("platform", SNAPSHOT, *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ("days", "over", "unchecked", "diff")], F.lit(1).alias("__kind"))
    w = Window.partitionBy("platform").orderBy(SNAPSHOT, "__kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = events.unionByName(queries).select(
        "platform", SNAPSHOT, "__kind", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(c) for c in ("days", "over", "unchecked", "diff")]
    ).where((F.col("__kind") == 1) & (F.col("days") > 0))
    return sums.select(
        SNAPSHOT, "platform", F.col("days").cast("bigint").alias("days"),
        F.col("over").cast("bigint").alias("days_over_tolerance"),
        F.col("unchecked").cast("bigint").alias("days_unchecked"),
        F.col("diff").cast(MONEY).alias("diff"),
    )
