"""Audits of the raw feeds: duplication, restatements, renames, gaps, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import MONEY, Settings
from acqlens.functions import clean_campaign_id, date_start_utc, from_micros, local_date, round_ratio, utc_date
from acqlens.sources.schemas import FEEDS
from acqlens.sources.tables import Feeds


def _spend_ids(spend: DataFrame) -> DataFrame:
    return spend.where(F.col("campaign_id").isNotNull()).select(F.col("campaign_id").alias("__spend_id")).distinct()


def campaign_id_cleaning_profile(raw_events: DataFrame, spend: DataFrame) -> DataFrame:
    """Each distinct raw event campaign id, what it cleans to, and how often."""
    forms = raw_events.groupBy(F.col("campaign_id").alias("raw_campaign_id")).agg(F.count(F.lit(1)).alias("row_count"))
    forms = forms.withColumn("cleaned_campaign_id", clean_campaign_id("raw_campaign_id"))
    ids = _spend_ids(spend)
    joined = forms.join(ids, forms["cleaned_campaign_id"] == ids["__spend_id"], "left")
    return joined.select(
        "raw_campaign_id", "cleaned_campaign_id", "row_count", F.col("__spend_id").isNotNull().alias("matches_spend")
    )


def spend_join_coverage(kept_raw_events: DataFrame, spend: DataFrame) -> DataFrame:
    """How many paid events reach a spending campaign with and without cleaning.

    Events are counted per raw id first, so only the few ids are joined.
    """
    ids = _spend_ids(spend)
    per_id = kept_raw_events.groupBy(F.col("campaign_id").alias("raw_id")).agg(F.count(F.lit(1)).alias("n"))
    paid = per_id.withColumn("clean_id", clean_campaign_id("raw_id")).where(F.col("clean_id").isNotNull())
    raw_hit = ids.select(F.col("__spend_id").alias("__raw_hit"))
    clean_hit = ids.select(F.col("__spend_id").alias("__clean_hit"))
    flagged = paid.join(raw_hit, paid["raw_id"] == raw_hit["__raw_hit"], "left").join(
        clean_hit, F.col("clean_id") == clean_hit["__clean_hit"], "left"
    )
    agg = flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("paid_events"),
        F.coalesce(F.sum(F.when(F.col("__raw_hit").isNotNull(), F.col("n"))), F.lit(0)).alias("matched_raw"),
        F.coalesce(F.sum(F.when(F.col("__clean_hit").isNotNull(), F.col("n"))), F.lit(0)).alias("matched_clean"),
    )
    return agg.select(
        F.col("paid_events").cast("bigint"), F.col("matched_raw").cast("bigint"), F.col("matched_clean").cast("bigint"),
        (F.col("paid_events") - F.col("matched_clean")).cast("bigint").alias("unmatched_clean"),
    )


def duplicate_event_report(raw_events: DataFrame) -> DataFrame:
    """Exact copies, superseded resends and what deduplication removes.

    Deduplication keeps one row per event id (rows without an id count as one event), so distinct rows and ids
    come from one pass over the feed.
    """
    copies = raw_events.groupBy(*raw_events.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = copies.groupBy("event_id").agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        (F.min("received_at_utc") < F.max("received_at_utc")).alias("has_versions"),
    )
    zero = F.lit(0)
    raw_rows, distinct_rows = F.coalesce(F.sum("rows"), zero), F.coalesce(F.sum("distinct_rows"), zero)
    return per_id.agg(
        raw_rows.cast("bigint").alias("raw_rows"),
        F.count("event_id").alias("distinct_event_ids"),
        distinct_rows.cast("bigint").alias("distinct_rows"),
        (raw_rows - distinct_rows).cast("bigint").alias("exact_copy_rows"),
        (raw_rows - F.count(F.lit(1))).cast("bigint").alias("superseded_rows"),
        F.count_if("has_versions").alias("ids_with_versions"),
    )


def _restatements(df: DataFrame, feed: str, period: F.Column, order: list[str], amount: F.Column) -> DataFrame:
    keyed = df.select(
        period.alias("period_start"), F.col("__campaign_id").alias("campaign_id"), amount.cast(MONEY).alias("amount"),
        F.struct(*[F.col(c) for c in order], amount.cast(MONEY)).alias("__order"),
    )
    agg = keyed.groupBy("period_start", "campaign_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("amount").alias("__amounts"),
        F.min_by("amount", "__order").alias("first_amount"),
        F.max_by("amount", "__order").alias("final_amount"),
    )
    return agg.where((F.col("versions") >= 2) & (F.col("__amounts") >= 2)).select(
        F.lit(feed).alias("feed"), "period_start", "campaign_id", "versions", "first_amount", "final_amount",
        (F.col("final_amount") - F.col("first_amount")).cast(MONEY).alias("delta"),
    )


def spend_restatement_report(feeds: Feeds) -> DataFrame:
    """Spend keys delivered more than once with differing amounts.

    Versions are ordered as each prep model orders them (Meta by export
    time then load, the others by load), the landing file breaking ties
    and, among rows still tied, the amount.
    """
    meta = _restatements(
        feeds.meta_spend_export.withColumn("__campaign_id", F.col("campaign.id")),
        "meta", date_start_utc("date"), ["export_ts", "load_epoch", "data_source"], F.col("metrics.spend_usd"),
    )
    google = _restatements(
        feeds.google_ads_spend.withColumn("__campaign_id", F.col("campaign_id")),
        "google", date_start_utc("date"), ["load_epoch", "data_source"], from_micros("cost_micros"),
    )
    tiktok = _restatements(
        feeds.tiktok_spend_hourly.withColumn("__campaign_id", F.col("campaign_id")),
        "tiktok", F.col("stat_hour_utc"), ["load_epoch", "data_source"], F.col("spend"),
    )
    return meta.unionByName(google).unionByName(tiktok)


def _renames(df: DataFrame, feed: str, period: str, day: F.Column) -> DataFrame:
    named = F.col("campaign_name").isNotNull()
    agg = df.groupBy("campaign_id").agg(
        F.count_distinct("campaign_name").alias("names"),
        F.min_by(F.when(named, F.col("campaign_name")), F.when(named, F.struct(F.col(period), F.col("campaign_name")))).alias("first_name"),
        F.max_by("campaign_name", F.when(named, F.struct(F.col(period), F.col("campaign_name")))).alias("last_name"),
        F.min(day).alias("first_seen"),
        F.max(day).alias("last_seen"),
    )
    return agg.where(F.col("names") >= 2).select(
        F.lit(feed).alias("feed"), "campaign_id", "names", "first_name", "last_name", "first_seen", "last_seen"
    )


def campaign_rename_report(meta: DataFrame, google: DataFrame, tiktok_hourly: DataFrame) -> DataFrame:
    """Campaigns reported under two or more names, per feed."""
    return (
        _renames(meta, "meta", "spend_date", F.col("spend_date"))
        .unionByName(_renames(google, "google", "spend_date", F.col("spend_date")))
        .unionByName(_renames(tiktok_hourly, "tiktok", "stat_hour_utc", utc_date("stat_hour_utc")))
    )


def _missing_days(dates: DataFrame, feed: str) -> DataFrame:
    present = dates.select(F.col("spend_date").alias("__present")).where(F.col("__present").isNotNull()).distinct()
    span = present.agg(F.min("__present").alias("lo"), F.max("__present").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    missing = calendar.join(present, calendar["missing_date"] == present["__present"], "left_anti")
    return missing.select(F.lit(feed).alias("feed"), "missing_date")


def missing_spend_days(meta: DataFrame, google: DataFrame, tiktok_daily: DataFrame) -> DataFrame:
    """Days inside each spend feed's own date range on which it has no row."""
    return (
        _missing_days(meta, "meta")
        .unionByName(_missing_days(google, "google"))
        .unionByName(_missing_days(tiktok_daily, "tiktok"))
    )


def missing_fx_rates(tiktok_daily: DataFrame, rates: DataFrame, settings: Settings) -> DataFrame:
    """Currency-days of TikTok spend with no exchange rate, and the spend left unconverted."""
    foreign = tiktok_daily.where(~F.col("currency").eqNullSafe(F.lit(settings.reporting_currency)))
    r = rates.select(F.col("currency").alias("__rate_currency"), F.col("rate_date").alias("__rate_date"))
    unmatched = foreign.join(
        r, (foreign["currency"] == r["__rate_currency"]) & (foreign["spend_date"] == r["__rate_date"]), "left_anti"
    )
    return unmatched.groupBy("currency", "spend_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("spend_native").cast(MONEY).alias("spend_native")
    )


def late_event_counts(events: DataFrame, settings: Settings) -> DataFrame:
    """Per report-zone event day: events, those received on a later day, worst delay."""
    days_late = F.datediff(local_date("received_at_utc", settings.report_timezone), F.to_date("event_at_local"))
    return (
        events.select(F.to_date("event_at_local").alias("event_date"), days_late.alias("__late"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("__late") > 0).alias("late_events"),
            F.coalesce(F.max(F.when(F.col("__late") > 0, F.col("__late"))), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )


def feed_row_count_deltas(feeds: Feeds) -> DataFrame:
    """Rows per feed and load day against the feed's previous load day."""
    parts = [df.groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count")).withColumn("feed", F.lit(n)) for n, df in feeds.feeds().items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    prev = F.lag("row_count").over(Window.partitionBy("feed").orderBy("load_date"))
    with_prev = counts.withColumn("previous_rows", prev)
    delta = F.col("row_count") - F.col("previous_rows")
    return with_prev.select(
        "feed", "load_date", "row_count", "previous_rows", delta.alias("delta"),
        round_ratio(F.col("delta").cast("decimal(20,0)") / F.col("previous_rows").cast("decimal(20,0)")).alias("change_pct"),
    ).select("feed", "load_date", "row_count", "previous_rows", "delta", "change_pct")


def feed_dedup_summary(feeds: Feeds) -> DataFrame:
    """Per feed: raw rows, rows kept by newest-per-key deduplication, multi-row keys.

    Deduplication keeps exactly one row per key, so the kept rows are the
    number of distinct keys; one aggregation per feed gives all three.
    """
    parts = []
    for name, df in feeds.feeds().items():
        keys = [F.col(k) for k in FEEDS[name].dedup_key]
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.sum("n").cast("bigint").alias("raw_rows"),
                F.count(F.lit(1)).cast("bigint").alias("kept_rows"),
                F.count_if(F.col("n") >= 2).cast("bigint").alias("multi_version_keys"),
            ).select(
                F.lit(name).alias("feed"), F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"), "kept_rows",
                (F.coalesce("raw_rows", F.lit(0)) - F.col("kept_rows")).alias("dropped_rows"), "multi_version_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
