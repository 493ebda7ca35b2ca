"""Report totals after each load day, from per-key version histories.

Tagging every row with each later load day grows the data by the length
of the history.  Instead each key's versions become validity intervals
over load days (``newest_as_of``), and every measure is written as
+value where a state starts and -value where it ends; a running sum over
load days then gives the totals as of each day.

* First touch per user over time is the minimum over the install
  versions valid at each of the user's breakpoints.  Versions are grouped by
  (start, end) first, so the work per user is bounded by load days, not rows.
* Conversions and revenue are summed per (user, day, load day) first;
  each of these changes is then credited to the campaign of every first
  touch that stands on its load day or later, for as long as it stands.
* Spend rows follow the same intervals (``spend_history``).  The report
  repeats a day's facts for every extra spend row of the same campaign and
  day, so facts and spend-row counts are followed together per
  (date, campaign) and facts x (rows - 1) is added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.config import MONEY, ORGANIC_KEY, Settings
from acqlens.operators import newest_as_of
from acqlens.plans import prep, spend_history
from acqlens.sources.tables import SNAPSHOT, Feeds

CUT = "__cut"
COUNTS = ("installs", "trials", "purchases")
_INTERVAL = ("valid_from", "valid_until")


def _event_versions(feeds: Feeds, settings: Settings) -> DataFrame:
    slim = feeds.attribution_events.select(*prep.EVENT_COLUMNS, "load_date")
    versions = newest_as_of(slim, ["event_id"], ["received_at_utc", "load_epoch", "data_source"])
    return prep.clean_events(versions, settings, by=_INTERVAL)


def _billing_versions(feeds: Feeds, settings: Settings) -> DataFrame:
    slim = prep.billing_columns(feeds.billing_transactions, by=("load_date",))
    versions = newest_as_of(slim, ["transaction_id"], ["load_epoch", "data_source"])
    return prep.billing_finish(versions, settings, by=_INTERVAL)


def first_touch_timeline(events: DataFrame) -> DataFrame:
    """Per user: the load days between which a first touch stood, in order, with its campaign and local day.

    ``spans`` has an entry each time one of these changes, and none while the user has no install.
    """
    version = F.struct("event_at_utc", "event_id", _key_of(F.col("campaign_id")).alias("campaign_key"), F.to_date("event_at_local").alias("day"))
    installs = events.where(F.col("event_type") == "install")
    # Versions of the same load days are combined where they are read, so a user's list is bounded by load days, not rows.
    first = installs.groupBy("user_id", *_INTERVAL).agg(F.min(version).alias("first"))
    users = first.groupBy("user_id").agg(F.collect_list(F.struct(*_INTERVAL, "first")).alias("versions"))

    def standing(since: Column) -> Column:
        valid = F.filter("versions", lambda v: (v["valid_from"] <= since) & (v["valid_until"].isNull() | (since < v["valid_until"])))
        return F.array_min(F.transform(valid, lambda v: v["first"]))

    def credit(state: Column) -> Column:
        return F.struct(state["first"]["campaign_key"], state["first"]["day"])

    points = F.array_sort(F.array_distinct(F.array_compact(F.concat("versions.valid_from", "versions.valid_until"))))
    states = users.select("user_id", "versions", points.alias("points")).select(
        "user_id", F.transform("points", lambda p: F.struct(p.alias("since"), standing(p).alias("first"))).alias("states")
    )
    changes = states.select(
        "user_id", F.filter("states", lambda s, i: (i == 0) | (credit(s) != credit(F.get("states", i - 1)))).alias("changes")
    )
    spans = F.transform(
        "changes",
        lambda s, i: F.struct(
            s["since"].alias("since"), F.get("changes", i + 1)["since"].alias("until"),
            s["first"]["campaign_key"].alias("campaign_key"), s["first"]["day"].alias("day"),
        ),
    )
    return changes.select("user_id", F.filter(spans, lambda s: s["campaign_key"].isNotNull()).alias("spans"))


def _key_of(campaign_id: Column) -> Column:
    return F.coalesce(campaign_id, F.lit(ORGANIC_KEY))


def _fact_deltas(events: DataFrame, billing: DataFrame, timeline: DataFrame, revenue: dict[str, Column]) -> DataFrame:
    """Signed changes of installs, trials, purchases and the revenue measures per (load day, date, campaign key)."""
    zero = F.lit(0).cast("bigint")
    no_money = {m: F.lit(0).cast(MONEY) for m in revenue}
    sums = ("trials", "purchases", *revenue)

    # Conversions and revenue per (user, report day, load day), signed.
    conv = events.where(F.col("event_type").isin("trial_start", "purchase") & F.col("user_id").isNotNull())
    conv_d = spend_history.steps(
        conv,
        [F.col("user_id"), F.to_date("event_at_local").alias("day")],
        {
            "trials": F.when(F.col("event_type") == "trial_start", 1).otherwise(0).cast("bigint"),
            "purchases": F.when(F.col("event_type") == "purchase", 1).otherwise(0).cast("bigint"),
            **no_money,
        },
        *_INTERVAL,
    )
    bill = billing.where(F.col("user_id").isNotNull())
    bill_d = spend_history.steps(
        bill,
        [F.col("user_id"), F.to_date("created_at_local").alias("day")],
        {"trials": zero, "purchases": zero, **revenue},
        *_INTERVAL,
    )
    deltas = conv_d.unionByName(bill_d).groupBy(F.col("user_id").alias("__user"), "day", CUT).agg(*[F.sum(m).alias(m) for m in sums])

    # A change counts for the first touch of its load day and for every later one, from where that stands to where it
    # ends.  A user's first change brings along the installs: one while a first touch exists, on its local day.
    numbered = deltas.withColumn("__number", F.row_number().over(Window.partitionBy("__user").orderBy("day", CUT)))
    users = timeline.join(numbered, timeline["user_id"] == numbered["__user"], "left")

    def entries(spans: Column, start: Callable[[Column], Column], day: Callable[[Column], Column], install: int) -> Column:
        def entry(span: Column, cut: Column, sign: int) -> Column:
            return F.struct(
                cut.alias(CUT), day(span).alias("date"), span["campaign_key"].alias("campaign_key"),
                F.lit(sign * install).cast("bigint").alias("installs"), F.lit(sign * (1 - install)).alias("sign"),
            )

        return F.flatten(F.transform(spans, lambda s: F.array(entry(s, start(s), 1), entry(s, s["until"], -1))))

    later = F.filter("spans", lambda s: s["until"].isNull() | (s["until"] > F.col(CUT)))
    facts = F.when(F.col("__number").isNotNull(), entries(later, lambda s: F.greatest(s["since"], F.col(CUT)), lambda s: F.col("day"), 0))
    installs = F.when(F.coalesce("__number", F.lit(1)) == 1, entries(F.col("spans"), lambda s: s["since"], lambda s: s["day"], 1))
    none = F.array().cast(users.select(installs.alias("e")).schema["e"].dataType)
    credited = users.select(*sums, F.explode(F.concat(F.coalesce(facts, none), F.coalesce(installs, none))).alias("e")).where(
        F.col(f"e.{CUT}").isNotNull()
    )
    return credited.groupBy(f"e.{CUT}", "e.date", "e.campaign_key").agg(
        F.sum("e.installs").alias("installs"),
        *[F.sum(F.when(F.col("e.sign") == 1, F.col(m)).when(F.col("e.sign") == -1, -F.col(m)).otherwise(F.lit(0)).cast(
            MONEY if m in revenue else "bigint"
        )).alias(m) for m in sums],
    )


def report_deltas(feeds: Feeds, settings: Settings, revenue: dict[str, Column]) -> DataFrame:
    """Signed changes of the report's measures per (load day, date, campaign key), several rows a group.

    ``revenue`` maps measures to what one transaction adds to them.  The
    key is NULL for spend without a campaign.
    """
    measures = (*COUNTS, *revenue)
    events = _event_versions(feeds, settings)
    billing = _billing_versions(feeds, settings)
    facts = _fact_deltas(events, billing, first_touch_timeline(events), revenue)
    spend = spend_history.labelled_deltas(spend_history.spend_row_deltas(feeds, settings), feeds.account_channel_map).select(
        CUT, F.col("spend_date").alias("date"), F.col("campaign_id").alias("campaign_key"), "spend", "rows"
    )

    # Report rows repeat a campaign-day's facts once per extra spend row: follow
    # facts and spend-row counts per (date, campaign) and add facts x (rows - 1).
    keys = ["date", "campaign_key"]
    no_facts = {m: F.lit(0).cast(facts.schema[m].dataType) for m in measures}
    counts = spend.where(F.col("campaign_key").isNotNull()).select(
        CUT, *keys, *[v.alias(m) for m, v in no_facts.items()], F.col("rows").alias("spend_rows")
    )
    timeline = spend_history.running(
        facts.withColumn("spend_rows", F.lit(0).cast("bigint")).unionByName(counts), keys, [*measures, "spend_rows"]
    )
    extra = F.greatest(F.col("spend_rows") - F.lit(1), F.lit(0))
    fan_out = spend_history.steps(spend_history.with_next(timeline, keys), keys, {m: F.col(m) * extra for m in measures})

    no_spend = F.lit(0).cast(MONEY).alias("spend_usd")
    return (
        facts.select(CUT, *keys, *measures, no_spend)
        .unionByName(fan_out.select(CUT, *keys, *measures, no_spend))
        .unionByName(spend.select(CUT, *keys, *[v.alias(m) for m, v in no_facts.items()], F.col("spend").alias("spend_usd")))
    )


def replay_loads_daily(feeds: Feeds, settings: Settings) -> DataFrame:
    """Totals of the daily report as rebuilt after each load day of any feed."""
    snapshots = feeds.load_dates()
    measures = (*COUNTS, "net_revenue", "spend_usd")
    changes = report_deltas(feeds, settings, {"net_revenue": F.col("amount_usd")}).groupBy(F.col(CUT).alias("__c")).agg(*[F.sum(m).alias(m) for m in measures])
    # One row per load day (a small, calendar-bounded table) with running totals.
    upto = Window.orderBy(SNAPSHOT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = snapshots.join(changes, snapshots[SNAPSHOT] == changes["__c"], "left").select(
        SNAPSHOT, *[F.sum(F.coalesce(m, F.lit(0))).over(upto).alias(m) for m in measures]
    )
    return totals.select(
        SNAPSHOT,
        F.col("spend_usd").cast(MONEY).alias("spend_usd"),
        F.col("installs").cast("bigint").alias("installs"),
        F.col("trials").cast("bigint").alias("trials"),
        F.col("purchases").cast("bigint").alias("purchases"),
        F.col("net_revenue").cast(MONEY).alias("net_revenue"),
    )
