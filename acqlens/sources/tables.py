"""The typed input tables of one build."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.operators.joins import skew_safe_join
from acqlens.sources.schemas import ACCOUNT_MAP, FEED_NAMES

# Column naming the snapshot (last load day included) a row belongs to.
SNAPSHOT = "as_of_load_date"

TABLE_NAMES: tuple[str, ...] = (*FEED_NAMES, ACCOUNT_MAP)


class Feeds:
    """The seven feeds plus the account lookup, as DataFrames.

    ``Feeds.from_folder`` reads one parquet table per name; any other
    source (the landing zone, a catalog) can be wrapped with the
    constructor.  Transformations return a new ``Feeds`` and leave this one
    unchanged.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        missing = [n for n in TABLE_NAMES if n not in tables]
        if missing:
            raise ValueError(f"missing input tables: {missing}")
        self._sources = dict(tables)
        self._loaded: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> Feeds:
        """``<root>/<table>.parquet`` for every input table, each opened on first use."""
        base = root.rstrip("/")
        return cls({n: (lambda n=n: spark.read.parquet(f"{base}/{n}.parquet")) for n in TABLE_NAMES})

    @classmethod
    def from_catalog(cls, spark: SparkSession, prefix: str = "") -> Feeds:
        """Use tables or views already registered under their names."""
        return cls({n: (lambda n=n: spark.table(f"{prefix}{n}")) for n in TABLE_NAMES})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            source = self._sources[name]
            self._loaded[name] = source if isinstance(source, DataFrame) else source()
        return self._loaded[name]

    @property
    def _tables(self) -> dict[str, Callable[[], DataFrame]]:
        return {n: (lambda n=n: self[n]) for n in self._sources}

    @property
    def meta_spend_export(self) -> DataFrame:
        return self["meta_spend_export"]

    @property
    def tiktok_spend_hourly(self) -> DataFrame:
        return self["tiktok_spend_hourly"]

    @property
    def google_ads_spend(self) -> DataFrame:
        return self["google_ads_spend"]

    @property
    def attribution_events(self) -> DataFrame:
        return self["attribution_events"]

    @property
    def billing_transactions(self) -> DataFrame:
        return self["billing_transactions"]

    @property
    def forex_rates(self) -> DataFrame:
        return self["forex_rates"]

    @property
    def platform_daily_totals(self) -> DataFrame:
        return self["platform_daily_totals"]

    @property
    def account_channel_map(self) -> DataFrame:
        return self[ACCOUNT_MAP]

    @property
    def spark(self) -> SparkSession:
        return self.account_channel_map.sparkSession

    def register(self, prefix: str = "") -> None:
        """Make every table queryable by name (``<prefix><table>``) as a temporary view."""
        for name in TABLE_NAMES:
            self[name].createOrReplaceTempView(f"{prefix}{name}")

    def feeds(self) -> dict[str, DataFrame]:
        """The seven feeds, without the lookup."""
        return {n: self[n] for n in FEED_NAMES}

    def replace(self, **tables: DataFrame | Callable[[], DataFrame]) -> Feeds:
        return Feeds({**self._tables, **tables})

    def map_feeds(self, fn: Callable[[str, DataFrame], DataFrame]) -> Feeds:
        """Apply ``fn(name, df)`` to each feed, each on first use; the lookup stays whole."""
        return self.replace(**{n: (lambda n=n: fn(n, self[n])) for n in FEED_NAMES})

    def loaded_through(self, last_load_date: date | str) -> Feeds:
        """Only the rows of loads up to ``last_load_date`` (lookup whole).

        ``load_date`` is a partition column of the landed feeds, so this
        filter prunes files instead of reading them.
        """
        cut = F.lit(last_load_date).cast("date")
        return self.map_feeds(lambda _, df: df.where(F.col("load_date") <= cut))

    def load_dates(self, names: Sequence[str] | None = None) -> DataFrame:
        """Distinct ``load_date`` values of the named feeds (all by default)."""
        chosen = names or FEED_NAMES
        parts = [self[n].select(F.col("load_date").alias(SNAPSHOT)) for n in chosen]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.where(F.col(SNAPSHOT).isNotNull()).distinct()

    def as_of_each_load(self, names: Sequence[str] | None = None) -> Feeds:
        """Every feed row repeated once per later snapshot, tagged ``as_of_load_date``.

        Snapshots are the distinct load dates of the named feeds.  A row
        belongs to each snapshot on or after its own load date, so
        computing any model per ``as_of_load_date`` gives, in one plan, the
        model as it stood after each load day.  The lookup stays whole.
        Rows grow by the number of later snapshots, which suits the spend
        feeds; row-level feeds over long histories are better replayed
        incrementally.
        """
        loads = self.load_dates(names)
        last = loads.agg(F.max(SNAPSHOT)).first()[0]
        if last is None:
            return self.map_feeds(lambda _, df: df.withColumn(SNAPSHOT, F.lit(None).cast("date")).limit(0))

        def expand(_: str, df: DataFrame) -> DataFrame:
            days = df.withColumn("__day", F.explode(F.sequence(F.col("load_date"), F.lit(last))))
            return days.join(loads, days["__day"] == loads[SNAPSHOT], "inner").drop("__day")

        return self.map_feeds(expand)

    def without_users(self, users: DataFrame) -> Feeds:
        """Drop every event and transaction row of the given ``user_id`` values."""
        erased = users.select(F.col("user_id").alias("__erased")).distinct()

        def drop(df: DataFrame) -> DataFrame:
            return skew_safe_join(df, erased, [("user_id", "__erased")], "left_anti")

        return self.replace(
            attribution_events=drop(self.attribution_events),
            billing_transactions=drop(self.billing_transactions),
        )
