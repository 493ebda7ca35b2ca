"""The landing zone: raw CSV and NDJSON loads, and their typed raw tables.

Loads land as ``<root>/source=…/feed=…/type=…/v=1/load_date=…/load_epoch=…/<file>``.
Readers declare every schema (ids that look numeric must stay text), fail
on malformed values instead of nulling them, take ``load_date`` and
``load_epoch`` from the path and keep each row's file as ``data_source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acqlens.sources.schemas import ACCOUNT_MAP, ACCOUNT_MAP_DDL, FEEDS, FeedSpec
from acqlens.sources.storage import exists, freed_shuffles
from acqlens.sources.tables import Feeds

_PARTITIONS = "load_date DATE, load_epoch BIGINT"

#: Values keep their quotes, line breaks and outer white space; an empty field is NULL, a quoted empty one is an empty text.
_CSV = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: What the reader puts in place of an empty field before it looks for NULLs; no text holds it.
_NO_VALUE = {"nullValue": "\0"}
#: A landing file that Spark wrote is a folder ``file=<name>`` around its only part.
_WRITTEN_FILE = r"/file=([^/]+)/part-[^/]*$"


def read_landing_feed(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """All loads of one feed version under ``root``, typed, with lineage."""
    folder = spec.folder(root)
    schema = T._parse_datatype_string(f"{spec.ddl}, {_PARTITIONS}")
    # Times without an offset are UTC, whatever the session's zone.
    reader = spark.read.schema(schema).option("basePath", folder).option("mode", "FAILFAST").option("timeZone", "UTC")
    if spec.file_format == "csv":
        df = reader.options(**_CSV, **_NO_VALUE).option("enforceSchema", False).csv(folder)
    else:
        df = reader.json(folder)
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), _WRITTEN_FILE, "/$1")
    return df.withColumn("data_source", path).select(*[f.name for f in spec.schema.fields])


def write_landing_feed(df: DataFrame, root: str, spec: FeedSpec) -> None:
    """Write a feed's rows as landing files, one per load and ``data_source``, without its landing columns.

    Times are written as UTC to the microsecond.
    """
    payload = [f.name for f in spec.payload_schema.fields]
    name = F.substring_index("data_source", "/", -1)
    files = df.select(*payload, "load_date", "load_epoch", name.alias("file"))
    # One task holds all rows of a file, so the file has one part.  With their number given, small partitions stay
    # apart and the files, which can be many, are written and committed side by side.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = files.repartition(tasks, "load_epoch", "file").sortWithinPartitions("load_date", "load_epoch", "file").write.partitionBy(
        "load_date", "load_epoch", "file"
    )
    writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").option("timeZone", "UTC").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if spec.file_format == "csv":
        writer.options(**_CSV).csv(spec.folder(root))
    else:
        writer.json(spec.folder(root))


def write_landing(feeds: Feeds, root: str) -> str:
    """Write every feed as landing files and the lookup as a CSV; returns the lookup's path, for ``read_landing``."""
    for name, df in feeds.feeds().items():
        write_landing_feed(df, root, FEEDS[name])
    lookup = f"{root.rstrip('/')}/{ACCOUNT_MAP}.csv"
    feeds.account_channel_map.select("account_id", "channel", "platform").write.options(**_CSV).csv(lookup)
    return lookup


def read_account_map(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept account lookup (CSV with a header), typed."""
    return (
        spark.read.schema(ACCOUNT_MAP_DDL)
        .options(**_CSV, **_NO_VALUE)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_landing(spark: SparkSession, root: str, account_map_path: str) -> Feeds:
    """Every feed of a landing zone plus the lookup, ready for a build."""
    tables = {name: read_landing_feed(spark, root, spec) for name, spec in FEEDS.items()}
    tables[ACCOUNT_MAP] = read_account_map(spark, account_map_path)
    return Feeds(tables)


def land_feed(df: DataFrame, target: str) -> None:
    """Append the files of ``df`` not yet in ``target``, partitioned by load day.

    A file is known by its load and path.  Files already present are skipped,
    so rerunning never duplicates one, and a file that arrives late for a
    landed load is still taken.
    """
    spark = df.sparkSession
    new = df
    if exists(spark, target):
        seen = spark.read.parquet(target).select(F.col("load_epoch").alias("__load"), F.col("data_source").alias("__file")).distinct()
        same = df["load_epoch"].eqNullSafe(seen["__load"]) & df["data_source"].eqNullSafe(seen["__file"])
        new = df.join(seen, same, "left_anti")
    # Landing files can be many and small: gather each load day's rows into files of a good size, splitting large days.
    # Rows of one landing file side by side take far less space, since its long path is then stored once.
    gathered = new.hint("rebalance", "load_date").sortWithinPartitions("load_date", "load_epoch", "data_source")
    with freed_shuffles(spark):
        gathered.write.mode("append").option("compression", "zstd").partitionBy("load_date").parquet(target)


def land_table(feeds: Feeds, name: str, raw_root: str) -> DataFrame:
    """Land one feed under ``raw_root/<feed>`` and return the landed table."""
    columns = [f.name for f in FEEDS[name].schema.fields]
    target = f"{raw_root.rstrip('/')}/{name}"
    land_feed(feeds[name].select(*columns), target)
    return feeds.spark.read.parquet(target).select(*columns)


def land_tables(feeds: Feeds, raw_root: str, register: bool = True) -> Feeds:
    """Land every feed under ``raw_root/<feed>`` and return the landed tables.

    With ``register`` each landed feed is also queryable as ``raw_<feed>``.
    """
    landed = {}
    for name in FEEDS:
        landed[name] = land_table(feeds, name, raw_root)
        if register:
            landed[name].createOrReplaceTempView(f"raw_{name}")
    landed[ACCOUNT_MAP] = feeds.account_channel_map
    if register:
        feeds.account_channel_map.createOrReplaceTempView(f"seed_{ACCOUNT_MAP}")
    return Feeds(landed)


def load_summary(feeds: Feeds) -> DataFrame:
    """One row per (feed, load): its load day, rows (duplicates included) and files."""
    parts = [
        df.groupBy("load_epoch").agg(
            F.max("load_date").alias("load_date"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("data_source").alias("file_count"),
        ).select(F.lit(name).alias("feed"), "load_epoch", "load_date", "row_count", "file_count")
        for name, df in feeds.feeds().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
