"""Mixing sources to target weights by repeating and thinning out their documents.

Words are summed for each source, targets follow from the weights, and a
source's repetition rate is its target over its size.  Each document is taken
floor(rate) times, and once more with the rate's fraction as probability,
decided by a hash of its id, so reruns agree.  A few large documents can carry
a source off its target; of several seeds for the hash, each source uses the
one that lands closest.

Defined results: null is a source of its own, after all others; null texts and
texts without words have size 0; rows with equal ids are taken alike; an empty
table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.llm.quality_rules import WORD
from acqlens.llm.storage import stored

#: Seeds that each source can choose from.
SEEDS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def copies(rate: Column, id: Column, seed: Column) -> Column:
    """floor(rate), and one more with the fraction's probability."""
    draw = F.pmod(F.xxhash64(seed, id), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """(source, source_size, target): each source's share of all words by weight, up to `most` times its own.

    What a source can't take is shared among the others by weight, until none
    is above its limit.  So all take weight times one level or their limit;
    with the sources in the order in which they reach their limits, the level
    is the highest of those that result from the first k being full.
    """
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights))
    ranked = ranked.select("*", weight.alias("weight"), (most * F.col("source_size")).alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", (F.sum("source_size").over(every) - full) / left)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(every) * F.col("weight"))
    return ranked.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def mixing_rates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
    *, weights: tuple[float, ...] = (5, 2, 1), most: float = 3,
) -> tuple[DataFrame, DataFrame]:
    """(id, source, size) of every document; (source, source_size, target, rate, seed) of every source."""
    sizes = stored(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    targets = stored(source_targets(sizes, weights, most)).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )
    drawn = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(sizes["source"])
    taken = drawn.groupBy("source").agg(
        *[F.sum(F.col("size") * copies(F.col("rate"), F.col("id"), F.lit(k))).alias(f"_{k}") for k in range(SEEDS)],
        *[F.first(c).alias(c) for c in ("source_size", "target", "rate")],
    )
    misses = F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)])
    rates = taken.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed"))
    return sizes, stored(rates)


def mixed_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """docs with each row as often as the mix takes it."""
    _, rates = mixing_rates(docs, id, text, source, **options)
    rates = rates.select(F.col("source").alias("_source"), F.col("rate").alias("_rate"), F.col("seed").alias("_seed"))
    times = copies(F.col("_rate"), F.col(id), F.col("_seed"))
    out = docs.join(rates, docs[source].eqNullSafe(rates["_source"])).withColumn("_times", times).where("_times > 0")
    return out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)
