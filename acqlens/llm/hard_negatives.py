"""Hard negatives: rows of another label that come close to an anchor's positives without reaching them.

A row's score is its inner product with the anchor.  An anchor's positives are
its best rows of the same label, and each positive has a window of scores in
which its negatives lie.  The windows overlap, so they are not searched one by
one: the upper limits of an anchor's windows part all scores into slots that
don't overlap.  One pass keeps the best k rows of each slot.  A positive's
negatives are then the best of its own slot and all slots below, down to its
lower limit.

Anchors and candidates are dealt into blocks, and each pair of blocks is one
group of a Spark job, from which only the best few rows of each anchor go on.

Defined results: rows without a label or vector take no part.  An anchor whose
label no other row has gets no positives, and so no rows.  Equal scores are
ranked by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.llm.storage import stored
from acqlens.llm.top_rows import first_rows

#: Rows in a block of anchors and in one of candidates.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 4096, 8192


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, the highest first, equal ones as they come."""
    if len(scores) > 8 * k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.argsort(-scores[some], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")[:k]


def _matrix(vectors: pd.Series) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _products(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Each anchor's products with all rows; floats are used where they hold whole numbers exactly."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    largest = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * width
    if largest < 2**53:
        anchors, rows = anchors.astype(np.float64), rows.astype(np.float64)
    for at in range(0, len(anchors), 32):
        yield from (anchors[at : at + 32] @ rows.T).astype(np.int64)


def _by_blocks(anchors: DataFrame, rows: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """pick(anchor, its scores, candidates) over each pair of a block of anchors and one of candidates."""
    # Both tables come from one, so their columns get names of their own.
    anchors, rows = (t.select(*[F.col(c).alias(c) for c in t.columns]) for t in (anchors, rows))
    down, across = (max(-(-t.count() // n), 1) for t, n in ((anchors, ANCHOR_BLOCK), (rows, CANDIDATE_BLOCK)))
    every = F.explode(F.sequence(F.lit(0), F.lit(across - 1)))
    asking = anchors.withColumn("r", F.pmod(F.xxhash64("id"), F.lit(down)).cast("int")).withColumn("c", every)
    every = F.explode(F.sequence(F.lit(0), F.lit(down - 1)))
    found = rows.withColumn("c", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(across)).cast("int")).withColumn("r", every)
    names = [part.split()[0] for part in schema.split(", ")]

    def search(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(some) and len(others):
            others = others.sort_values("id", ignore_index=True)  # equal scores then come by id
            ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
            products = _products(_matrix(some["v"]), _matrix(others["v"]))
            for anchor, scores in zip(some.itertuples(index=False), products, strict=True):
                out += pick(anchor, scores, ids, labels)
        return pd.DataFrame(out, columns=names).astype(np.int64)

    return asking.groupBy("r", "c").cogroup(found.groupBy("r", "c")).applyInPandas(search, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "vector", label: str = "label",
    *, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank counting each positive's negatives.

    vector holds whole numbers.  A negative's score lies between `lowest` and `highest` percent of the positive's.
    """
    rows = vectors.select(
        F.col(id).alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    rows = stored(rows.where("id is not null and label is not null and v is not null"))
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    def same_label(anchor, scores, ids, labels):
        some = np.flatnonzero((labels == anchor.label) & (ids != anchor.id))
        some = some[best_of(scores[some], positives)]
        return [(anchor.id, i, s) for i, s in zip(ids[some].tolist(), scores[some].tolist(), strict=True)]

    near = _by_blocks(anchors, rows, same_label, "anchor_id long, id long, score long")
    near = first_rows(near, ["anchor_id"], [F.desc("score"), F.asc("id")], positives, spread="id")
    # Below 0 the lower limit would exceed the upper one, so such positives have no negatives.
    near = near.where("score >= 0").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({lowest} * score + 99) div 100").alias("low"), F.expr(f"{highest} * score div 100").alias("high"),
    )
    near = stored(near)
    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("high")).alias("highs"), F.min("low").alias("low"))

    def by_slot(anchor, scores, ids, labels):
        highs, out = np.asarray(anchor.highs), []
        some = np.flatnonzero((labels != anchor.label) & (scores >= anchor.low) & (scores <= highs[-1]))
        slot = np.searchsorted(highs, scores[some])
        for i, high in enumerate(highs.tolist()):
            own = some[slot == i]
            own = own[best_of(scores[own], negatives)]
            out += [(anchor.id, high, n, s) for n, s in zip(ids[own].tolist(), scores[own].tolist(), strict=True)]
        return out

    asking = anchors.join(limits, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    slots = _by_blocks(asking, rows, by_slot, "anchor_id long, slot long, negative_id long, negative_score long")
    order = [F.desc("negative_score"), F.asc("negative_id")]
    slots = first_rows(slots, ["anchor_id", "slot"], order, negatives, spread="negative_id").drop("rank")
    # At most positives x negatives rows of an anchor meet its positives here.
    merged = near.join(slots, "anchor_id").where("slot <= high and negative_score >= low")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))
    return merged.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
