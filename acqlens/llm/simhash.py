"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits, found by covering hashing.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes do.  To find all pairs within a radius r, every fingerprint is entered
in 2 ** (r + 1) - 1 tables, each under those of its bits that the table's mask
selects.  The masks are built so that any r positions are all left out by some
mask: give each bit position a vector of r + 1 bits, and let the mask of a
vector v select the positions whose vector has an odd product with v.  r
vectors never span the whole space, so some v is orthogonal to all of them.
So no pair within the radius is missed, whatever the data.

Defined results: a null text counts as an empty one; texts without words have
fingerprint zero, which links like any other; a null id takes part, but never
names a component unless all of the component's ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from acqlens.llm.components import connected_components
from acqlens.llm.storage import stored
from acqlens.llm.words import LOWER, find_words, slices, text_bytes

BITS = 64
SEED = 42
#: Up to so many fingerprints are compared with each other directly.
DIRECT = 512


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text's shingles of so many words, A to Z made small; shorter texts are one shingle."""
    data, offsets = text_bytes(texts)
    words = find_words(LOWER[data], offsets).joined()
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    places = np.cumsum(shingles)
    begin = np.arange(shingles.sum()) + np.repeat(words.first[:-1] - (places - shingles), shingles)
    last = np.minimum(begin + shingle, np.repeat(words.first[1:], shingles)) - 1
    whole = words.data.tobytes()
    spans = zip(words.starts[begin].tolist(), words.ends[last].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(whole[a:b], SEED) for a, b in spans), np.uint64, len(begin))
    out = np.zeros(len(texts), np.uint64)
    for i in np.flatnonzero(shingles):
        own = hashes[places[i] - shingles[i] : places[i]]
        out[i] = majority(own)
    return out


def majority(hashes: np.ndarray) -> np.uint64:
    """The bits that are set in more than half of the hashes."""
    every_eighth = np.uint64(0x0101010101010101)
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), 255):  # a byte counts up to 255
        part = hashes[at : at + 255]
        for shift in range(8):
            counts[shift] += ((part >> np.uint64(shift)) & every_eighth).sum(dtype=np.uint64).reshape(1).view(np.uint8)
    set_bits = 2 * counts > len(hashes)
    return np.uint64(sum(1 << (8 * byte + shift) for shift, byte in np.argwhere(set_bits).tolist()))


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one leaves out any `radius` of the 64 positions."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [
        sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))
    ]


def near_links(prints: np.ndarray, radius: int, free: list[int]) -> Iterator[np.ndarray]:
    """Links (a, b) that join what chains of fingerprints within the radius join, without making all pairs.

    The fingerprints are distinct and differ in the free positions only.  Many
    of them are split by radius + 1 parts of these positions: a pair within the
    radius agrees in one part at least.
    """
    if len(prints) < 2:
        return
    if len(prints) <= DIRECT or len(free) <= radius + 1:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
        label = np.arange(len(prints))
        while True:
            least = np.where(near, label[None, :], len(prints)).min(axis=1)
            least = least[least]
            if (least == label).all():
                break
            label = least
        member = np.flatnonzero(label != np.arange(len(prints)))
        yield np.stack([prints[member], prints[label[member]]], axis=1)
        return
    for k in range(radius + 1):
        part = free[k :: radius + 1]
        keys = prints & np.uint64(sum(1 << i for i in part))
        order = np.argsort(keys, kind="stable")
        rest = [i for i in free if i not in set(part)]
        for group in np.split(prints[order], np.flatnonzero(np.diff(keys[order])) + 1):
            yield from near_links(group, radius, rest)


def _links_of_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of a table; rows come sorted by table and key."""
    masks = covering_masks(radius)
    free = [[i for i in range(BITS) if not m >> i & 1] for m in masks]

    def linked(table: np.ndarray, prints: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.flatnonzero((np.diff(keys) != 0) | (np.diff(table) != 0)) + 1
        edges = np.concatenate([[0], new, [len(keys)]])
        for k in np.flatnonzero(np.diff(edges) > 1):
            a, b = edges[k], edges[k + 1]
            for pairs in near_links(prints[a:b], radius, free[table[a]]):
                if len(pairs):
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, i].view(np.int64)) for i in (0, 1)], ["a", "b"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not len(batch):
            continue
        new = tuple(batch[c].to_numpy() for c in ("table", "print", "key"))
        new = (new[0], new[1].view(np.uint64), new[2])
        same = (new[2] == new[2][-1]) & (new[0] == new[0][-1])
        tail = len(same) - np.argmin(same[::-1]) if not same.all() else 0  # the last bucket may go on in the next batch
        if tail or held and (held[-1][2][-1], held[-1][0][-1]) != (new[2][0], new[0][0]):
            yield from linked(*(np.concatenate(c) for c in zip(*held, tuple(c[:tail] for c in new), strict=True)))
            held = []
        held.append(tuple(c[tail:] for c in new))
    if held:
        yield from linked(*(np.concatenate(c) for c in zip(*held, strict=True)))


def _components(docs: DataFrame, id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """(id, print, component_id, first) of each row: its component's smallest id, and that id's smallest fingerprint there.

    Equal fingerprints are one entry of the tables, so copies don't multiply.
    """
    kind = docs.schema[id].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(fingerprints(part["text"], shingle).view(np.int64))], ["id", "print"]
                )

    own = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    own = stored(own.mapInArrow(prints, f"id {kind}, print long"))
    distinct = stored(own.groupBy("print").agg(F.min("id").alias("least")))
    tables = F.explode(F.array(*[
        F.struct(F.lit(k).alias("table"), F.col("print").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key"))
        for k, m in enumerate(covering_masks(max_bits))
    ]))
    entries = distinct.select("print", tables.alias("_")).select("_.*", "print")
    links = (
        entries.repartition("table", "key")
        .sortWithinPartitions("table", "key")
        .mapInArrow(lambda batches: _links_of_buckets(batches, max_bits), "a long, b long")
    )
    roots = connected_components(links)
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    firsts = rooted.where("least is not null").groupBy("root").agg(F.min(F.struct("least", "print")).alias("first"))
    named = rooted.join(firsts, "root", "left").select("print", F.col("first.least").alias("component_id"), F.col("first.print").alias("first"))
    return own.join(stored(named), "print").select("id", "print", "component_id", "first")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", *, shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) of each row: the smallest id reachable over links of max_bits or fewer bits."""
    return _components(docs, id, text, shingle, max_bits).select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", *, shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """docs with one row of each component, that of the smallest id and fingerprint; rows without an id stay.

    Different texts under one id are told apart by their fingerprints, which only such rows need again.
    """

    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(pa.array(texts, pa.string()), shingle).view(np.int64))

    found = _components(docs, id, text, shingle, max_bits).where("id is not null")
    stays = (F.col("id") == F.col("component_id")) & (F.col("print") == F.col("first"))
    ids = found.groupBy(F.col("id").alias(id)).agg(
        (F.min("print") != F.max("print")).alias("_several"), F.collect_set(F.when(stays, F.col("print"))).alias("_prints")
    )
    named = docs.join(ids.where(F.size("_prints") > 0), id)
    again = print_of(F.when(F.col("_several"), F.col(text).cast("string")))
    named = named.withColumn("_again", again).withColumn("_print", F.when(F.col("_several"), F.col("_again")).otherwise(F.get("_prints", F.lit(0))))
    named = named.where(F.array_contains("_prints", F.col("_print"))).dropDuplicates([id, "_print"])
    return named.select(docs.columns).union(docs.where(F.col(id).isNull()))
