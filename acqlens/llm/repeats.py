"""Removal of passages that occur more than once, found by recompression of the texts.

In each round, runs of one symbol and then pairs of neighbours become new
symbols, in all texts alike: a symbol's name is a hash of what it stands for,
so names agree everywhere without a dictionary.  Which neighbours pair up is
decided by their first words.  Equal passages therefore get equal symbols, but
for some at their ends, and each symbol knows the stretch of words that
decided it, its context.

A window whose words occur elsewhere too can only hold contexts of symbols
that occur elsewhere too.  So one count of the symbols rules out every window
around a symbol that occurs once, which leaves little more than the windows
that do repeat.  These are then counted themselves.  Both counts send back
what occurred once, with its place; what occurs often collapses on the way.

Names and windows are compared by 64-bit hashes.

Defined results: a null text counts as an empty one; texts shorter than a
window keep all words; rows with equal id and text are two documents that
repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.llm.storage import stored
from acqlens.llm.words import Words, byte_values, find_words, mixed, slices, span_hashes, text_bytes

ROUNDS = 6
#: Stands for a context that reaches beyond its text.
FAR = 1 << 20
#: Text that is counted together in one bucket, and that is worked on as one group.
BUCKET_BYTES, GROUP_BYTES = 32 << 20, 8 << 20

ENTRIES = "bucket int, names binary, keys binary, text binary, at binary, size binary"
PLACES = "part int, kind int, keys binary, text binary, at binary, size binary"


def word_names(words: Words) -> np.ndarray:
    return span_hashes(byte_values(words.data), words.starts, words.ends)


def symbols(names: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, first word of the context, its end) of each symbol after so many rounds over all texts' words."""
    word, n = names, len(names)
    begin, end = np.arange(n), np.arange(n) + 1
    low, high = begin.copy(), end.copy()
    for k in range(rounds):
        if not len(names):
            break
        # Runs of one symbol.
        same_text = text[1:] == text[:-1]
        first = np.flatnonzero(np.concatenate([[True], ~(same_text & (names[1:] == names[:-1]))]))
        last = np.append(first[1:], len(names)) - 1
        count = (last - first + 1).astype(np.uint64)
        low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
        name = names[first]
        names = np.where(count > 1, mixed(name + count * np.uint64(0x9E3779B97F4A7C15)), name)
        one_begin, one_end = begin[last], end[first]
        begin, end, text = begin[first], end[last], text[first]
        # The word next to a run shows that it ends there, unless it is the one that another repeat would begin or end with.
        after, before = np.minimum(end, n - 1), np.maximum(begin - 1, 0)
        inner_right = np.append(text[1:] == text[:-1], False)
        inner_left = np.concatenate([[False], inner_right[:-1]])
        plain_right = inner_right & (word[after] != word[one_begin])
        plain_left = inner_left & (word[before] != word[one_end - 1])
        next_high, previous_low = np.append(high[1:], 0), np.concatenate([[0], low[:-1]])
        new_high = np.where(plain_right, end + 1, np.where(inner_right, next_high, end + FAR))
        new_low = np.where(plain_left, begin - 1, np.where(inner_left, previous_low, begin - FAR))
        low, high = np.minimum(low, new_low), np.maximum(high, new_high)
        # Pairs of a left and a right symbol.
        left = (mixed(word[begin] + np.uint64(k + 1)) & np.uint64(1)).astype(bool)
        paired = np.append(left[:-1] & ~left[1:], False) & inner_right
        second = np.concatenate([[False], paired[:-1]])
        lone_left, lone_right = left & ~paired, ~left & ~second
        high = np.where(lone_left, np.maximum(high, np.where(inner_right, end + 1, end + FAR)), high)
        before_low, before_high = np.concatenate([[0], low[:-1]]), np.concatenate([[0], high[:-1]])
        low, high = (
            np.where(lone_right, np.minimum(low, np.where(inner_left, before_low, begin - FAR)), low),
            np.where(lone_right & inner_left, np.maximum(high, before_high), high),
        )
        head, tail = np.flatnonzero(paired), np.flatnonzero(second)
        names[head] = mixed(names[head] * np.uint64(3) + mixed(names[tail] + np.uint64(k)))
        end[head] = end[tail]
        low[head], high[head] = np.minimum(low[head], low[tail]), np.maximum(high[head], high[tail])
        names, begin, end, low, high, text = (x[~second] for x in (names, begin, end, low, high, text))
    return names, low, high


def packed(names: np.ndarray, text: np.ndarray, keys: np.ndarray, at: np.ndarray, size: np.ndarray, buckets: int) -> Iterator[list]:
    """Rows of ENTRIES; a name found twice goes once, without a place."""
    order = np.argsort(names, kind="stable")
    names, text, at, size = names[order], text[order], at[order], size[order]
    new = np.concatenate([[True], names[1:] != names[:-1]])[: len(names)]
    once = new & np.append(new[1:], True)[: len(names)]
    text = np.where(once, text, -1)
    names, text, at, size = names[new], text[new], at[new], size[new]
    bucket = (names % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((at, text, bucket))
    names, text, at, size, bucket = names[order], text[order], at[order], size[order], bucket[order]
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[b], cuts[b + 1])
        yield [b, names[own].tobytes(), *_by_text(keys, text[own], at[own], size[own])]


def _by_text(keys: np.ndarray, text: np.ndarray, at: np.ndarray, size: np.ndarray) -> list[bytes]:
    used, place = np.unique(text, return_inverse=True)
    own = np.where(used >= 0, keys[used] if len(keys) else 0, 0)
    place = np.where(text >= 0, place, -1)
    return [own.tobytes(), place.astype(np.int32).tobytes(), at.astype(np.int32).tobytes(), size.astype(np.uint8).tobytes()]


def _places(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, at, size) of all entries of the rows; those without a place have size 0."""
    out: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in (np.int64, np.int32, np.uint8)]
    for keys, text, at, size in zip(*(batch[c].to_pylist() for c in ("keys", "text", "at", "size")), strict=True):
        text, size = np.frombuffer(text, np.int32), np.frombuffer(size, np.uint8)
        out[0].append(np.frombuffer(keys, np.int64)[text])
        out[1].append(np.frombuffer(at, np.int32))
        out[2].append(np.where(text >= 0, size, 0).astype(np.uint8))
    return tuple(np.concatenate(x) for x in out)


def _parts(texts: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in texts.to_batches():
        yield from slices(batch, "text")


def _rows(rows: list[list], schema: str) -> pa.RecordBatch:
    fields = [f.strip().split(" ") for f in schema.split(",")]
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(fields)], [n for n, _ in fields])


def found_once(entries: DataFrame, kind: int, groups: int) -> DataFrame:
    """PLACES of the names that occur once among all entries, by the group of their text."""

    def single(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.concatenate([np.frombuffer(n, np.uint64) for b in held for n in b["names"].to_pylist()])
        key, at, size = _places(pa.Table.from_batches(held))
        order = np.argsort(names)
        names = names[order]
        new = np.concatenate([[True], names[1:] != names[:-1], [True]])
        own = order[new[1:] & new[:-1]]
        own = own[size[own] > 0]
        part = key[own] % groups
        own = own[np.lexsort((at[own], key[own], part))]
        part = key[own] % groups
        cuts = np.searchsorted(part, np.arange(groups + 1)) if groups < len(own) else np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        rows = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b > a:
                keys, text = np.unique(key[own[a:b]], return_inverse=True)
                rows.append([int(part[a]), kind, *_by_text(keys, text, at[own[a:b]], size[own[a:b]])])
        if rows:
            yield _rows(rows, PLACES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            bucket = batch["bucket"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a:
                    if held and held[-1]["bucket"][0].as_py() != bucket[a]:
                        yield from single(held)
                        held = []
                    held.append(batch.slice(a, b - a))
        if held:
            yield from single(held)

    return entries.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, PLACES)


def open_windows(words: Words, keys: np.ndarray, places: pa.Table, width: int) -> np.ndarray:
    """For each word of the texts, whether a window starts there that no symbol or count has ruled out."""
    n = np.diff(words.first)
    size = np.repeat(n, n)
    may = np.arange(len(words)) - np.repeat(words.first[:-1], n) + width <= size
    key, at, long = _places(places)
    order = np.argsort(keys, kind="stable")
    begin, end = np.searchsorted(keys[order], key), np.searchsorted(keys[order], key, "right")
    for copy in range(int((end - begin).max(initial=0))):  # equal rows of the table share a key
        has = begin + copy < end
        text = order[(begin + copy)[has]]
        high, low = at[has].astype(np.int64), at[has].astype(np.int64) + long[has] - width
        base = words.first[text]
        steps = np.bincount(base + np.maximum(low, 0), minlength=len(words) + 1) - np.bincount(
            base + np.minimum(high, n[text] - 1) + 1, minlength=len(words) + 1
        )
        may &= np.cumsum(steps)[: len(words)] == 0
    return may


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", *, width: int = 35) -> DataFrame:
    """(id, n_words, n_removed, kept) of each row: kept joins, by single spaces, the words outside every repeated window."""
    kind = docs.schema[id].dataType.simpleString()
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    buckets, groups = total // BUCKET_BYTES + 1, total // GROUP_BYTES + 1
    own = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    own = own.withColumn("key", F.shiftrightunsigned(F.xxhash64("id", "text"), 1))

    def name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(*text_bytes(part["text"]))
                names, low, high = symbols(word_names(words), words.text)
                near = np.flatnonzero(high - low <= width)
                of = words.text[low[near]]
                rows = list(packed(names[near], of, part["key"].to_numpy(), low[near] - words.first[of], (high - low)[near], buckets))
                if rows:
                    yield _rows(rows, ENTRIES)

    unique = stored(found_once(own.select("text", "key").mapInArrow(name_symbols, ENTRIES), 0, groups))
    dealt = own.withColumn("part", (F.col("key") % groups).cast("int")).groupBy("part")

    def name_windows(texts: pa.Table, places: pa.Table) -> pa.Table:
        rows = []
        for part in _parts(texts):
            words, keys = find_words(*text_bytes(part["text"])), part["key"].to_numpy()
            at = np.flatnonzero(open_windows(words, keys, places, width))
            of = words.text[at]
            names = span_hashes(word_names(words), at, at + width)
            rows += packed(names, of, keys, at - words.first[of], np.full(len(at), width), buckets)
        return pa.Table.from_batches([_rows(rows, ENTRIES)])

    windows = dealt.cogroup(unique.groupBy("part")).applyInArrow(name_windows, ENTRIES)
    places = unique.union(found_once(windows, 1, groups))

    def remove(texts: pa.Table, places: pa.Table) -> pa.Table:
        out = []
        for part in _parts(texts):
            words = find_words(*text_bytes(part["text"]))
            at = np.flatnonzero(open_windows(words, part["key"].to_numpy(), places, width))
            steps = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + width, minlength=len(words) + 1)[: len(words) + 1]
            gone = np.cumsum(steps)[: len(words)] > 0
            whole, first = words.data.tobytes(), words.first.tolist()
            starts, ends = words.starts.tolist(), words.ends.tolist()
            left = np.flatnonzero(~gone)
            cuts = np.searchsorted(left, words.first).tolist()
            left = left.tolist()
            kept = [b" ".join([whole[starts[k] : ends[k]] for k in left[a:b]]).decode() for a, b in zip(cuts, cuts[1:], strict=False)]
            n = np.diff(first)
            out.append(pa.RecordBatch.from_arrays(
                [part["id"], pa.array(n, pa.int64()), pa.array(n - np.diff(cuts), pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            ))
        schema = pa.schema([("id", texts.schema.field("id").type), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
        return pa.Table.from_batches(out, schema)

    result = dealt.cogroup(places.groupBy("part")).applyInArrow(remove, f"id {kind}, n_words long, n_removed long, kept string")
    return result.withColumnRenamed("id", id)
