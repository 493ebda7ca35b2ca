"""Scores of texts by language models learnt from part of the corpus.

Two models judge every text: single words with smoothed counts (the base
score), and the mixing model of bit predictions, which reads the texts in
sequence.  Words of the training texts are counted in Spark.  The commonest, a
bounded number, go to every task, where nearly all words of a text are looked
up; the rest meets the other counts in a join.  The mixing model's contexts are
counted over all training texts, and each part of the texts gets the counts of
its own contexts.  A training text is scored without its own occurrence of each
context, or it would seem known by heart.

Defined results: a null text counts as an empty one, whose only token is the
end; without training texts every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.llm.context_mixing import CONTEXTS, MixingModel, Sequence, log_odds
from acqlens.llm.storage import stored
from acqlens.llm.words import LOWER, byte_values, find_words, slices, span_hashes, text_bytes

#: Words whose counts every task holds.
COMMON = 1 << 18
#: Distinct words that a task gathers before it passes them on.
HELD = 1 << 18
#: Bytes of text that are scored at once, and for which there is one bucket of context counts.
PART, BUCKET = 1 << 19, 1 << 19


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(hash, word, n): every word, A to Z made small, and how often it occurs."""

    def packed(counts: dict[bytes, int]) -> pa.RecordBatch:
        words = list(counts)
        ends = np.cumsum([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        hashes = span_hashes(byte_values(data), np.concatenate([[0], ends[:-1]]), ends)
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(words, pa.binary()), pa.array(list(counts.values()), pa.int64())],
            ["hash", "word", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part["text"])
                words = find_words(LOWER[data], offsets)
                hashes = span_hashes(byte_values(words.data), words.starts, words.ends)
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                whole = words.data.tobytes()
                for a, b, k in zip(words.starts[first].tolist(), words.ends[first].tolist(), n.tolist(), strict=True):
                    counts[whole[a:b]] = counts.get(whole[a:b], 0) + k
                if len(counts) > HELD:
                    yield packed(counts)
                    counts = {}
        if counts:
            yield packed(counts)

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "hash long, word binary, n long")
    return found.groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _sequence(texts: pa.Table) -> Sequence:
    data, offsets = text_bytes(texts["text"].combine_chunks())
    return Sequence.of(find_words(LOWER[data], offsets))


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def context_odds(texts: DataFrame, size: int) -> DataFrame:
    """(part, bucket, odds): what all training texts say on the contexts of each part of the texts.

    texts: (part, row, text, trained), of so many bytes.  A part sends its distinct keys, packed by hash range, to
    the buckets that count them, and gets the log odds back in the same order.  There are as many buckets as the
    texts need, so that neither a part nor a bucket grows with the corpus.
    """
    bits = max(size // BUCKET, 1).bit_length()

    def ask(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("row")
        found = _sequence(texts)
        trained = texts["trained"].to_numpy()[found.text]
        keys, at = np.unique(found.keys, return_inverse=True)
        counts = np.bincount(at.ravel(), np.tile(trained, CONTEXTS), len(keys)).astype(np.float32)
        bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        return pa.table(
            {
                "part": pa.array(np.full(len(spans), texts["part"][0].as_py())), "bucket": pa.array(bucket[cuts[:-1]]),
                "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    def answer(asked: pa.Table) -> pa.Table:
        keys, at = np.unique(_joined(asked["keys"], np.uint64), return_inverse=True)
        odds = log_odds(keys, np.bincount(at, _joined(asked["counts"], np.float32), len(keys)))
        ends = np.cumsum([len(k) // 8 for k in asked["keys"].to_pylist()])
        packed = [odds[k].tobytes() for k in np.split(at, ends[:-1])]
        return asked.select(["part", "bucket"]).append_column("odds", pa.array(packed, pa.binary()))

    asked = texts.groupBy("part").applyInArrow(ask, "part long, bucket long, keys binary, counts binary")
    return stored(asked.groupBy("bucket").applyInArrow(answer, "part long, bucket long, odds binary"))


def _said(found: Sequence, odds: pa.Table, own: np.ndarray) -> np.ndarray:
    """The log odds [context, byte, bit]; own: whether a byte is of a training text, whose own occurrence is left out."""
    _, at = np.unique(found.keys, return_inverse=True)
    return _joined(odds.sort_by("bucket")["odds"], np.int8).reshape(-1, 2, 8)[at.reshape(found.keys.shape), own.astype(np.int64)]


def fit_model(texts: DataFrame, odds: DataFrame) -> MixingModel:
    """The mean of the models that each part of the training texts teaches, by their bytes."""

    def learn(texts: pa.Table, odds: pa.Table) -> pa.Table:
        texts, model = texts.sort_by("row"), MixingModel()
        found = _sequence(texts)
        own = texts["trained"].to_numpy()[found.text]
        said = _said(found, odds, own)
        model.learn(found.data[own], found.place[own], said[:, own])
        return pa.table({"n": pa.array([int(own.sum())]), "learnt": pa.array([model.values()], pa.list_(pa.float64()))})

    learnt = texts.groupBy("part").cogroup(odds.groupBy("part")).applyInArrow(learn, "n long, learnt array<double>")
    learnt = learnt.where("n > 0").select("n", F.posexplode("learnt").alias("place", "value"))
    means = learnt.groupBy("place").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value")).orderBy("place")
    values = means.toPandas()["value"].to_numpy()
    return MixingModel(values if len(values) else None)


def sequence_scores(texts: DataFrame, size: int) -> DataFrame:
    """(row, score) of each text under the mixing model."""
    odds = context_odds(texts, size)
    model = fit_model(texts, odds)

    def score(texts: pa.Table, odds: pa.Table) -> pa.Table:
        texts = texts.sort_by("row")
        found = _sequence(texts)
        logs = model.log10(found.data, found.place, _said(found, odds, texts["trained"].to_numpy()[found.text]))
        return pa.table({"row": texts["row"], "score": pa.array(np.bincount(found.text, logs, len(texts)))})

    return texts.groupBy("part").cogroup(odds.groupBy("part")).applyInArrow(score, "row long, score double")


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows, and the parts of about PART bytes that they form."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for texts in slices(batch, "text", PART):
            columns = [pa.array(np.full(len(texts), row)), pa.array(row + np.arange(len(texts))), *texts.columns]
            yield pa.RecordBatch.from_arrays(columns, ["part", "row", *texts.schema.names])
            row += len(texts)


def lm_scores(docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, trained, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of each row.

    trained: whether the row was among those learnt from, which `train` selects.
    Scores are logarithms to base 10 of the text's probability.
    """
    kind = docs.schema[id].dataType.simpleString()
    own = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("trained"))
    own = stored(own.mapInArrow(_in_parts, f"part long, row long, id {kind}, text string, trained boolean"))
    size = own.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    texts = own.where("trained").count()
    words = stored(count_words(own.where("trained"), "text"))
    facts = words.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    total, distinct = facts["n"] + texts, facts["distinct"] + (texts > 0)
    common = words.select("hash", "n").orderBy(F.desc("n"), "hash").limit(COMMON).toArrow().combine_chunks()
    keys, counts = common["hash"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(keys)
    keys, logs = np.append(keys[order], np.uint64(0)), np.append(np.log10(counts[order] + 0.5), 0)
    end_log = float(np.log10(texts + 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part["text"])
                words = find_words(LOWER[data], offsets)
                hashes, at = np.unique(span_hashes(byte_values(words.data), words.starts, words.ends), return_inverse=True)
                place = np.searchsorted(keys[:-1], hashes)
                known = keys[place] == hashes if len(keys) > 1 else np.zeros(len(hashes), bool)
                n, rare = len(part), np.flatnonzero(~known[at])
                sums = [np.bincount(words.text, v, n) for v in (np.where(known, logs[place], 0)[at], known[at])]
                cuts = np.searchsorted(words.text[rare], np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row"], part["id"], part["trained"], pa.array(np.diff(words.first) + 1),
                        pa.array(sums[1].astype(np.int64)), pa.array(sums[0]), pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[at[rare]].view(np.int64))),
                    ],
                    ["row", "id", "trained", "n_tokens", "known", "logs", "bytes", "rare"],
                )

    schema = f"row long, id {kind}, trained boolean, n_tokens long, known long, logs double, bytes long, rare array<long>"
    found = stored(own.mapInArrow(score, schema))
    rare = found.select("row", F.explode("rare").alias("hash")).join(words.select("hash", "n"), "hash", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")
    )
    base = F.col("logs") + end_log + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))
    return found.join(rare, "row", "left").join(sequence_scores(own.select("part", "row", "text", "trained"), size), "row").select(
        F.col("id").alias(id), "trained", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        F.try_divide(-F.col("score") * float(np.log2(10)), F.col("bytes")).alias("bits_per_byte"),
    )
