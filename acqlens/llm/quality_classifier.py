"""Quality classifier: logistic regression on hashed words and word pairs, trained by follow-the-regularised-leader.

A text is a sparse vector of its hashed words and pairs of neighbouring words,
scaled to length one, and its score the sigmoid of the dot product with the
weights.  Training reads labelled texts one after the other and keeps two
numbers for each weight, so it needs the same memory for any number of texts.

Defined results: null texts and texts without words have no features and score
by the intercept alone.  Without any labelled text every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.llm.words import byte_values, find_words, mixed, slices, span_hashes, text_bytes

#: Weights are 2 to this power; the last is the intercept's.
WEIGHT_BITS = 18


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, weight, value) of all features, by text; a text's values have squares that sum to one."""
    words = find_words(*text_bytes(texts))
    hashes = span_hashes(byte_values(words.data), words.starts, words.ends)
    inner = np.flatnonzero(words.text[1:] == words.text[:-1])
    pairs = mixed(hashes[inner] * np.uint64(3) + hashes[inner + 1])
    slot = np.concatenate([hashes, pairs]) >> np.uint64(64 - WEIGHT_BITS)
    keys, counts = np.unique(
        (np.concatenate([words.text, words.text[inner]]) << WEIGHT_BITS) | slot.astype(np.int64), return_counts=True
    )
    text, value = keys >> WEIGHT_BITS, np.sqrt(counts)
    norm = np.sqrt(np.bincount(text, value**2, minlength=len(texts)))
    return text, keys & ((1 << WEIGHT_BITS) - 1), value / norm[text]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Leader:
    """Weights by follow-the-regularised-leader, each with a learning rate of its own."""

    def __init__(self, rate: float = 5.0, l1: float = 0.001, l2: float = 0.001):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > self.l1, -(z - np.sign(z) * self.l1) / ((1 + np.sqrt(n)) / self.rate + self.l2), 0.0)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        at, value = np.append(at, len(self.z) - 1), np.append(value, 1.0)
        w = self.weights(at)
        slope = (sigmoid(w @ value) - label) * value
        total = self.n[at] + slope**2
        self.z[at] += slope - (np.sqrt(total) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] = total


def fit(labelled: DataFrame, docs: DataFrame, id: str = "doc_id", text: str = "text", *, rows: int = 16_000) -> np.ndarray:
    """The weights after one pass over `rows` labelled texts, drawn by their ids' hash; labelled has the id and a label of 0 or 1."""
    drawn = labelled.where(F.col("label").isin(0, 1)).select(F.col(id).alias("_id"), "label", F.xxhash64(id).alias("_draw"))
    drawn = F.broadcast(drawn.orderBy("_draw", "_id").limit(rows))  # a few hundred kB at most
    sample = docs.join(drawn, docs[id] == drawn["_id"]).select(F.col(text).cast("string").alias("text"), "label", "_draw", "_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = Leader()
        for batch in batches:
            for part in slices(batch, "text"):
                which, at, value = features(part["text"])
                cuts = np.searchsorted(which, np.arange(len(part) + 1))
                for i, label in enumerate(part["label"].to_pylist()):
                    leader.learn(at[cuts[i] : cuts[i + 1]], value[cuts[i] : cuts[i + 1]], label)
        yield pa.RecordBatch.from_arrays([pa.array([leader.weights().astype(np.float32).tobytes()])], ["weights"])

    one = sample.repartition(1).sortWithinPartitions("_draw", "_id").mapInArrow(learn, "weights binary").first()
    return np.frombuffer(one["weights"], np.float32) if one else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)


def scored(docs: DataFrame, weights: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) of each row, the score being the probability of label 1."""
    kind = docs.schema[id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                which, at, value = features(part["text"])
                sums = np.bincount(which, weights[at] * value, minlength=len(part)) + weights[-1]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sigmoid(sums))], ["id", "score"])

    own = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    return own.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id)
