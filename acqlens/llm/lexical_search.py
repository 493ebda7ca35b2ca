"""Ranked lexical search for many queries at once, with the work that queries share done once.

Queries are sets of terms.  Neighbouring terms that several queries have in
common, common terms first, become a node; nodes that follow each other in several
queries become a node again, and so on.  The nodes form a graph in which each
one is the sum of two others.  For every document the graph is summed up from
the single terms, so a part that many queries share is added up once, and each
query adds only the few nodes that are left of it.

A term's weight falls with the number of documents that hold it, and its share
of a document's score levels off with its occurrences and with the document's
length.  All sums are whole numbers, so results don't depend on their order.

Defined results: null texts have no terms.  A query without terms, or whose
terms no document holds, has no results.  Equal scores are ranked by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.llm.top_rows import first_rows
from acqlens.llm.words import LOWER, find_words, slices, text_bytes

#: Terms are runs of ASCII digits and letters and of all characters beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False

#: Queries that one pass over the documents answers; their terms go to every task.
QUERY_BLOCK = 2000
#: Sums held at once, over some documents and all nodes of the graph.
SUMS = 1 << 21


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All terms of the texts in order, the text of each, and each text's number of terms."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, BETWEEN)
    ends = np.zeros(len(words) + 1, np.int64)
    np.cumsum(words.ends - words.starts, out=ends[1:])
    letters = LOWER[data[~BETWEEN[data]]]
    found = pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return found, words.text, np.diff(words.first)


@dataclass
class SharedSums:
    """Node i < terms is a term; each later one is the sum of two nodes before it."""

    terms: int
    #: By level: (nodes, left parts, right parts), all of whose parts lie on levels before.
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    #: Query of each node that is left over, and the node.
    query: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    node: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def nodes(self) -> int:
        return self.terms + sum(len(n) for n, _, _ in self.levels)

    def totals(self, values: np.ndarray, queries: int) -> np.ndarray:
        """The sum of each query's terms, given the terms' values (term, document)."""
        sums = np.zeros((self.nodes, values.shape[1]), np.int64)
        sums[: self.terms] = values
        for nodes, left, right in self.levels:
            sums[nodes] = sums[left] + sums[right]
        out = np.zeros((queries, values.shape[1]), np.int64)
        if len(self.node):
            starts = np.flatnonzero(np.diff(self.query, prepend=-1))
            out[self.query[starts]] = np.add.reduceat(sums[self.node], starts)
        return out


def share_sums(query: np.ndarray, term: np.ndarray, terms: int) -> SharedSums:
    """Finds the sums that queries have in common; (query, term) are unique."""
    often = np.bincount(term, minlength=terms)
    order = np.lexsort((term, -often[term], query))
    query, node = query[order], term[order]
    out = SharedSums(terms)
    while len(node) > 1:
        pair = np.where(query[1:] == query[:-1], node[:-1] * np.int64(out.nodes) + node[1:], -1)
        keys, at, counts = np.unique(pair, return_inverse=True, return_counts=True)
        counts[keys < 0] = 0
        # Of overlapping pairs the most frequent is taken, so at least one kind of pair goes in each round.
        weight = np.where(counts[at] > 1, counts[at] * np.int64(len(keys)) + at, 0)
        taken = (weight > 0) & (weight > np.append(0, weight[:-1])) & (weight >= np.append(weight[1:], 0))
        if not taken.any():
            break
        used, new = np.unique(at[taken], return_inverse=True)
        nodes = out.nodes + np.arange(len(used))
        left, right = np.divmod(keys[used], np.int64(out.nodes))
        node[:-1][taken] = nodes[new]
        keep = np.append(True, ~taken)
        query, node = query[keep], node[keep]
        out.levels.append((nodes, left, right))
    out.query, out.node = query, node
    return out


def _counted(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) for the vocabulary's terms, by text, and each text's number of terms."""
    found, text, lengths = terms_of(texts)
    term = pc.fill_null(pc.index_in(found, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    known = term >= 0
    keys, counts = np.unique(text[known] * np.int64(len(vocabulary)) + term[known], return_counts=True)
    text, term = np.divmod(keys, np.int64(max(len(vocabulary), 1)))
    return text, term, counts, lengths


def corpus_facts(docs: DataFrame, vocabulary: pa.Array, text: str) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have, and how many documents hold each term of the vocabulary."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                _, term, _, lengths = _counted(part["text"], vocabulary)
                totals[:size] += np.bincount(term, minlength=size)
                totals[size:] += [np.count_nonzero(lengths), lengths.sum()]
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["place", "total"])

    parts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "place long, total long")
    totals = np.zeros(size + 2, np.int64)
    for row in parts.groupBy("place").agg(F.sum("total").alias("total")).collect():  # a row for each term of the queries
        totals[row["place"]] = row["total"]
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class Best:
    """The k best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.query = self.id = self.score = np.zeros(0, np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, totals: np.ndarray, ids: np.ndarray) -> None:
        query, at = np.nonzero(totals >= self.least[:, None])
        self.new.append((query, ids[at], totals[query, at]))
        self.waiting += len(query)
        if self.waiting > 4 * self.k * len(self.least):
            self.settle()

    def settle(self) -> None:
        query, id, score = (np.concatenate(x) for x in zip((self.query, self.id, self.score), *self.new, strict=True))
        order = np.lexsort((id, -score, query))
        query, id, score = query[order], id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        keep = rank < self.k
        self.query, self.id, self.score = query[keep], id[keep], score[keep]
        self.new, self.waiting = [], 0


def _answers(docs: DataFrame, items: list[list[str]], id: str, text: str, k: int) -> DataFrame:
    """(query, id, score): each partition's best documents for each list of terms, numbered from 0."""
    vocabulary = pa.array(sorted({t for terms in items for t in terms}), pa.large_string())
    places = {t: i for i, t in enumerate(vocabulary.to_pylist())}
    query = np.array([q for q, terms in enumerate(items) for _ in terms], np.int64)
    shared = share_sums(query, np.array([places[t] for terms in items for t in terms], np.int64), len(places))
    filled, total, holders = corpus_facts(docs, vocabulary, text)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    queries = len(items)
    step = min(max(SUMS // (shared.nodes + 1), 1), 512)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k)
        for batch in batches:
            for part in slices(batch, "text"):
                row, term, times, lengths = _counted(part["text"], vocabulary)
                # In Python's numbers, since the product of all three can pass 64 bits.
                long = np.array([50 + 50 * n * filled // max(total, 1) for n in lengths.tolist()], np.int64)
                value = weight[term] * ((1_000_000_000 * times) // (1000 * times + 20 * long[row]))
                ids = part["id"].to_numpy(zero_copy_only=False)
                for at in range(0, len(part), step):
                    some = slice(*np.searchsorted(row, [at, at + step]))
                    values = np.zeros((len(weight), min(step, len(part) - at)), np.int64)
                    values[term[some], row[some] - at] = value[some]
                    best.add(shared.totals(values, queries), ids[at : at + step])
        best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.id, best.score)], ["query", "id", "score"])

    own = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return own.mapInArrow(search, "query long, id long, score long")


def ranked_documents(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", k: int = 50
) -> DataFrame:
    """(item_id, rank, id, score): the k documents of highest score above 0 for each item.

    Items are answered in blocks of QUERY_BLOCK, two passes over the documents each.  An item that is listed twice is answered twice.
    """
    spark = docs.sparkSession
    kind = items.schema[item_id].dataType.simpleString()
    out = spark.createDataFrame([], f"asked long, item {kind}, id long, score long")
    rows = items.select(item_id, F.col(item_text).cast("string")).toLocalIterator()
    asked = 0
    while block := list(islice(rows, QUERY_BLOCK)):
        terms = [sorted(set(terms_of(pa.array([row[1]], pa.string()))[0].to_pylist())) for row in block]
        names = spark.createDataFrame([(i, asked + i, row[0]) for i, row in enumerate(block)], f"query long, asked long, item {kind}")
        out = out.union(_answers(docs, terms, id, text, k).join(F.broadcast(names), "query").select(out.columns))
        asked += len(block)
    best = first_rows(out, ["asked"], [F.desc("score"), F.asc("id")], k, spread="id")
    return best.select(F.col("item").alias(item_id), "rank", F.col("id").alias(id), "score")
