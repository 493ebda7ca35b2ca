"""URL filters by a cascade of Bloom filters, exact for every address of the corpus.

A list of keys (a host with the beginning of a path, or one whole address) is
written into a first filter.  Some keys of the corpus that aren't listed pass
it by chance; they go into a second filter, listed keys that pass this one into
a third, and so on until none is left.  The level at which a key of the corpus
first fails tells exactly whether it is listed, so pages are judged without a
join.  The keys are split into ranges by their hash, and each range's filters
are built in a task of their own.  They take a few bytes a listed key, and
every task that judges pages holds them, a bounded share at a time.

Rules are keys such as ``example.net/en/``: they fit the host and its
subdomains where the path starts as theirs does.  The longest rule wins.

Defined results: a null address, or one without ``://``, has an empty host and
path, which no rule fits; it is allowed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.llm.storage import stored
from acqlens.llm.words import mixed

BLOCK, ALLOW = "block", "allow"
#: Bits of a filter for each of its keys, and the bits that a key sets.
BITS_PER_KEY, PROBES = 12, 6
#: Keys of the corpus in a range, about.
RANGE = 4096
#: Bytes of filters, about, that a task holds at a time.
HELD_BYTES = 1 << 26

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def whole_key(host: Column, path: Column) -> Column:
    """The key of one address; the sign before it keeps it apart from rules."""
    return F.concat(F.lit("="), host, path)


def host_key(host: Column) -> Column:
    """The key of a whole host, listed apart from the rules."""
    return F.concat(F.lit("@"), host)


def rule_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All rules of at most so many host labels and path folders that would fit, the longest first."""
    names, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(folders + 1))),
        lambda n: F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.lit("/")),
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    by_length = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False)
    return F.when((host != "") & path.startswith("/"), F.transform(by_length, lambda x: x["key"])).otherwise(
        F.array().cast("array<string>")
    )


def _places(keys: np.ndarray, words: np.ndarray | int, level: int) -> np.ndarray:
    """The bits that each key sets in a level's filter of so many 64-bit words.

    Each level hashes the whole key anew, so that keys that are alike in one filter differ in the next.
    """
    start = mixed(keys ^ mixed(np.array([level + 1], np.uint64)))
    step = mixed(start ^ np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    bits = np.broadcast_to(np.asarray(words, np.uint64) * np.uint64(64), len(keys))
    return (start[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % bits[:, None]


def _are_set(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def filter_levels(listed: np.ndarray, others: np.ndarray) -> Iterator[np.ndarray]:
    """The filters, level by level, that tell the listed keys from the others."""
    level = 0
    while len(listed):
        words = np.zeros(BITS_PER_KEY * len(listed) // 64 + 1, np.uint64)
        at = _places(listed, len(words), level).ravel()
        np.bitwise_or.at(words, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        yield words
        listed, others = others[_are_set(words, _places(others, len(words), level))], listed
        level += 1


class Cascade:
    """The filters of some ranges of keys, of `ranges` in all; filters: (range, level, words)."""

    def __init__(self, filters: pa.Table, ranges: int):
        self.ranges = ranges
        names = filters["level"].to_numpy() * ranges + filters["range"].to_numpy()
        order = np.argsort(names)
        words = [np.frombuffer(w, np.uint64) for w in filters["words"].take(pa.array(order)).to_pylist()]
        self.names, self.sizes = np.append(names[order], -1), np.array([*map(len, words), 0])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([np.zeros(0, np.uint64), *words])

    def listed(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys of these ranges that the filters were built over."""
        out, left, level = np.zeros(len(keys), bool), np.arange(len(keys)), 0
        while len(left):
            name = level * self.ranges + keys[left].view(np.int64) % self.ranges
            at = np.searchsorted(self.names[:-1], name)
            left, at = left[self.names[at] == name], at[self.names[at] == name]
            places = _places(keys[left], self.sizes[at], level) + self.first[at].astype(np.uint64)[:, None] * np.uint64(64)
            left = left[_are_set(self.words, places)]
            out[left] = level % 2 == 0
            level += 1
        return out


def build_filters(universe: DataFrame, lists: DataFrame, ranges: int) -> DataFrame:
    """(list, range, level, words) of the keys of each list over all keys of the corpus, of which none is repeated.

    universe: (key); lists: (list, key), both with 64-bit hashes as keys.  Each range of keys has filters of its own.
    """
    def build(keys: pa.Table) -> pa.Table:
        hashes, on = keys["key"].to_numpy().view(np.uint64), keys["lists"].to_pylist()
        place = int(hashes[:1].view(np.int64)[0] % ranges)
        found = []
        for name in sorted({name for names in on for name in names or ()}):
            listed = np.array([name in (names or ()) for names in on])
            levels = filter_levels(hashes[listed], hashes[~listed])
            found += [{"list": name, "range": place, "level": k, "words": w.tobytes()} for k, w in enumerate(levels)]
        return pa.Table.from_pylist(found, pa.schema({"list": pa.string(), "range": pa.int64(), "level": pa.int64(), "words": pa.binary()}))

    marked = universe.join(lists.groupBy("key").agg(F.collect_set("list").alias("lists")), "key", "left")
    return marked.groupBy(F.pmod("key", F.lit(ranges))).applyInArrow(build, "list string, range long, level long, words binary")


def _said_by(cascades: dict[str, Cascade]) -> Callable[[Column], Column]:
    @F.pandas_udf("array<string>")
    def found(hashes: pd.Series) -> pd.Series:
        """For each key the list that has it, the last one if several do, or null."""
        counts = hashes.map(len).to_numpy()
        flat = np.concatenate([np.zeros(0, np.int64), *hashes]).astype(np.int64).view(np.uint64)
        says = np.full(len(flat), None, object)
        for name, cascade in cascades.items():
            says[cascade.listed(flat)] = name
        return pd.Series(np.split(says, np.cumsum(counts)[:-1]) if len(counts) else [], dtype=object)

    return found


def judged(pages: DataFrame, block: DataFrame, allow: DataFrame, url: str = "url") -> DataFrame:
    """pages with host, path, rule and verdict; block and allow have a column key of rules, whole addresses or hosts.

    A listed address or host decides only where no rule fits, the address first; the rule is then null.
    """
    rules = block.union(allow).where("left(key, 1) not in ('=', '@')")
    host, path = F.substring_index("key", "/", 1), F.expr("substr(key, instr(key, '/'))")
    depth = rules.agg(
        F.max(F.size(F.split(host, r"\."))).alias("labels"), F.max(F.size(F.split(path, "/")) - 2).alias("folders")
    ).first()
    kept = pages.drop("host", "path", "rule", "verdict")
    kept = kept.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    keys = F.concat(
        rule_keys(F.col("host"), F.col("path"), depth["labels"] or 1, depth["folders"] or 0),
        F.array(whole_key(F.col("host"), F.col("path")), host_key(F.col("host"))),
    )
    universe = stored(kept.select(F.explode(keys).alias("key")).distinct().select(F.xxhash64("key").alias("key")).distinct())
    lists = block.select(F.lit(BLOCK).alias("list"), "key").union(allow.select(F.lit(ALLOW).alias("list"), "key"))
    ranges = universe.count() // RANGE + 1
    filters = stored(build_filters(universe, lists.select("list", F.xxhash64("key").alias("key")), ranges))
    size = filters.agg(F.coalesce(F.sum(F.length("words")), F.lit(0))).first()[0]

    # The pages are read once for each share of the filters that fits into a task; nearly always there is one.
    shares = size // HELD_BYTES + 1
    out = kept.select(F.struct("*").alias("page"), keys.alias("keys"), F.lit(None).cast("array<string>").alias("says"))
    for share in range(shares):
        held = filters.where(F.col("range") % shares == share).toArrow()
        found = _said_by({name: Cascade(held.filter(pc.equal(held["list"], name)), ranges) for name in (BLOCK, ALLOW)})
        says = found(F.transform("keys", lambda k: F.xxhash64(k)))
        out = out.withColumn("says", F.zip_with("says", says, lambda a, b: F.coalesce(a, b)) if share else says)
        out = stored(out) if share < shares - 1 else out
    hits = F.filter(F.arrays_zip(F.col("keys").alias("key"), F.col("says").alias("says")), lambda x: x["says"].isNotNull())
    first = F.get(hits, F.lit(0))
    return out.select(
        "page.*", F.when(~F.left(first["key"], F.lit(1)).isin("=", "@"), first["key"]).alias("rule"),
        F.coalesce(first["says"], F.lit(ALLOW)).alias("verdict"),
    )
