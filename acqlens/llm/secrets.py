"""Secret scans: known patterns, and strings that look random to a pair of character models.

Three patterns find assignments of passwords and tokens, access key ids and
long hexadecimal strings.  What they miss is judged by two Markov models of
characters, one of random strings and one of ordinary identifiers: a string
whose letters follow each other as in random strings, by the logarithm of the
likelihood ratio for each character, is a secret too.

Defined results: a null text counts as an empty one and holds no secret.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.llm.quality_rules import words_of

#: Kinds of spans, in the order in which those of the same start are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: What the models judge: unbroken strings of the characters that keys are written in.  Those of 12 to 19
#: characters must hold letters and digits, or long words in capitals and card numbers would look like keys.
_CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z0-9+/_=-]{20,}"
    r"|(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,19}(?![A-Za-z0-9+/_=-]))"
)
#: A string under LONG characters says little about its source: its log ratios must add up to SURE thresholds.
LONG, SURE = 20, 32

#: Characters are modelled as bytes up to 127; 0 stands for the start of a string.
SYMBOLS = 128

SPANS = "array<struct<kind: string, start: long, end: long>>"


def labelled_samples(docs: DataFrame, id: str = "doc_id", text: str = "text", *, texts: int = 2000, strings: int = 20_000) -> DataFrame:
    """(string, random): long words of about `texts` texts drawn by their ids' hash, and `strings` random strings.

    The random strings are digests written in hexadecimal, base 64 and capitals with digits.
    """
    # Each row is drawn on its own, so no task has to see the texts of the others.
    drawn = docs.where(F.pmod(F.xxhash64(id), F.lit(max(docs.count(), 1))) < texts).select(F.col(text).alias("text"))
    word = F.explode(F.filter(words_of(F.col("text")), lambda w: w.rlike(r"^[A-Za-z+/_=-]{8,}$")))
    digest = F.sha2(F.col("id").cast("string"), 256)
    capitals = F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", ""))
    made = F.explode(F.array(digest, F.base64(F.unhex(digest)), capitals))
    numbers = docs.sparkSession.range(strings // 3, numPartitions=4)
    return drawn.select(word.alias("string"), F.lit(False).alias("random")).union(
        numbers.select(made.alias("string"), F.lit(True).alias("random"))
    )


def fit_models(samples: DataFrame) -> np.ndarray:
    """score[a, b]: how much likelier b follows a in a random string than in an ordinary one, as a log ratio.

    Pairs of characters are counted in Spark; at most SYMBOLS squared counts reach the driver.
    """
    code = F.when(F.ascii(F.col("c")) < SYMBOLS, F.ascii(F.col("c"))).otherwise(1)
    letters = samples.select("random", F.posexplode(F.split("string", "")).alias("i", "c"), "string").where("c != ''")
    before = F.when(F.col("i") > 0, F.ascii(F.col("string").substr(F.col("i"), F.lit(1)))).otherwise(0)
    before = F.when(before < SYMBOLS, before).otherwise(1)
    counts = np.full((2, SYMBOLS, SYMBOLS), 0.1)
    for r in letters.groupBy("random", before.alias("a"), code.alias("b")).count().toLocalIterator():
        counts[int(r["random"]), r["a"], r["b"]] += r["count"]
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return random - ordinary


def likelihood_ratios(strings: list[str], score: np.ndarray) -> np.ndarray:
    """The mean log ratio of each string's characters."""
    sizes = np.array([len(s) for s in strings])
    codes = np.frombuffer("".join(strings).encode("ascii"), np.uint8)
    starts = np.cumsum(sizes) - sizes
    before = np.concatenate([[0], codes[:-1]])
    before[starts] = 0
    return np.add.reduceat(score[before, codes], starts) / sizes


def look_random(strings: list[str], score: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each string is likelier random than ordinary: by its mean log ratio, short ones by a higher one."""
    sizes = np.array([len(s) for s in strings])
    return likelihood_ratios(strings, score) > threshold * np.where(sizes < LONG, SURE / sizes, 1)


def find_spans(text: str, score: np.ndarray | None, threshold: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in characters, by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if score is not None and (more := list(_CANDIDATE.finditer(text))):
        random = look_random([m[0] for m in more], score, threshold)
        new = [m for m, r in zip(more, random, strict=True) if r]
        known = sorted(found)  # a string that reaches beyond a known span is a longer secret
        found += [(m.start(), 3, m.end()) for m in new if not any(a <= m.start() and b >= m.end() for a, _, b in known)]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def secret_spans(text: Column, score: np.ndarray, threshold: float = 1.0) -> Column:
    """The spans of the secrets in each text, an empty array where there is none."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t or "", score, threshold)] for t in texts],
            dtype=object,
        )

    return spans(text.cast("string"))


def redacted(text: Column, score: np.ndarray, threshold: float = 1.0, mark: str = "[secret]") -> Column:
    """Each text with its secrets replaced by the mark; other texts, null too, as they are."""

    def clean(t: str | None) -> str | None:
        spans = find_spans(t, score, threshold) if t else []
        out, at = [], 0
        for _, a, b in spans:
            if a >= at:
                out += [t[at:a], mark]
            at = max(at, b)
        return "".join([*out, t[at:]]) if spans else t

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return pd.Series([clean(t) for t in texts], dtype=object)

    return replaced(text.cast("string"))


def scan_models(docs: DataFrame, id: str = "doc_id", text: str = "text") -> np.ndarray:
    return fit_models(labelled_samples(docs, id, text))
