"""Quality rules: how far a text's character classes and common words lie from natural language.

Each text gets two histograms, one of its character classes and one of the
common words of a language, which are compared with reference shares by the
Jensen-Shannon distance (0: the same, 1: nothing in common).  The closest
language counts, so the text's language need not be known.  Short texts have
noisy histograms; each comparison therefore needs a minimum length.  Everything
is one pass of built-in column functions over the texts, without a shuffle.

Defined results: a null text counts as an empty one; a text without words
fails the base rule, so it is not kept; extra columns of the input pass through
unless they carry the name of a result column, which then replaces them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words; anything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"

#: What is left of a text once these are removed: its capitals, its digits, and what is no letter, digit or white space.
#: Digits are in no class and don't count: a phone number or a key says nothing about a short text's language.
ALL_BUT = {"upper": r"[^\p{Lu}]+", "digit": r"[^\p{Nd}]+", "other": r"[\p{L}\p{M}\p{Nd}\x20\x09-\x0D]+"}

#: Usual shares of small letters, capitals, white space and other characters in running text without digits.
CLASS_SHARES = {
    "de": (0.79, 0.05, 0.14, 0.02),
    "en": (0.785, 0.025, 0.17, 0.02),
    "es": (0.785, 0.02, 0.175, 0.02),
    "fr": (0.785, 0.02, 0.17, 0.025),
}

#: Usual shares of each language's most common words among all words of running text.
WORD_SHARES = {
    "de": {"der": 0.035, "die": 0.034, "und": 0.030, "in": 0.019, "den": 0.014, "von": 0.012, "zu": 0.011, "das": 0.010, "mit": 0.009, "des": 0.009},
    "en": {"the": 0.060, "of": 0.032, "and": 0.028, "to": 0.025, "in": 0.021, "a": 0.021, "is": 0.011, "that": 0.010, "it": 0.009, "for": 0.009},
    "es": {"de": 0.062, "la": 0.038, "que": 0.031, "el": 0.029, "en": 0.027, "y": 0.026, "a": 0.021, "los": 0.017, "se": 0.013, "del": 0.012},
    "fr": {"de": 0.050, "la": 0.030, "le": 0.025, "et": 0.023, "les": 0.020, "des": 0.017, "en": 0.015, "un": 0.013, "que": 0.012, "pour": 0.009},
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once for each row however often body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        """Sort the windows to bring equal ones together; each repeated one covers three words from its start."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            placed,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda x, k: F.when(
                        (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        return let(
            F.sort_array(starts),
            lambda p: F.aggregate(
                F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    windows = let(
        words,
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
        ),
    )
    return let(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    ).cast("long")


def js_distance(shares: Column, reference: Column) -> Column:
    """Square root of the Jensen-Shannon divergence, in bits, of two arrays of shares."""

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, reference, lambda p, q: term(p, q) + term(q, p))
    return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def with_rest(shares: Column) -> Column:
    """The shares, and what they leave of the whole."""
    return F.concat(shares, F.array(F.greatest(1 - total(shares), F.lit(0.0))))


def closest(distance_to: Callable[[Column], Column], references: list[Column]) -> Column:
    return F.array_min(F.transform(F.array(*references), distance_to))


def quality_rules(
    docs: DataFrame,
    text: str = "text",
    *,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_chars: int = 200,
    max_class_distance: float = 0.11,
    max_word_distance: float = 0.4,
) -> DataFrame:
    """Adds the measures of each text, base_failed, both distances and kept to its row.

    base_failed: fewer than min_words words, or more than max_repeated_percent
    of them in repeated three-word windows.  class_distance and word_distance
    are null for texts under min_chars characters or min_words words, which
    they then don't reject.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    listed = sorted({w for shares in WORD_SHARES.values() for w in shares})
    measured = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": duplicate_lines(F.col(text)),
        "n_repeat_words": repeated_words(F.col("_words")),
    }
    counted = {f"_{k}": F.length(F.regexp_replace(whole, p, "")) for k, p in ALL_BUT.items()}
    common = F.filter("_words", lambda w: w.isin(listed))
    per_word = let(common, lambda c: F.array(*[F.size(c) - F.size(F.array_remove(c, w)) for w in listed]))

    out = docs.drop(*measured, "base_failed", "class_distance", "word_distance", "kept")
    out = out.withColumn("_words", words_of(F.col(text))).withColumns({"_chars": F.length(whole), **counted})
    out = out.withColumns(measured | {"_common": per_word})

    space = F.col("_chars") - F.col("word_chars")
    small = F.col("word_chars") - F.col("_upper") - F.col("_digit") - F.col("_other")
    counts = [small, F.col("_upper"), space, F.col("_other")]
    classes = F.array(*[F.try_divide(n, F.col("_chars") - F.col("_digit")) for n in counts])
    class_distance = let(
        classes,
        lambda own: closest(lambda r: js_distance(own, r), [F.array(*map(F.lit, r)) for r in CLASS_SHARES.values()]),
    )
    references = [
        F.struct(
            F.array(*[F.lit(listed.index(w)) for w in shares]).alias("places"),
            F.array(*map(F.lit, shares.values()), F.lit(1 - sum(shares.values()))).alias("shares"),
        )
        for shares in WORD_SHARES.values()
    ]
    word_distance = closest(
        lambda r: js_distance(
            with_rest(F.transform(r["places"], lambda i: F.get("_common", i) / F.col("n_words"))), r["shares"]
        ),
        references,
    )

    long_enough = (F.col("_chars") >= min_chars) & (F.col("n_words") >= min_words)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    out = out.withColumns(
        {
            "base_failed": failed,
            "class_distance": F.when(long_enough, class_distance),
            "word_distance": F.when(long_enough, word_distance),
        }
    )
    fits = (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance
    )
    return out.withColumn("kept", ~F.col("base_failed") & fits).drop("_words", "_chars", "_common", *counted)
