"""Join helpers: keyed joins, reconciliation, bag difference."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join on ``left[a] == right[b]`` for each pair, plus equal ``by`` columns.

    The ``by`` columns of ``right`` are dropped from the result; every other
    column is kept as it is, so callers name right-side columns apart.
    """
    r = right.select(*[F.col(c).alias(f"__by_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond: Column | None = None
    for a, b in [*[(c, f"__by_{c}") for c in by], *pairs]:
        term = left[a] == r[b]
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__by_{c}" for c in by])


def reconcile(
    ours: DataFrame,
    truth: DataFrame,
    keys: Sequence[str],
    ours_col: str,
    truth_col: str,
) -> DataFrame:
    """Full outer join of two measures on ``keys``; a missing side becomes 0.

    NULL keys never pair, so an unmatched row from either side stays a row
    of its own.  Returns the keys (from whichever side exists) and both
    measures zero-filled.
    """
    o = ours.select(*[F.col(k).alias(f"__o_{k}") for k in keys], F.col(ours_col).alias("__ours"))
    t = truth.select(*[F.col(k).alias(f"__t_{k}") for k in keys], F.col(truth_col).alias("__truth"))
    cond = None
    for k in keys:
        term = F.col(f"__o_{k}") == F.col(f"__t_{k}")
        cond = term if cond is None else cond & term
    joined = o.join(t, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"__o_{k}"), F.col(f"__t_{k}")).alias(k) for k in keys],
        F.coalesce("__ours", F.lit(0)).alias(ours_col),
        F.coalesce("__truth", F.lit(0)).alias(truth_col),
    )


def bag_difference(before: DataFrame, after: DataFrame, side_col: str = "side") -> DataFrame:
    """Rows occurring a different number of times in ``before`` and ``after``.

    Each row appears |a − b| times, with ``side`` 'after_only' when it is
    more frequent after, else 'before_only'.  NULLs compare equal.
    """
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).withColumn("__sign", F.lit(-1))
    a = after.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).withColumn("__sign", F.lit(1))
    net = (
        a.unionByName(b)
        .groupBy(*cols)
        .agg(F.sum(F.col("__n") * F.col("__sign")).alias("__net"))
        .where(F.col("__net") != 0)
    )
    side = F.when(F.col("__net") > 0, F.lit("after_only")).otherwise(F.lit("before_only"))
    copies = F.explode(F.array_repeat(F.lit(1), F.abs("__net").cast("int")))
    return net.select(*cols, side.alias(side_col), copies.alias("__copy")).drop("__copy")


SALT = "__salt"


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str,
    hot_share: float = 0.01,
    buckets: int = 32,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join ``big`` to ``small`` on ``big[a] == small[b]`` with hot keys split across tasks.

    Keys holding at least ``hot_share`` of ``big``'s rows are found by an
    aggregation within the plan; there are at most ``1 / hot_share`` of them,
    so their list is broadcast.  Rows of hot keys are spread over ``buckets``
    salts (by a hash of the ``spread`` columns) and the matching ``small`` rows
    are repeated once per salt; rows with a NULL key, which match nothing, are
    spread too, and every other key joins unchanged.  Works for inner, left,
    left_semi and left_anti joins, whose result it does not change.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for salting: {how}")
    big_keys = [a for a, _ in on]
    counts = big.groupBy(*big_keys).agg(F.count(F.lit(1)).alias("__rows"))
    # A key is hot with at least this share of all rows, so at most 1 / share keys are.
    hot = (
        counts.where(F.col("__rows") >= counts.agg(F.sum("__rows") * F.lit(hot_share)).scalar())
        .select(*[F.col(a).alias(f"__hot_{i}") for i, a in enumerate(big_keys)], F.lit(True).alias("__is_hot"))
    )
    hot = F.broadcast(hot)

    def flag(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        cond = None
        for i, c in enumerate(cols):
            term = df[c] == hot[f"__hot_{i}"]
            cond = term if cond is None else cond & term
        return df.join(hot, cond, "left").drop(*[f"__hot_{i}" for i in range(len(cols))])

    no_key = reduce(or_, [F.col(c).isNull() for c in big_keys])
    spread_cols = [F.col(c) for c in spread] or [F.monotonically_increasing_id()]
    salted_big = flag(big, big_keys).withColumn(
        SALT, F.when(F.col("__is_hot") | no_key, F.pmod(F.xxhash64(*spread_cols), F.lit(buckets))).otherwise(F.lit(0))
    ).drop("__is_hot")
    salted_small = flag(small, [b for _, b in on]).withColumn(
        SALT,
        F.explode(F.when(F.col("__is_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("__is_hot").withColumnRenamed(SALT, "__small_salt")
    cond = salted_big[SALT] == salted_small["__small_salt"]
    for a, b in on:
        cond = cond & (salted_big[a] == salted_small[b])
    joined = salted_big.join(salted_small, cond, how)
    drop = [SALT] if how in ("left_semi", "left_anti") else [SALT, "__small_salt"]
    return joined.drop(*drop)
