"""Newest-per-key and earliest-per-key row selection.

Both are ``row_number() == 1`` over a key window.  Spark plans that as a
``WindowGroupLimit`` before and after the shuffle, so a hot key (one device
id holding a large share of the events) is cut down to one row per map
partition before it is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _ordered(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    versions: Sequence[str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the greatest ``versions`` per key (NULL keys group).

    Ties on the versions go to the greater ``tiebreak`` columns, then to the
    greater remaining columns, so a rebuild picks the same row every time.
    """
    used = set(keys) | set(versions) | set(tiebreak)
    rest = [c for c in df.columns if c not in used]
    order = [F.col(c).desc_nulls_last() for c in (*versions, *tiebreak, *rest)]
    return _ordered(df, keys, order)


def keep_earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` per key; NULLs sort first."""
    used = set(keys) | set(order)
    rest = [c for c in df.columns if c not in used]
    cols = [F.col(c).asc_nulls_first() for c in order] + [F.col(c).asc_nulls_first() for c in rest]
    return _ordered(df, keys, cols)


def newest_as_of(
    df: DataFrame,
    keys: Sequence[str],
    versions: Sequence[str],
    as_of: str = "load_date",
) -> DataFrame:
    """Keep, per key, the newest row among those with ``as_of`` ≤ each cut.

    Returns one row per (key, cut) where ``cut`` is an ``as_of`` value at
    which the key received rows: the winner among all of the key's rows with
    ``as_of`` ≤ cut, plus ``valid_until`` = the key's next cut (NULL for the
    last).  The winner holds for every cut in [cut, valid_until).  This is
    the history of ``keep_latest`` without rebuilding it once per cut.
    """
    # The key needs no second copy in the payload, and windows over the key alone move each row once.
    order = [*versions, *[c for c in df.columns if c not in versions and c not in keys]]
    by_key = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("__cut")
    upto = by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.select(*keys, F.col(as_of).alias("__cut"), F.struct(*order).alias("__row"))
    best = rows.select(
        *keys, "__cut", F.max("__row").over(upto).alias("__best"), F.lead(F.struct("__cut")).over(by_key).alias("__next")
    )
    # Of a cut's rows, the last one leads to another cut.
    last = F.col("__next").isNull() | ~F.col("__next.__cut").eqNullSafe(F.col("__cut"))
    return best.where(last).select(
        *[F.col(c if c in keys else f"__best.{c}").alias(c) for c in df.columns if c != as_of],
        F.col(f"__best.{as_of}").alias(as_of),
        F.col("__cut").alias("valid_from"),
        F.col("__next.__cut").alias("valid_until"),
    )
