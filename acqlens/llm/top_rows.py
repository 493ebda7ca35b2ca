"""The first rows of each group, however many rows a group has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def first_rows(rows: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, spread: str, rank: str = "rank") -> DataFrame:
    """The first k rows of each group with their rank from 1.

    Each group's rows are spread over salts by the column `spread` and thinned out there first, so that no task orders a whole group.
    """
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)))
    some = salted.withColumn(rank, F.row_number().over(Window.partitionBy(*group, "__salt").orderBy(*order))).where(F.col(rank) <= k)
    final = some.drop("__salt", rank).withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return final.where(F.col(rank) <= k)
