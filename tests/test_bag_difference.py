"""Bag difference keeps multiplicity and treats NULLs as equal."""

from collections import Counter

from acqlens.operators import bag_difference


def test_counts_and_nulls(spark):
    # Made-up rows.
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2), ("c", 3)], "k string, v int")
    after = spark.createDataFrame([("a", 1), ("b", None), ("b", None), (None, 2), ("d", 4), ("d", 4)], "k string, v int")
    got = Counter(tuple(r) for r in bag_difference(before, after).collect())
    assert got == Counter({("a", 1, "before_only"): 1, ("b", None, "after_only"): 1, ("c", 3, "before_only"): 1, ("d", 4, "after_only"): 2})
    assert bag_difference(before, before).count() == 0
