"""Connected components of a large graph, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of links (a, b), root being the smallest node of its component.

    Each round links every node's larger neighbours to the smallest node near
    them, then its smaller neighbours (the alternating star method), which
    ends in one star around each component's smallest node.  No task or driver
    ever holds a component; rows don't grow beyond the links given.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(down, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(down).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
