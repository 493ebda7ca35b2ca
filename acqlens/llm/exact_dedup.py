"""Exact duplicates, merged in three steps so that no text is too frequent for one task.

Texts are equal when nothing but white space tells them apart.  Each input
partition first merges its own copies; the survivors of a digest are spread over
salts and merged there; what is left of each digest, at most one row for each
salt, is merged last.  Every step groups by the content beside its digest, so a
digest that different texts share never joins them.

Defined results: a null text counts as an empty one, and texts of white space
alone are equal to it.  Of equal texts the longest original stays, then the one
of the smallest id.  Rows that repeat an id together with its text are counted,
and all of them are marked as kept, since the id names them all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.llm.storage import stored
from acqlens.operators.joins import skew_safe_join

#: A digest's copies from different partitions are merged in so many groups first.
SALTS = 32


def without_space(text: Column) -> Column:
    """The text without spaces and the control characters from tab to carriage return; null: empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), " \t\n\x0b\x0c\r", "")


def sha256(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def merged_texts(docs: DataFrame, id: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """(digest, content, keep_id, group_size), one row for each different text.

    content is null where no other text has the digest, which then stands for the text.
    """
    longest = F.struct((-F.length(F.coalesce(F.col(text).cast("string"), F.lit("")))).alias("shorter"), F.col(id).alias("id"))
    rows = docs.select(longest.alias("first"), without_space(F.col(text)).alias("content"))
    # The partition's number as salt lets Spark merge all copies of a partition before the shuffle.
    salt = F.pmod(F.spark_partition_id(), F.lit(SALTS))
    rows = rows.select("first", "content", digest(F.col("content")).alias("digest"), salt.alias("salt"))
    salted = rows.groupBy("digest", "salt", "content").agg(F.min("first").alias("first"), F.count("*").alias("size"))
    whole = salted.repartition("digest").groupBy("digest", "content").agg(F.min("first").alias("first"), F.sum("size").alias("size"))
    alone = F.count("*").over(Window.partitionBy("digest")) == 1
    return whole.select(
        "digest", F.when(~alone, F.col("content")).alias("content"), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size")
    )


def exact_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) of every row: the row that stays for its text, and how many have the text."""
    groups = stored(merged_texts(docs, id, text, digest))
    own = docs.select(F.col(id).alias("id"), without_space(F.col(text)).alias("own_content"))
    own = own.withColumn("own_digest", digest(F.col("own_content")))
    plain = groups.where("content is null").select("digest", "keep_id", "group_size")
    out = skew_safe_join(stored(own.select("id", "own_digest")), plain, [("own_digest", "digest")], "inner", spread=["id"])
    shared = groups.where("content is not null")
    if not shared.isEmpty():
        by_text = skew_safe_join(own, shared, [("own_digest", "digest"), ("own_content", "content")], "inner", spread=["id"])
        out = out.unionByName(by_text.select(out.columns))
    return out.select(
        F.col("id").alias(id), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), F.col("digest")
    )


def without_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of docs that stay, with all their columns."""
    gone = exact_duplicates(docs, id, text).where("not kept").select(F.col(id).alias("__gone"))
    return docs.join(gone, F.col(id) == F.col("__gone"), "left_anti")
