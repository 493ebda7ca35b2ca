"""The corpus jobs by name: each takes a session and the folder of the tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm import (
    exact_dedup, hard_negatives, lexical_search, lm_score, mixing, pieces, quality_classifier, repeats, secrets, simhash, url_filter,
    vector_search,
)
from acqlens.llm.quality_rules import quality_rules as rules


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it reads like natural language."""
    found = rules(_table(spark, folder, "documents").select("doc_id", "text"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "class_distance", "word_distance")


def piece_ids(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Each document's piece ids, and whether they decode to its text.

    model_file defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model = pieces.PieceModel.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents").select("doc_id", F.col("text").alias("original"), "text")
    back = pieces.decoded(pieces.encoded(docs, model), model)
    return back.select(
        "doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_ids"), "ids",
        F.col("original").eqNullSafe(F.col("text")).alias("decodes"),
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    sizes, rates = mixing.mixing_rates(_table(spark, folder, "documents"))
    taken = sizes["size"] * mixing.copies(rates["rate"], sizes["id"], rates["seed"])
    return sizes.join(rates, sizes["source"].eqNullSafe(rates["source"])).select(
        sizes["id"].alias("doc_id"), sizes["size"], rates["source_size"], rates["target"], taken.alias("taken"), sizes["source"]
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = _table(spark, folder, "documents")
    score = secrets.fit_models(secrets.labelled_samples(docs))
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), score).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != secrets.RANDOM)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


#: Parts of the web that crawls leave out, and the exceptions.
BLOCKED, ALLOWED = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")
#: Words that mark a host as spam where they stand alone in it, between hyphens, dots or digits.
SPAM_WORDS = (
    "bets", "betting", "casino", "casinos", "escorts", "gambling", "jackpot", "payday", "pills", "poker", "porn", "spam",
    "viagra", "xxx",
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its address: the longest fitting rule decides.

    Where no rule fits, every host of the crawl with a spam word in its name is blocked.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    hosts = pages.select(url_filter.host_of(F.col("url")).alias("host")).distinct()
    spam = hosts.where(F.col("host").rlike(f"(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"))
    spam = spam.select(url_filter.host_key(F.col("host")).alias("key"))
    block = spam.union(spark.createDataFrame([(r,) for r in BLOCKED], "key string"))
    allow = spark.createDataFrame([(r,) for r in ALLOWED], "key string")
    return url_filter.judged(pages, block, allow).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labelled = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = quality_classifier.scored(docs, quality_classifier.fit(labelled, docs))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest product with every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = vector_search.top_products(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumn("rank", F.col("rank").cast("int"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to language models that learnt from four fifths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    found = lm_score.lm_scores(_table(spark, folder, "documents"), ~held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return found.select("doc_id", held_out.alias("held_out"), *columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 35-word windows found elsewhere too, and a digest of the others."""
    found = repeats.without_repeats(_table(spark, folder, "documents"), width=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of those with the same text, white space aside."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share the most telling terms with each benchmark item."""
    found = lexical_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)
    return found.withColumn("rank", F.col("rank").cast("int"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector: rows of another label within 30 to 90 percent of a positive's score.

    Every seventh row's label is moved on by one first, which puts rows of another label close to the anchors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", label.alias("label"), vector_search.whole_numbers(F.col("embedding")).alias("vector")
    )
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
