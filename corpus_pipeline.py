"""A training corpus from raw documents, in five stages.

Each stage takes all documents that the one before kept: documents that don't
read like natural language go, one of each group of near-duplicates stays,
secrets are blotted out, sources are repeated or thinned out to their target
weights, and the texts are encoded for training.  Every stage is written
before the next one reads it, so a lost executor costs no more than its tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm import mixing, pieces, secrets, simhash
from acqlens.llm.quality_rules import quality_rules
from acqlens.llm.storage import stored


def keep_natural(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    The verdicts are written before they are used: a filter right on them would compute each measure many times over.
    """
    return stored(quality_rules(docs).select(*docs.columns, "kept")).where("kept").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are linked at 3 bits or fewer."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=3)


def blot_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets replaced by a mark."""
    score = secrets.fit_models(secrets.labelled_samples(docs))
    clean = docs.withColumn("text", secrets.redacted(F.col("text"), score))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their pieces, and the text that these ids decode to."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.decoded(pieces.encoded(docs, model), model).select(*docs.columns, "ids")


STAGES = [
    ("quality rules", keep_natural),
    ("near-duplicates", keep_distinct),
    ("secret scan", blot_secrets),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
