"""Where jobs keep the tables, logs and stream checkpoints they write."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_OWN_DIR_KEY = "acqlens.localWorkDir"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a fresh temporary folder,
    which is then set as its checkpoint folder too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    own = spark.conf.get(_OWN_DIR_KEY, None)
    if own:
        return own
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    own = tempfile.mkdtemp(prefix="acqlens-")
    spark.sparkContext.setCheckpointDir(own)
    spark.conf.set(_OWN_DIR_KEY, own)
    return own


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one input location, stable across runs."""
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/acqlens/{job}/{digest}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def stored(df: DataFrame, job: str) -> DataFrame:
    """df written to a new folder of the job and read again, for rows that are costly to work out and read several times."""
    path = f"{work_dir(df.sparkSession)}/acqlens/{job}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go when the query ends.

    Otherwise they stay until the driver's garbage collector finds them, and a job of many queries, such as a stream,
    fills the disks with them.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
