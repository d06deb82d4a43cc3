"""Reading the corpus tables and keeping intermediate results between passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import scratch_folder


# Ids up to which a table of them goes to every executor instead of the texts being shuffled to it.
_BROADCAST_ROWS = 2_000_000


# Rows that a Python task gets at a time.  Texts are long: ten thousand, Spark's
# default, take hundreds of megabytes on both sides.
_BATCH_ROWS = 1000


# Deletes a job's shuffle files when the job ends.  Every job here stores what later ones read, so
# nothing needs them again; otherwise they stay until the driver happens to collect garbage.
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bounded_batches(spark: SparkSession) -> None:
    """For the rest of the session, hand texts to Python in small batches, unless smaller ones are set, and release shuffle files early."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= _BATCH_ROWS:
        spark.conf.set(key, str(_BATCH_ROWS))
    spark.conf.set(_RELEASE_SHUFFLES, "true")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a table folder."""
    bounded_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written once to the shared checkpoint folder and read back.

    It cuts the lineage and lets several later passes read the rows without
    computing them again; lost executors cost nothing but their own tasks.
    """
    bounded_batches(frame.sparkSession)
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_ids(documents: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The documents whose ``key`` is in the one-column table ``ids``, which should be cheap to read twice."""
    return documents.join(_sent(ids), key, "left_semi")


def without_ids(documents: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The documents whose ``key`` is null or not in the one-column table ``ids``, which should be cheap to read twice."""
    return documents.join(_sent(ids), key, "left_anti")


def _sent(ids: DataFrame) -> DataFrame:
    ids = ids.distinct()
    return F.broadcast(ids) if ids.count() <= _BROADCAST_ROWS else ids
