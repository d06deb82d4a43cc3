"""Structured Streaming jobs over trip files that land in a folder.

Two kinds of folders are read:

* a *landing* folder of monthly files in the file layout (twenty trip
  columns, no lineage), which :func:`ingest_available` appends to RAW;
* a *RAW feed*: RAW rows (with ``_source_file`` and ``_loaded_at``) arriving
  load by load, which the analytical streams flag, deduplicate and count.

Every stream keeps its progress in a checkpoint folder, so a restart takes
only files it has not seen.  Sinks written from ``foreachBatch`` are keyed by
the batch id or replace whole partitions, which makes a replayed batch
overwrite its own earlier output instead of adding to it.  Streams run with
the ``availableNow`` trigger: they process what has landed and stop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelake.config import DEFAULT_CONFIG, RunConfig
from farelake.plans import enrichment, flagging, staging
from farelake.plans.loading import LOADED, RAW_TRIPS_TABLE, ntz_literal
from farelake.schemas import FLAGGED_TRIPS, LOAD_LEDGER, RAW_TRIPS, TRIP_FILE, TRIP_KEY
from farelake.sources.store import Warehouse

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap, unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def landed_file_name(path: Column) -> Column:
    """The landed file's name: the file itself, or the folder holding its part files."""
    leaf = F.substring_index(path, "/", -1)
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(leaf.startswith("part-"), parent).otherwise(leaf)


def _file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _named(files: DataFrame) -> DataFrame:
    """Landed rows with the name of their file."""
    return files.select(*TRIP_FILE.fieldNames(), landed_file_name(F.col("_metadata.file_path")).alias("_source_file"))


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip files landing in ``folder`` with the landed file's name attached."""
    return _named(_file_stream(spark, folder, TRIP_FILE, files_per_batch))


def raw_feed_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """RAW rows arriving load by load, oldest file first.

    Micro-batches follow the order in which loads landed; deduplication relies
    on that to keep the earliest load of a trip.
    """
    return _file_stream(spark, folder, RAW_TRIPS, files_per_batch)


def _run(writer, checkpoint: str) -> None:
    query: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_available(wh: Warehouse, landing: str, checkpoint: str) -> None:
    """Append every landed file not yet seen to RAW, exactly once across restarts.

    A file may land in several parts, at once or one after the other, and taken
    parts may be moved away.  Each micro-batch adds its rows to RAW under a key
    of its own, so a replayed one replaces what it wrote before; its row in the
    ledger likewise.  Files that another kind of load has brought are left out.
    """
    spark = wh.spark
    wh.ensure_tables()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_at, key = dt.datetime.now(), f"{checkpoint}#{batch_id}"
        held = {unquote(part.partition.partition("=")[2]) for part in wh.parts("raw_trips") if part.batch is None}
        rows = batch.where(~F.col("_source_file").isin(*held)).withColumn("_loaded_at", ntz_literal(load_at))
        written = wh.append(rows, "raw_trips", key)
        per_file = wh.read_parts("raw_trips", written).groupBy("_source_file").agg(F.count(F.lit(1)).alias("n"))
        ledger = per_file.select(
            F.lit(RAW_TRIPS_TABLE).alias("table_name"),
            F.col("_source_file").alias("file_name"),
            F.lit(LOADED).alias("status"),
            ntz_literal(load_at).alias("last_load_time"),
            F.col("n").alias("row_count"),
            F.col("n").alias("row_parsed"),
            F.lit(0).cast("long").alias("error_count"),
        )
        wh.append(ledger.select(*LOAD_LEDGER.fieldNames()), "load_ledger", key)

    _run(landing_stream(spark, landing).writeStream.foreachBatch(write_batch), checkpoint)


def flagged_stream(raw: DataFrame, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage and flag streaming RAW rows; rows of files without a month drop out."""
    return flagging.flag_trips(staging.stage_trips(raw), config)


def flag_and_quarantine(
    spark: SparkSession, feed: str, flagged_sink: str, quarantine_sink: str, checkpoint: str, config: RunConfig = DEFAULT_CONFIG
) -> None:
    """Flag streaming rows; valid rows go to one sink, rejected rows to the other.

    Both sinks are written from the same micro-batch under its batch id, so
    a restart neither loses nor repeats rows.
    """
    flagged = flagged_stream(raw_feed_stream(spark, feed), config)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("rejection_reason").isNull()).write.mode("overwrite").parquet(
                f"{flagged_sink}/batch_id={batch_id}"
            )
            batch.where(F.col("rejection_reason").isNotNull()).write.mode("overwrite").parquet(
                f"{quarantine_sink}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    _run(flagged.writeStream.foreachBatch(write_batch), checkpoint)


def zone_hour_counts(
    spark: SparkSession, feed: str, result_path: str, checkpoint: str, config: RunConfig = DEFAULT_CONFIG
) -> None:
    """Valid trips per pickup zone and event-time hour, kept current as rows stream in.

    No watermark is set: late rows are always counted.  The state holds one
    counter per hour and zone, so it grows with the time span covered, not
    with the number of trips.  Each batch rewrites the complete result.
    """
    use_rocksdb_state(spark)
    valid = enrichment.valid_trips(flagged_stream(raw_feed_stream(spark, feed), config))
    counts = valid.groupBy(F.window("pickup_at", "1 hour").start.alias("window_start"), "pickup_zone_key").agg(
        F.count(F.lit(1)).alias("nb_trips")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def _without_seen(firsts: DataFrame, batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows whose business key is not in ``seen``; NULL equals NULL.

    Only keys from the batch's own time span are read, so a batch costs no more
    when the stream has run for years.  The span is taken from the rows before
    deduplication, which has the same one and would have to run twice.
    """
    span = batch.agg(F.min("pickup_at").alias("first"), F.max("pickup_at").alias("last")).first()
    near = seen.where(F.col("pickup_at").between(F.lit(span["first"]), F.lit(span["last"])))
    new, old = firsts.alias("new"), near.alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in TRIP_KEY]
    return new.join(old, reduce(Column.__and__, same), "left_anti")


def dedup_trips(
    spark: SparkSession, feed: str, sink: str, checkpoint: str, config: RunConfig = DEFAULT_CONFIG
) -> None:
    """Drop repeated trips, keeping the first load of each business key.

    Inside a micro-batch, which may hold many loads, the rows form an ordinary
    DataFrame, so the earliest load is kept with the same deterministic
    tie-break as in batch enrichment.  The keys of every batch are kept under
    the checkpoint, so a twin arriving in a much later load is still dropped.
    Both are written under the batch id, and a batch reads only the keys of
    earlier ones, so a replayed batch gives the same rows again.
    """
    keys = f"{checkpoint}/seen-keys"
    kinds = T.StructType([FLAGGED_TRIPS[c] for c in TRIP_KEY])
    valid = enrichment.valid_trips(flagged_stream(raw_feed_stream(spark, feed), config))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, target = batch.sparkSession, f"{sink}/batch_id={batch_id}"
        firsts = enrichment.dedupe_trips(batch)
        if batch_id:
            seen = session.read.schema(kinds).parquet(keys).where(F.col("batch_id") < batch_id)
            firsts = _without_seen(firsts, batch, seen)
        firsts.write.mode("overwrite").parquet(target)
        kept = session.read.schema(FLAGGED_TRIPS).parquet(target).select(*TRIP_KEY)
        kept.write.mode("overwrite").parquet(f"{keys}/batch_id={batch_id}")

    _run(valid.writeStream.foreachBatch(write_batch), f"{checkpoint}/dedup")


def daily_revenue(
    spark: SparkSession, feed: str, result_path: str, checkpoint: str, config: RunConfig = DEFAULT_CONFIG
) -> None:
    """Daily trips and exact revenue per payment code over deduplicated valid trips.

    A first stream drops repeated trips; a second adds what is left to the
    daily sums, which are all that its state holds.  The result table is
    replaced in full after every batch.
    """
    firsts = f"{checkpoint}/firsts"
    dedup_trips(spark, feed, firsts, checkpoint, config)
    use_rocksdb_state(spark)
    daily = _file_stream(spark, firsts, FLAGGED_TRIPS, None).groupBy(F.to_date("pickup_at").alias("pickup_date"), "payment_type_key").agg(
        F.count(F.lit(1)).alias("nb_trips"), F.sum(F.col("total_amount").cast("decimal(18,2)")).alias("revenue_exact")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    _run(daily.writeStream.outputMode("complete").foreachBatch(write_batch), f"{checkpoint}/daily")


def read_batches(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All rows a batch-keyed sink holds, without the batch id."""
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())
