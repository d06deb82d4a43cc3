"""Streams that deduplicate trips, on invented rows of a feed whose loads land in several parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelake.plans import enrichment
from farelake.schemas import FLAGGED_TRIPS, RAW_TRIPS
from farelake.session import scratch_folder
from farelake.streaming import trips

JAN = "yellow_tripdata_2025-01"


def _load(spark, feed, name, hour, minutes, parts=4):
    """Land one load, made up for the test: a trip for each minute after midnight, one without vendor among them."""
    loaded, start = dt.datetime(2025, 2, 1, hour), dt.datetime(2025, 1, 5)
    given = {
        "tpep_pickup_datetime": F.lit(start) + F.make_dt_interval(mins=F.col("id").cast("int")),
        "tpep_dropoff_datetime": F.lit(start) + F.make_dt_interval(mins=F.col("id").cast("int") + 9),
        "vendorid": F.when(F.col("id") != 3, 2), "pulocationid": F.lit(7), "dolocationid": F.lit(8), "payment_type": F.lit(1),
        "trip_distance": F.lit(2.5), "fare_amount": F.lit(10), "total_amount": F.lit(12.25),
        "_source_file": F.lit(f"{name}.parquet"), "_loaded_at": F.lit(loaded),
    }
    columns = [given.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_TRIPS]
    spark.range(*minutes, 1, parts).select(columns).write.parquet(f"{feed}/{name}.parquet")


def _landed(spark, run):
    """Two loads that share trips, then a third that repeats both."""
    feed = scratch_folder(spark, "test-feed")
    _load(spark, feed, JAN, 1, (0, 20))
    _load(spark, feed, f"{JAN}_v2", 2, (10, 30))
    run(feed)
    _load(spark, feed, f"{JAN}_v3", 3, (0, 35))
    run(feed)


def test_repeated_trips_are_dropped_across_parts_loads_and_restarts(spark):
    sink, checkpoint = scratch_folder(spark, "test-sink"), scratch_folder(spark, "test-state")
    _landed(spark, lambda feed: trips.dedup_trips(spark, feed, sink, checkpoint))
    kept = trips.read_batches(spark, sink, FLAGGED_TRIPS)
    found = {row["hour"]: (row["count"], row["first"]) for row in kept.groupBy(F.hour("loaded_at").alias("hour")).agg(F.count("*").alias("count"), F.min(F.minute("pickup_at")).alias("first")).collect()}
    assert found == {1: (20, 0), 2: (10, 20), 3: (5, 30)}
    assert spark.read.parquet(sink).select("batch_id").distinct().count() == 2  # not one batch for every part


def test_each_micro_batch_is_deduplicated_once(spark, monkeypatch):
    rows, dedupe = spark.sparkContext.accumulator(0), enrichment.dedupe_trips

    def counted(value):
        rows.add(1)
        return value

    seen = F.udf(counted, "timestamp_ntz").asNondeterministic()
    monkeypatch.setattr(enrichment, "dedupe_trips", lambda valid: dedupe(valid).withColumn("pickup_at", seen("pickup_at")))
    sink, checkpoint = scratch_folder(spark, "test-sink"), scratch_folder(spark, "test-state")
    _landed(spark, lambda feed: trips.dedup_trips(spark, feed, sink, checkpoint))
    assert rows.value == 30 + 35


def test_daily_revenue_counts_repeated_trips_once(spark):
    result, checkpoint = scratch_folder(spark, "test-revenue"), scratch_folder(spark, "test-state")
    _landed(spark, lambda feed: trips.daily_revenue(spark, feed, result, checkpoint))
    assert [(row["nb_trips"], float(row["revenue_exact"])) for row in spark.read.parquet(result).collect()] == [(35, 35 * 12.25)]


def test_landed_file_is_named_by_its_file_or_by_the_folder_of_its_parts(spark):
    paths = ["file:///in/jan.parquet", "s3://trips/in/feb.parquet/part-00003-a.snappy.parquet", "/in/part-0"]
    rows = spark.createDataFrame([(path,) for path in paths], "path string")
    assert [row[0] for row in rows.select(trips.landed_file_name(F.col("path"))).collect()] == ["jan.parquet", "feb.parquet", "in"]
