"""Stored tables over time: merged files, repaired loads, removed months, refreshed zones, archived landings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake import jobs
from farelake.plans import loading, runs
from farelake.schemas import TRIP_FILE
from farelake.session import scratch_folder
from farelake.sources.store import Warehouse
from farelake.sources.tables import TableFolder
from farelake.streaming import trips
from tests.conftest import scale_dir

FILES = [f"yellow_tripdata_2025-0{month}.parquet" for month in (1, 2, 3)]


@pytest.fixture
def wh(spark):
    warehouse = Warehouse(spark, scratch_folder(spark, "test-upkeep"))
    warehouse.ensure_tables()
    return warehouse


@pytest.fixture(scope="module")
def tables(spark):
    return TableFolder(spark, scale_dir("odd"))


def _same(one, other):
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_a_swap_with_other_rows_is_refused(wh, tables):
    wh.replace_partitions(tables.raw_trips(), "raw_trips")
    with pytest.raises(RuntimeError, match="rows written in place"):
        wh.swap("raw_trips", wh.parts("raw_trips"), wh.read("raw_trips").limit(3))
    assert wh.read("raw_trips").count() == tables.raw_trips().count()


def test_a_repaired_file_loads_after_its_failure(spark, wh, tables):
    """The damaged file is made up for the test."""
    rows, landing = tables.incoming_file().limit(20), scratch_folder(spark, "test-damaged")
    rows.write.parquet(f"{landing}/{FILES[0]}")
    rows.withColumn("VendorID", F.lit("CMT")).write.parquet(f"{landing}/{FILES[1]}")
    rows.write.parquet(f"{landing}/repaired/{FILES[1]}")
    attempts = [[f"{landing}/{FILES[0]}", f"{landing}/{FILES[1]}"], [f"{landing}/{FILES[0]}", f"{landing}/repaired/{FILES[1]}"]]
    found = [tuple(row)[:5] for row in loading.load_attempts(wh, attempts).orderBy("attempt", "file_name").collect()]
    assert found == [(1, FILES[0], "loaded", 20, 20), (1, FILES[1], "failed", 0, 0), (2, FILES[0], "skipped", 0, 20), (2, FILES[1], "loaded", 20, 20)]
    ledger = wh.read("load_ledger").orderBy("last_load_time", "file_name").collect()
    assert [(row["file_name"], row["status"], row["error_count"]) for row in ledger] == [
        (FILES[0], "Loaded", 0),
        (FILES[1], "Load failed", 1),
        (FILES[1], "Loaded", 0),
    ]


def test_months_that_left_the_source_disappear(spark, tables):
    folder = scratch_folder(spark, "test-source")
    tables.raw_trips().write.parquet(f"{folder}/all/taxi_trips.parquet")
    tables.raw_trips().where(F.col("_source_file") == FILES[0]).write.parquet(f"{folder}/january/taxi_trips.parquet")
    for name in ("all", "january"):
        tables.raw_zones().write.parquet(f"{folder}/{name}/zone_lookup.parquet")
    wh = Warehouse(spark, f"{folder}/warehouse")
    for job, table in ((jobs.flag_trips, "flagged"), (jobs.enrich_trips, "enriched"), (jobs.trip_fact, "fact"), (jobs.rejected_trip_quarantine, "quarantine")):
        wh.ensure_tables()
        for part in ("all", "january"):
            wh.replace_table(TableFolder(spark, f"{folder}/{part}").raw_trips(), "raw_trips")
            found = job(spark, wh)
            if part == "all":
                earlier, rows = found, found.count()
        assert {row[0] for row in found.select("source_file_month").distinct().collect()} == {dt.date(2025, 1, 1)}, table
        assert earlier.count() == rows > found.count()


def test_landed_parts_may_be_archived(spark, wh, tables):
    """Each part lands in a folder that is empty again by the time the next one lands."""
    rows = tables.raw_trips().select(*TRIP_FILE.fieldNames())
    root, state = scratch_folder(spark, "test-archive"), scratch_folder(spark, "test-archive-state")
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    for number, wanted in enumerate((60, 100)):
        rows.limit(60 if number == 0 else 40).coalesce(1).write.parquet(f"{root}/landing/{FILES[0]}")
        trips.ingest_available(wh, f"{root}/landing", state)
        trips.ingest_available(wh, f"{root}/landing", state)
        fs.mkdirs(path(f"{root}/archive"))
        assert fs.rename(path(f"{root}/landing/{FILES[0]}"), path(f"{root}/archive/{number}"))
        assert wh.read("raw_trips").count() == wanted
    assert sorted(row["row_count"] for row in wh.read("load_ledger").collect()) == [40, 60]


def test_a_repeated_batch_replaces_its_rows(wh, tables):
    rows = tables.raw_trips()
    wh.append(rows.limit(30), "raw_trips", "batch")
    wh.append(rows.limit(10), "raw_trips", "other")
    wh.append(rows.limit(30), "raw_trips", "batch")
    assert wh.read("raw_trips").count() == 40


def test_catalogue_tells_what_tables_hold(spark, wh):
    found = {row["table_name"]: row for row in jobs.table_catalogue(spark, scale_dir("odd")).collect()}
    fact = jobs.trip_fact(spark, scale_dir("odd"))
    assert found["fact"]["nb_rows"] == fact.count() and found["fact"]["nb_months"] == 3
    assert found["fact"]["last_loaded_at"] == fact.agg(F.max("loaded_at")).first()[0]
    empty = {row["table_name"]: tuple(row)[2:] for row in jobs.table_catalogue(spark, wh).collect()}
    assert empty == dict.fromkeys(("flagged", "enriched", "fact"), (0, 0, None, None, None))
    assert all(row["description"].strip() for row in found.values())
    assert runs.table_counts(wh, ["fact"]).first()["nb_rows"] == 0
