"""Stored-table behaviour: month replacement, loading once, drift, resets and runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farelake.config import RunConfig
from farelake.plans import flagging, loading, runs, staging
from farelake.schemas import FLAGGED_TRIPS, RAW_TRIPS, TRIP_FILE
from farelake.session import scratch_folder
from farelake.sources.store import Warehouse
from farelake.sources.tables import TableFolder
from tests.conftest import scale_dir

JAN, FEB, MAR = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


@pytest.fixture()
def wh(spark):
    w = Warehouse(spark, scratch_folder(spark, "test-warehouse"))
    w.ensure_tables()
    return w


@pytest.fixture(scope="module")
def tables(spark):
    return TableFolder(spark, scale_dir("sf0.001"))


def _month_counts(df):
    return {r[0]: r[1] for r in df.groupBy("source_file_month").count().collect()}


def test_replace_month_leaves_other_months_and_empties_on_empty(spark, wh, tables):
    flagged = flagging.flag_trips(staging.stage_trips(tables.raw_trips()))
    wh.replace_partitions(flagged, "flagged")
    before = _month_counts(wh.read("flagged"))
    jan_rows = sorted(map(tuple, wh.read("flagged").where(F.col("source_file_month") == JAN).collect()), key=str)
    valid_feb = wh.read("flagged").where((F.col("source_file_month") == FEB) & F.col("rejection_reason").isNull())
    wh.replace_month(valid_feb.checkpoint(eager=True), "flagged", FEB)
    after = _month_counts(wh.read("flagged"))
    assert after[JAN] == before[JAN] and after[MAR] == before[MAR] and after[FEB] < before[FEB]
    wh.replace_month(spark.createDataFrame([], FLAGGED_TRIPS), "flagged", MAR)
    final = _month_counts(wh.read("flagged"))
    assert MAR not in final and final[JAN] == before[JAN]
    assert sorted(map(tuple, wh.read("flagged").where(F.col("source_file_month") == JAN).collect()), key=str) == jan_rows


def _land(spark, raw, name, folder):
    raw.where(F.col("_source_file") == name).select(*TRIP_FILE.fieldNames()).coalesce(1).write.parquet(f"{folder}/{name}")
    return f"{folder}/{name}"


def test_loading_twice_adds_nothing_and_reset_allows_reload(spark, wh, tables):
    folder = scratch_folder(spark, "test-landing")
    name = "yellow_tripdata_2025-01.parquet"
    path = _land(spark, tables.raw_trips(), name, folder)
    expected = tables.raw_trips().where(F.col("_source_file") == name).count()
    first = loading.load_new_files(wh, [path])
    second = loading.load_new_files(wh, [path])
    assert first[0]["rows_loaded_now"] == expected and second[0]["rows_loaded_now"] == 0
    assert second[0]["rows_in_raw"] == expected
    ledger = wh.read("load_ledger").where(F.col("file_name") == name).collect()
    assert len(ledger) == 1 and ledger[0]["status"] == "Loaded"
    loading.reset_raw(wh)
    assert wh.read("raw_trips").count() == 0
    again = loading.load_new_files(wh, [path])
    assert again[0]["rows_loaded_now"] == expected


def test_ledger_reset_keeps_other_tables(spark, wh, tables):
    wh.replace_table(tables.load_ledger(), "load_ledger")
    others = tables.load_ledger().where(F.col("table_name") != "RAW.YELLOW_TRIPDATA").count()
    loading.reset_raw(wh)
    assert wh.read("load_ledger").count() == others


def test_drifted_file_conforms_without_loss(spark, tables):
    drift = tables.incoming_file()
    out = loading.conform(drift, TRIP_FILE)
    assert out.schema == TRIP_FILE
    assert out.count() == drift.count()
    joined = drift.select(F.col("passenger_count").alias("p"), F.col("VendorID").alias("v")).where(
        F.col("p").isNotNull()
    )
    assert joined.where(F.col("p") != F.floor("p")).count() == 0
    assert out.where(F.col("cbd_congestion_fee").isNotNull()).count() == 0
    assert out.where(F.col("vendorid").isNotNull()).count() == drift.where(F.col("VendorID").isNotNull()).count()


def test_fractional_value_fails_the_file_and_adds_nothing(spark, wh):
    # A made-up file whose passenger count cannot become an integer.
    bad = spark.createDataFrame([(1.5, 2.0)], "passenger_count double, trip_distance double")
    folder = scratch_folder(spark, "test-bad")
    bad.write.parquet(f"{folder}/yellow_tripdata_2025-05.parquet")
    result = loading.load_new_files(wh, [f"{folder}/yellow_tripdata_2025-05.parquet"])
    assert result[0]["rows_loaded_now"] == 0 and result[0]["status"].startswith("failed")
    assert wh.read("raw_trips").count() == 0
    assert [row["status"] for row in wh.read("load_ledger").collect()] == ["Load failed"]


def test_zone_csv_round_trip(spark, wh, tables):
    folder = scratch_folder(spark, "test-zones")
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/taxi_zone_lookup.csv"
    # A made-up CSV with quotes, embedded commas, edge spaces, an empty field and a short line.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("LocationID,Borough,Zone,service_zone\n")
        fh.write('1,EWR,"Harbor, North",EWR\n')
        fh.write('2,,"  Spaced ""Quote"" ",Boro Zone\n')
        fh.write("3,Eastmoor\n")
    rows = {r["locationid"]: r for r in loading.load_zone_csv(wh, path).collect()}
    assert rows[1]["zone"] == "Harbor, North"
    assert rows[2]["borough"] is None and rows[2]["zone"] == '  Spaced "Quote" '
    assert rows[3]["zone"] is None and rows[3]["service_zone"] is None
    assert {r["_source_file"] for r in rows.values()} == {"taxi_zone_lookup.csv"}


def test_failed_reject_gate_keeps_later_tables(spark, tables):
    strict = RunConfig(max_rejected_pct=0.0)
    wh = Warehouse(spark, scratch_folder(spark, "test-gate"))
    wh.ensure_tables()
    wh.replace_partitions(tables.raw_trips(), "raw_trips")
    wh.replace_table(tables.raw_zones(), "raw_zones")
    report = runs.process_month(wh, JAN, strict)
    assert report["month_loaded"] and not report["reject_gate_passed"]
    assert report["fact_rows"] == 0 and not report["marts_rebuilt"]
    assert wh.read("enriched").count() == 0 and wh.read("fact").count() == 0
    assert wh.read("flagged").count() == report["flagged_rows"]


def test_month_never_loaded_fails_first_gate(spark, wh):
    report = runs.process_month(wh, dt.date(2025, 6, 1))
    assert report["month_loaded"] is False and report["flagged_rows"] == 0


def test_ensure_tables_leaves_existing_data(spark, wh, tables):
    wh.replace_partitions(tables.raw_trips(), "raw_trips")
    n = wh.read("raw_trips").count()
    assert wh.ensure_tables() == []
    assert wh.read("raw_trips").count() == n
    assert wh.read("raw_trips").schema == RAW_TRIPS


def test_published_views_answer_sql(spark, wh, tables):
    wh.replace_partitions(tables.raw_trips(), "raw_trips")
    names = runs.publish_views(wh, prefix="view_test_")
    assert "view_test_staged_trips" in names and "view_test_fact" in names
    n = spark.sql("SELECT COUNT(*) AS n FROM view_test_staged_trips").first()["n"]
    assert n == tables.raw_trips().count()


def test_reports_over_a_stored_warehouse_match_raw(spark, tables):
    from farelake import jobs

    root = scratch_folder(spark, "test-stored-model")
    wh = Warehouse(spark, root)
    wh.ensure_tables()
    wh.replace_partitions(tables.raw_trips(), "raw_trips")
    wh.replace_table(tables.raw_zones(), "raw_zones")
    runs.write_all_months(wh, wh.read("raw_trips"))
    for job in (jobs.top_demand, jobs.mart_zone_hourly_demand, jobs.monthly_kpis):
        stored, derived = job(spark, wh), job(spark, scale_dir("sf0.001"))
        assert stored.exceptAll(derived).count() == 0 and derived.exceptAll(stored).count() == 0
    assert "fct_trips" in jobs.top_demand(spark, wh)._jdf.queryExecution().executedPlan().toString()


def test_unprocessed_months_are_an_error_not_an_empty_report(spark, wh, tables):
    from farelake import jobs

    wh.replace_partitions(tables.raw_trips(), "raw_trips")
    with pytest.raises(ValueError, match="2025-01-01"):
        jobs.top_demand(spark, wh)


def test_backfill_needs_the_exact_monthly_file(spark, tables):
    reissued = tables.raw_trips().where(F.col("_source_file") == "yellow_tripdata_2025-02_v2.parquet")
    wh = Warehouse(spark, scratch_folder(spark, "test-reissue"))
    published = {r["month"]: r["published"] for r in runs.backfill(wh, reissued, tables.raw_zones()).collect()}
    assert published == {JAN: False, FEB: False, MAR: False}
    assert wh.read("fact").isEmpty()


def test_zone_file_loads_once(spark, wh):
    path = f"{scratch_folder(spark, 'test-zones')}/taxi_zone_lookup.csv"
    spark.createDataFrame([(1, "Queens", "A", "Yellow"), (2, "Bronx", "B", "Boro")], "LocationID int, Borough string, Zone string, service_zone string").coalesce(1).write.option("header", True).csv(path)
    assert loading.load_zone_csv(wh, path).count() == 2
    assert loading.load_zone_csv(wh, path).count() == 2
    assert wh.read("raw_zones").count() == 2


def test_a_failed_write_keeps_the_old_months(spark, wh, tables):
    wh.replace_partitions(flagging.flag_trips(staging.stage_trips(tables.raw_trips())), "flagged")
    before = _month_counts(wh.read("flagged"))
    broken = wh.read("flagged").withColumn("vendor_key", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(Exception, match="made up for the test"):
        wh.replace_months(broken, "flagged", [JAN, FEB])
    assert _month_counts(wh.read("flagged")) == before
    wh.replace_months(wh.read("flagged").where(F.col("source_file_month") == JAN).checkpoint(), "flagged", [JAN, FEB])
    assert _month_counts(wh.read("flagged")) == {m: n for m, n in before.items() if m != FEB}


def test_a_file_landing_in_two_parts_keeps_all_rows(spark, wh, tables):
    from farelake.streaming import trips

    landing, checkpoint = scratch_folder(spark, "test-parts"), scratch_folder(spark, "test-parts-state")
    rows = tables.raw_trips().select(*TRIP_FILE.fieldNames())
    for wanted in (600, 1000):
        rows.limit(wanted if wanted == 600 else 400).coalesce(1).write.mode("append").parquet(f"{landing}/yellow_tripdata_2025-01.parquet")
        trips.ingest_available(wh, landing, checkpoint)
        assert wh.read("raw_trips").count() == wanted
    counts = [r["row_count"] for r in wh.read("load_ledger").orderBy("last_load_time").collect()]
    assert counts == [600, 400]
