"""Physical plan shape: broadcast dimension joins, pruned scans, map-side limits, no Python in the data path."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake import jobs
from farelake.plans import enrichment, quality, runs
from farelake.session import scratch_folder
from farelake.sources.store import Warehouse
from farelake.sources.tables import TableFolder
from tests.conftest import scale_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark):
    return jobs.trip_model(spark, scale_dir("sf0.001"))


@pytest.fixture(scope="module")
def stored(spark, model):
    wh = Warehouse(spark, scratch_folder(spark, "test-plans"))
    runs.write_all_months(wh, model.raw_trips)
    return wh


def test_dedup_limits_groups_before_the_shuffle(model):
    text = plan_text(enrichment.enrich_trips(model.flagged))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_month_filter_prunes_stored_fact(stored):
    month = dt.date(2025, 2, 1)
    df = stored.read("fact").where(F.col("source_file_month") == F.lit(month)).select("trip_sk")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(source_file_month" in text
    assert "ReadSchema: struct<trip_sk:string>" in text


def test_file_month_filter_prunes_raw_partitions(spark, model):
    wh = Warehouse(spark, scratch_folder(spark, "test-plans-raw"))
    wh.ensure_tables()
    wh.replace_partitions(model.raw_trips, "raw_trips")
    df = runs.raw_month(wh.read("raw_trips"), [dt.date(2025, 1, 1)]).select("fare_amount")
    text = plan_text(df)
    assert "PartitionFilters" in text and "_source_file" in text.split("PartitionFilters")[1][:300]


def test_no_python_evaluation_in_core_jobs(spark):
    folder = scale_dir("sf0.001")
    for job in [jobs.top_demand, jobs.mart_zone_hourly_demand, jobs.mart_data_quality, jobs.duplicate_trip_groups]:
        text = plan_text(job(spark, folder))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in text


def test_raw_scan_reads_only_needed_columns(spark):
    raw = TableFolder(spark, scale_dir("sf0.001")).raw_trips()
    text = plan_text(quality.file_inventory(raw))
    assert "ReadSchema: struct<_source_file:string,_loaded_at:timestamp_ntz>" in text
