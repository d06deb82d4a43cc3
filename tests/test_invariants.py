"""Laws that hold between the layers, whatever the data, checked on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelake import jobs
from farelake.plans import quality, reports
from farelake.plans.model import TripModel
from farelake.sources.tables import TableFolder
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def model(spark):
    return jobs.trip_model(spark, scale_dir("odd"))


def test_flagged_keeps_every_row_of_named_files(model):
    named = model.staged.where(F.col("source_file_month").isNotNull()).count()
    assert model.flagged.count() == named
    assert model.staged.count() == model.raw_trips.count()


def test_duplicate_groups_explain_the_fact(model):
    valid = model.flagged.where(F.col("rejection_reason").isNull()).count()
    extra = reports.duplicate_trip_groups(model.flagged).agg(F.sum(F.col("nb_copies") - 1)).first()[0] or 0
    assert valid - extra == model.enriched.count() == model.fact.count()


def test_independent_counts_cover_exclusive_ones(spark, model):
    cmp = quality.compare_rule_counts(spark, model.staged, model.flagged, model.config.months(), model.config)
    assert cmp.where(F.col("overlap") < 0).count() == 0


def test_trip_keys_are_unique(model):
    assert model.fact.select("trip_sk").distinct().count() == model.fact.count()


def test_results_ignore_partitioning(spark):
    folder = scale_dir("odd")
    tables = TableFolder(spark, folder)
    shuffled = tables.raw_trips().repartition(13, F.rand(seed=3))
    a = TripModel(spark, tables.raw_trips(), tables.raw_zones()).fact
    b = TripModel(spark, shuffled, tables.raw_zones()).fact
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_zone_flow_rank_sums_to_one(spark):
    ranks = jobs.zone_flow_rank(spark, scale_dir("sf0.001"))
    assert abs(ranks.agg(F.sum("rank_score")).first()[0] - 1.0) < 1e-9


def test_raw_contract_checks_against_direct_counts(spark):
    import duckdb

    folder = scale_dir("odd")
    got = {r["check_name"]: r for r in jobs.check_raw_contract(spark, folder).collect()}
    con = duckdb.connect()
    trips = f"read_parquet('{folder}/taxi_trips.parquet')"
    zones = f"read_parquet('{folder}/zone_lookup.parquet')"
    null_lineage = con.sql(f"SELECT COUNT(*) FROM {trips} WHERE _source_file IS NULL OR _loaded_at IS NULL").fetchall()[0][0]
    non_whole = con.sql(
        f"SELECT COUNT(*) FILTER (WHERE fare_amount <> floor(fare_amount))"
        f" + COUNT(*) FILTER (WHERE total_amount <> floor(total_amount)) FROM {trips}"
    ).fetchall()[0][0]
    n_zones, bad_ids = con.sql(
        f"SELECT COUNT(*), COUNT(*) FILTER (WHERE locationid IS NULL) + COUNT(locationid) - COUNT(DISTINCT locationid)"
        f" FROM {zones}"
    ).fetchall()[0]
    assert got["trip_columns"]["passed"] and got["trip_columns"]["observed"] == "0"
    assert got["lineage_filled"]["observed"] == str(null_lineage)
    assert got["decimals_kept"]["observed"] == str(non_whole) and got["decimals_kept"]["passed"] == (non_whole > 0)
    assert got["zone_count"]["observed"] == str(n_zones) and got["zone_count"]["passed"] == (n_zones == 265)
    assert got["zone_unique"]["observed"] == str(bad_ids)


def test_profile_source_counts_nulls_per_column(spark):
    import pyarrow.parquet as pq

    folder = scale_dir("odd")
    got = {(r["table_name"], r["column_name"]): r for r in jobs.profile_source(spark, folder).collect()}
    for table in ("taxi_trips", "trip_file_drift"):
        t = pq.read_table(f"{folder}/{table}.parquet")
        for i, name in enumerate(t.column_names):
            row = got[(table, name)]
            assert row["position"] == i + 1
            assert row["nb_nulls"] == t.column(name).null_count
            assert row["nb_rows"] == t.num_rows and row["nb_columns"] == t.num_columns


def test_reconcile_volumes_reports_counts(spark, model):
    got = {r["table_name"]: r for r in jobs.reconcile_volumes(spark, scale_dir("odd")).collect()}
    assert got["raw_trips"]["nb_rows"] == model.raw_trips.count()
    assert got["flagged"]["nb_rows"] == model.flagged.count()
    assert got["fact"]["nb_rows"] == model.fact.count()
    assert got["raw_zones"]["expected_rows"] == 265 and got["fact"]["expected_rows"] is None


def test_schema_drift_statuses(spark):
    got = {r["column_name"]: r for r in jobs.schema_drift_report(spark, scale_dir("sf0.001")).collect()}
    assert got["vendorid"]["status"] == "widened" and got["vendorid"]["file_column"] == "VendorID"
    assert got["passenger_count"]["status"] == "converted"
    assert got["fare_amount"]["status"] == "same"
    assert got["cbd_congestion_fee"]["status"] == "missing" and got["cbd_congestion_fee"]["file_column"] is None
