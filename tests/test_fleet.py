"""Fleet plans with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from farelake import jobs
from farelake.plans import drift, fleet
from tests.conftest import scale_dir


def _at(text):
    return dt.datetime.fromisoformat(f"2025-01-01 {text}")


def test_trips_meet_only_while_both_are_under_way(spark):
    trips = [("08:10", "08:30"), ("08:30", "09:00"), ("08:20", "10:15"), ("08:20", "08:20:00.5"), ("12:00", "12:30")]
    fact = spark.createDataFrame([(_at(a), _at(b)) for a, b in trips], "pickup_at timestamp_ntz, dropoff_at timestamp_ntz")
    found = {row["hour_start"].hour: tuple(row)[1:] for row in fleet.trips_in_progress(fact).collect()}
    half = 0.5 / 3600
    assert found[8] == (4, 3, pytest.approx((20 + 30 + 40) / 60 + half))
    assert {hour: row for hour, row in found.items() if hour != 8} == {9: (0, 1, 1.0), 10: (0, 1, 0.25), 12: (1, 1, 0.5)}
    assert fleet.trips_in_progress(fact.limit(0)).isEmpty()


def test_progress_adds_up_to_all_durations(spark):
    fact = jobs.trip_fact(spark, scale_dir("odd"))
    found = fleet.trips_in_progress(fact).collect()
    total = fact.selectExpr("sum(timestampdiff(MICROSECOND, pickup_at, dropoff_at)) / 3.6e9").first()[0]
    assert sum(row["avg_trips"] for row in found) == pytest.approx(float(total))
    assert all(row["avg_trips"] <= row["peak_trips"] for row in found)
    assert sum(row["nb_started"] for row in found) == fact.count()


def test_every_cab_gets_a_place(spark):
    found = jobs.fleet_placement(spark, scale_dir("odd")).groupBy("pickup_hour", "is_weekend").sum("nb_cabs").collect()
    assert found and {row[2] for row in found} == {180}


def test_potential_solves_its_equations(spark):
    schema = "pickup_zone_key int, dropoff_zone_key int, total_amount double"
    fact = spark.createDataFrame([(1, 2, 10.0), (1, 1, 20.0), (2, 1, 5.0), (2, 3, 7.0), (None, 1, 9.0), (1, 2, None)], schema)
    found = {row["zone_key"]: tuple(row)[1:] for row in fleet.zone_earning_potential(fact, 0.5).collect()}
    one, two = found[1][2], found[2][2]
    assert one == pytest.approx(15 + 0.5 * (one + two) / 2) and two == pytest.approx(6 + 0.5 * one / 2)
    assert found[1][:2] == (2, 15.0) and found[3] == (0, None, 0.0)
    assert fleet.zone_earning_potential(fact.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="no finite potential"):
        fleet.zone_earning_potential(fact, 1.0)


def test_changed_units_show_as_a_shift(spark):
    old = spark.createDataFrame([(1, float(n), "a") for n in range(100)] + [(None, None, None)], "code long, miles double, flag string")
    new = spark.createDataFrame([(1.0, n * 1.6, "b") for n in range(100)], "CODE double, Miles double, other string")
    found = {row["column_name"]: tuple(row)[1:] for row in drift.value_shift(old, new).collect()}
    assert set(found) == {"code", "miles"} and found["code"] == (pytest.approx(100 / 101), 0.0, 0, 0.0)
    gap = max(abs(sum(v <= x for v in range(100)) - sum(n * 1.6 <= x for n in range(100))) for x in range(160)) / 100
    assert found["miles"][3] == pytest.approx(gap)
    empty = {row["column_name"]: row["shift"] for row in drift.value_shift(old, new.limit(0)).collect()}
    assert empty == {"code": None, "miles": None}
