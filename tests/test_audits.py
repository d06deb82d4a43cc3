"""Audits with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from farelake.plans import audits
from farelake.schemas import TRIP_KEY

_KEY = "vendor_key int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, pickup_zone_key int, dropoff_zone_key int, trip_distance_miles double, fare_amount double, total_amount double"
_JANUARY = dt.date(2025, 1, 1)


def _trip(hour, fare, total, vendor=1):
    return (vendor, dt.datetime(2025, 1, 1, hour), dt.datetime(2025, 1, 1, hour, 30), 7, None, 2.5, fare, total)


def test_bridge_leads_from_loaded_to_published(spark):
    rows = [(*_trip(8, 10.0, 12.1), None)] * 3 + [(*_trip(9, 5.0, None), None)] * 2
    rows += [(*_trip(8, -10.0, -12.1), "amount_non_positive"), (*_trip(8, 10.0, 0.3), "zone_null")]
    flagged = spark.createDataFrame([(*row, _JANUARY) for row in rows], f"{_KEY}, rejection_reason string, source_file_month date")
    found = {row["step"]: (row["nb_rows"], row["amount"]) for row in audits.revenue_bridge(flagged).collect()}
    expected = {"loaded": (7, 24.5), "amount_non_positive": (1, -12.1), "zone_null": (1, 0.3), "duplicate": (3, 24.2), "published": (2, 12.1)}
    assert found == dict.fromkeys(audits.BRIDGE_STEPS, (0, 0.0)) | expected
    assert audits.revenue_bridge(flagged.limit(0)).isEmpty()


def test_refund_cancels_only_the_same_trip(spark):
    fact = spark.createDataFrame([(*_trip(8, 10.0, 12.0), _JANUARY), (*_trip(9, 0.0, 3.0), _JANUARY), (*_trip(10, 4.0, 5.0), _JANUARY)], f"{_KEY}, source_file_month date")
    refunds = [_trip(8, -10.0, -12.0), _trip(8, -10.0, -12.0), _trip(9, 0.0, -3.0), _trip(10, -4.0, -5.5), _trip(11, -1.0, -1.0)]
    found = audits.refunded_trips(spark.createDataFrame(refunds, _KEY), fact)
    assert found.columns == [*TRIP_KEY, "source_file_month", "nb_refunds"]
    assert sorted((row["pickup_at"].hour, row["nb_refunds"]) for row in found.collect()) == [(8, 2), (9, 1)]


def test_silent_hours_join_across_midnight(spark):
    day = dt.datetime(2025, 1, 1)
    heard = [hour for hour in range(14 * 24) if hour not in (23, 24, 25, 200)]
    rows = [(1, day + dt.timedelta(hours=hour, minutes=59)) for hour in heard] + [(None, day), (2, dt.datetime(2025, 2, 1))]
    flagged = spark.createDataFrame(rows, "vendor_key int, pickup_at timestamp_ntz")
    found = audits.vendor_feed_gaps(flagged, _JANUARY, dt.date(2025, 1, 15)).orderBy("gap_start").collect()
    assert [tuple(row)[1:4] for row in found] == [
        (day + dt.timedelta(hours=23), day + dt.timedelta(hours=26), 3),
        (day + dt.timedelta(hours=200), day + dt.timedelta(hours=201), 1),
    ]
    # each weekday comes twice in two weeks, and one of the two hours is silent
    assert [row["usual_rows"] for row in found] == [pytest.approx(1.5), pytest.approx(0.5)]
