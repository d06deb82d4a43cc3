"""Boundary and NULL cases of staging, flagging, enrichment and the fact, on hand-built rows.

Every row here is made up for the test: one ordinary January trip and
variants of it that each sit on one rule's boundary.
"""

from __future__ import annotations

import datetime as dt

import pytest

from farelake.plans import enrichment, facts, flagging, staging
from farelake.schemas import RAW_TRIPS

JAN = "yellow_tripdata_2025-01.parquet"
LOAD = dt.datetime(2025, 4, 2, 9, 0, 0)
BASE = {
    "vendorid": 1,
    "tpep_pickup_datetime": dt.datetime(2025, 1, 1, 0, 18, 38),
    "tpep_dropoff_datetime": dt.datetime(2025, 1, 1, 0, 26, 59),
    "passenger_count": 1,
    "trip_distance": 1.6,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 229,
    "dolocationid": 237,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 3.5,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 18.0,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
    "cbd_congestion_fee": 0.0,
    "_source_file": JAN,
    "_loaded_at": LOAD,
}


def _row(**changes):
    r = dict(BASE)
    r.update(changes)
    return tuple(r[f.name] for f in RAW_TRIPS.fields)


def _pickup(**kw):
    return dt.datetime(2025, 1, 10, 12, 0, 0) + dt.timedelta(**kw) if kw else dt.datetime(2025, 1, 10, 12, 0, 0)


CASES = {
    "base": (_row(), None),
    "pickup_null": (_row(tpep_pickup_datetime=None), "timestamp_null"),
    "dropoff_null": (_row(tpep_dropoff_datetime=None), "timestamp_null"),
    "dropoff_equal": (_row(tpep_pickup_datetime=_pickup(), tpep_dropoff_datetime=_pickup()), "duration_non_positive"),
    "dropoff_before": (
        _row(tpep_pickup_datetime=_pickup(), tpep_dropoff_datetime=_pickup(seconds=-5)),
        "duration_non_positive",
    ),
    "exactly_180_min": (_row(tpep_pickup_datetime=_pickup(), tpep_dropoff_datetime=_pickup(seconds=10800)), None),
    "one_second_over": (
        _row(tpep_pickup_datetime=_pickup(), tpep_dropoff_datetime=_pickup(seconds=10801)),
        "duration_too_long",
    ),
    "day_earlier": (
        _row(
            tpep_pickup_datetime=dt.datetime(2024, 12, 31, 0, 18, 38),
            tpep_dropoff_datetime=dt.datetime(2024, 12, 31, 0, 26, 59),
        ),
        "pickup_outside_file_month",
    ),
    "crosses_into_february": (
        _row(
            tpep_pickup_datetime=dt.datetime(2025, 1, 31, 23, 55),
            tpep_dropoff_datetime=dt.datetime(2025, 2, 1, 0, 5),
        ),
        None,
    ),
    "distance_zero": (_row(trip_distance=0.0), "distance_out_of_range"),
    "distance_100": (_row(trip_distance=100.0), None),
    "distance_100_01": (_row(trip_distance=100.01), "distance_out_of_range"),
    "fare_negative": (_row(fare_amount=-0.01), "amount_non_positive"),
    "total_zero": (_row(total_amount=0.0), "amount_non_positive"),
    "fare_zero": (_row(fare_amount=0.0), None),
    "distance_null": (_row(trip_distance=None), None),
    "fare_null": (_row(fare_amount=None), None),
    "total_null": (_row(total_amount=None), None),
    "distance_and_total_zero": (_row(trip_distance=0.0, total_amount=0.0), "distance_out_of_range"),
    "pickup_zone_null": (_row(pulocationid=None), "zone_null"),
    "dropoff_zone_null": (_row(dolocationid=None), "zone_null"),
    "unknown_zone": (_row(pulocationid=999), None),
}


@pytest.fixture(scope="module")
def flagged(spark):
    # The passenger count carries the case number through flagging.
    names = sorted(CASES)
    rows = []
    for i, name in enumerate(names):
        r = list(CASES[name][0])
        r[RAW_TRIPS.fieldNames().index("passenger_count")] = i
        rows.append(tuple(r))
    flagged_rows = flagging.flag_trips(staging.stage_trips(spark.createDataFrame(rows, RAW_TRIPS))).collect()
    return {names[r["passenger_count"]]: r for r in flagged_rows}


@pytest.mark.parametrize("case", sorted(CASES))
def test_rejection_reason(flagged, case):
    assert flagged[case]["rejection_reason"] == CASES[case][1]


def _enriched_one(spark, row):
    raw = spark.createDataFrame([row], RAW_TRIPS)
    return facts.trip_fact(enrichment.enrich_trips(flagging.flag_trips(staging.stage_trips(raw)))).collect()


def test_base_trip_derived_values(spark):
    (r,) = _enriched_one(spark, _row())
    assert r["trip_duration_min"] == 8.35
    assert r["avg_speed_mph"] == 11.5
    assert r["tip_rate_pct"] == 30.0
    assert r["surcharges_amount"] == 5.0
    assert r["pickup_date_key"] == 20250101
    assert r["pickup_hour"] == 0
    assert r["is_weekend"] is False


def test_fare_zero_has_no_tip_rate(spark):
    (r,) = _enriched_one(spark, _row(fare_amount=0.0))
    assert r["tip_rate_pct"] is None


def test_cash_has_no_tip_rate(spark):
    (r,) = _enriched_one(spark, _row(payment_type=2))
    assert r["tip_rate_pct"] is None


@pytest.mark.parametrize("vendor", [2, None])
def test_other_vendors_add_fees(spark, vendor):
    (r,) = _enriched_one(spark, _row(vendorid=vendor))
    assert r["surcharges_amount"] == 7.5


def test_null_extra_makes_surcharges_null(spark):
    (r,) = _enriched_one(spark, _row(extra=None))
    assert r["surcharges_amount"] is None


def test_missing_codes_and_fees_default(spark):
    raw = spark.createDataFrame(
        [_row(ratecodeid=None, store_and_fwd_flag=None, congestion_surcharge=None, airport_fee=None, cbd_congestion_fee=None)],
        RAW_TRIPS,
    )
    (r,) = staging.stage_trips(raw).collect()
    assert r["rate_code_key"] == 99
    assert r["is_store_and_forward"] is None
    assert (r["congestion_surcharge_amount"], r["airport_fee_amount"], r["cbd_congestion_fee_amount"]) == (0, 0, 0)


def test_ten_second_trip_uses_unrounded_minutes(spark):
    (r,) = _enriched_one(
        spark, _row(tpep_pickup_datetime=_pickup(), tpep_dropoff_datetime=_pickup(seconds=10))
    )
    assert r["trip_duration_min"] == 0.17
    assert r["avg_speed_mph"] == 576.0


def test_fractional_seconds_count_boundaries(spark):
    start = dt.datetime(2025, 1, 10, 0, 0, 0, 900000)
    end = dt.datetime(2025, 1, 10, 0, 0, 1, 100000)
    (r,) = _enriched_one(spark, _row(tpep_pickup_datetime=start, tpep_dropoff_datetime=end))
    assert r["trip_duration_min"] == 0.02


@pytest.mark.parametrize("day,iso,weekend", [(4, 6, True), (5, 7, True), (6, 1, False)])
def test_iso_weekday(spark, day, iso, weekend):
    start = dt.datetime(2025, 1, day, 10, 0)
    raw = spark.createDataFrame(
        [_row(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9))], RAW_TRIPS
    )
    (r,) = enrichment.enrich_trips(flagging.flag_trips(staging.stage_trips(raw))).collect()
    assert r["pickup_day_of_week_iso"] == iso
    assert r["is_weekend"] is weekend


def test_later_twin_is_dropped(spark):
    later = LOAD + dt.timedelta(hours=1)
    raw = spark.createDataFrame([_row(), _row(tip_amount=4.0, _loaded_at=later)], RAW_TRIPS)
    rows = enrichment.enrich_trips(flagging.flag_trips(staging.stage_trips(raw))).collect()
    assert len(rows) == 1 and rows[0]["tip_amount"] == 3.0


def test_tied_twins_keep_the_lower_tip(spark):
    raw = spark.createDataFrame([_row(tip_amount=4.0), _row(tip_amount=3.0)], RAW_TRIPS)
    rows = enrichment.enrich_trips(flagging.flag_trips(staging.stage_trips(raw))).collect()
    assert len(rows) == 1 and rows[0]["tip_amount"] == 3.0


def test_rejected_twin_never_displaces_valid_row(spark):
    earlier = LOAD - dt.timedelta(hours=1)
    raw = spark.createDataFrame(
        [_row(), _row(_loaded_at=earlier, store_and_fwd_flag="Y", pulocationid=None)], RAW_TRIPS
    )
    rows = enrichment.enrich_trips(flagging.flag_trips(staging.stage_trips(raw))).collect()
    assert len(rows) == 1 and rows[0]["loaded_at"] == LOAD


def test_file_without_month_is_not_flagged(spark):
    raw = spark.createDataFrame([_row(_source_file="yellow_tripdata_sample.parquet")], RAW_TRIPS)
    assert flagging.flag_trips(staging.stage_trips(raw)).count() == 0


def test_trip_key_text_is_one_to_one(spark):
    a = _row(trip_distance=1.0, fare_amount=10.0)
    b = _row(trip_distance=10.0, fare_amount=1.0)
    c = _row(trip_distance=None, fare_amount=10.0)
    raw = spark.createDataFrame([a, b, c], RAW_TRIPS)
    keys = [r["trip_sk"] for r in enrichment.enrich_trips(flagging.flag_trips(staging.stage_trips(raw))).collect()]
    assert len(keys) == 3 and len(set(keys)) == 3
