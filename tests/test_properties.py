"""Layer invariants on generated RAW rows: NULLs, duplicates and boundary values included.

Every row is made up by the generator for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelake.functions.dates import whole_seconds_between
from farelake.schemas import RAW_TRIPS

FILES = ["yellow_tripdata_2025-01.parquet", "yellow_tripdata_2025-02.parquet", "yellow_tripdata_sample.parquet"]
LOADS = [dt.datetime(2025, 4, 2, 9, 0), dt.datetime(2025, 4, 20, 14, 0)]
START = dt.datetime(2024, 12, 30)


def _maybe(strategy):
    return st.one_of(st.none(), strategy)


_amount = st.sampled_from([-5.0, 0.0, 0.01, 2.5, 10.0, 18.0, 100.0])
_row = st.fixed_dictionaries(
    {
        "vendorid": _maybe(st.sampled_from([1, 2, 5, 6, 7])),
        "pickup_min": _maybe(st.integers(min_value=0, max_value=60 * 24 * 40)),
        "duration_s": _maybe(st.sampled_from([-10, 0, 1, 59, 600, 10800, 10801])),
        "passenger_count": _maybe(st.integers(0, 6)),
        "trip_distance": _maybe(st.sampled_from([-1.0, 0.0, 0.5, 3.2, 100.0, 100.01])),
        "ratecodeid": _maybe(st.sampled_from([1, 2, 99])),
        "store_and_fwd_flag": _maybe(st.sampled_from(["Y", "N", "y"])),
        "pulocationid": _maybe(st.sampled_from([1, 143, 264, 999])),
        "dolocationid": _maybe(st.sampled_from([2, 143, 265])),
        "payment_type": _maybe(st.sampled_from([0, 1, 2, 7])),
        "fare_amount": _maybe(_amount),
        "extra": _maybe(_amount),
        "tip_amount": _maybe(_amount),
        "total_amount": _maybe(_amount),
        "file": st.sampled_from(FILES),
        "load": st.sampled_from(LOADS),
    }
)


def _raw_tuple(r):
    pickup = None if r["pickup_min"] is None else START + dt.timedelta(minutes=r["pickup_min"])
    dropoff = None if pickup is None or r["duration_s"] is None else pickup + dt.timedelta(seconds=r["duration_s"])
    values = {
        "vendorid": r["vendorid"],
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": r["passenger_count"],
        "trip_distance": r["trip_distance"],
        "ratecodeid": r["ratecodeid"],
        "store_and_fwd_flag": r["store_and_fwd_flag"],
        "pulocationid": r["pulocationid"],
        "dolocationid": r["dolocationid"],
        "payment_type": r["payment_type"],
        "fare_amount": r["fare_amount"],
        "extra": r["extra"],
        "mta_tax": 0.5,
        "tip_amount": r["tip_amount"],
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": r["total_amount"],
        "congestion_surcharge": 2.5,
        "airport_fee": None,
        "cbd_congestion_fee": 0.75,
        "_source_file": r["file"],
        "_loaded_at": r["load"],
    }
    return tuple(values[f.name] for f in RAW_TRIPS.fields)


_ts = st.datetimes(min_value=dt.datetime(2001, 1, 1), max_value=dt.datetime(2030, 12, 31))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=st.lists(st.tuples(_ts, _ts), min_size=1, max_size=50))
def test_whole_seconds_count_second_boundaries(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_seconds_between("a", "b")).collect()]
    epoch = dt.datetime(1970, 1, 1)

    def whole(t):
        return (t - epoch) // dt.timedelta(seconds=1)

    assert got == [whole(b) - whole(a) for a, b in pairs]
