"""Fixed schemas of the stored layers.

RAW keeps the monthly file's columns in lower case plus two lineage
columns.  The flagged, enriched and fact tables have fixed schemas because
their months are replaced slice by slice and must line up.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The twenty columns of a monthly trip file, named as RAW stores them.
TRIP_FILE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendorid", _L),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("ratecodeid", _L),
    ("store_and_fwd_flag", _S),
    ("pulocationid", _L),
    ("dolocationid", _L),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("cbd_congestion_fee", _D),
]

LINEAGE_COLUMNS: list[tuple[str, T.DataType]] = [("_source_file", _S), ("_loaded_at", _TS)]

RAW_TRIPS = _struct(TRIP_FILE_COLUMNS + LINEAGE_COLUMNS)
TRIP_FILE = _struct(TRIP_FILE_COLUMNS)

ZONE_FILE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("locationid", _L),
    ("borough", _S),
    ("zone", _S),
    ("service_zone", _S),
]
RAW_ZONES = _struct(ZONE_FILE_COLUMNS + LINEAGE_COLUMNS)

LOAD_LEDGER = _struct(
    [
        ("table_name", _S),
        ("file_name", _S),
        ("status", _S),
        ("last_load_time", _TS),
        ("row_count", _L),
        ("row_parsed", _L),
        ("error_count", _L),
    ]
)

STAGED_TRIPS = _struct(
    [
        ("vendor_key", _I),
        ("rate_code_key", _I),
        ("payment_type_key", _I),
        ("pickup_zone_key", _I),
        ("dropoff_zone_key", _I),
        ("pickup_at", _TS),
        ("dropoff_at", _TS),
        ("passenger_count", _I),
        ("trip_distance_miles", _D),
        ("is_store_and_forward", _B),
        ("fare_amount", _D),
        ("extra_amount", _D),
        ("mta_tax_amount", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("improvement_surcharge_amount", _D),
        ("congestion_surcharge_amount", _D),
        ("airport_fee_amount", _D),
        ("cbd_congestion_fee_amount", _D),
        ("total_amount", _D),
        ("source_file", _S),
        ("source_file_month", _DATE),
        ("loaded_at", _TS),
    ]
)

FLAGGED_TRIPS = _struct(
    [(f.name, f.dataType) for f in STAGED_TRIPS.fields]
    + [("trip_duration_min", _D), ("rejection_reason", _S)]
)

ENRICHED_TRIPS = _struct(
    [
        ("trip_sk", _S),
        ("vendor_key", _I),
        ("rate_code_key", _I),
        ("payment_type_key", _I),
        ("pickup_zone_key", _I),
        ("dropoff_zone_key", _I),
        ("pickup_at", _TS),
        ("dropoff_at", _TS),
        ("pickup_date", _DATE),
        ("pickup_date_key", _I),
        ("pickup_hour", _I),
        ("pickup_day_of_week_iso", _I),
        ("is_weekend", _B),
        ("passenger_count", _I),
        ("is_store_and_forward", _B),
        ("trip_distance_miles", _D),
        ("trip_duration_min", _D),
        ("avg_speed_mph", _D),
        ("fare_amount", _D),
        ("extra_amount", _D),
        ("mta_tax_amount", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("improvement_surcharge_amount", _D),
        ("congestion_surcharge_amount", _D),
        ("airport_fee_amount", _D),
        ("cbd_congestion_fee_amount", _D),
        ("total_amount", _D),
        ("tip_rate_pct", _D),
        ("source_file", _S),
        ("source_file_month", _DATE),
        ("loaded_at", _TS),
    ]
)

FACT_TRIPS = _struct(
    [
        ("trip_sk", _S),
        ("pickup_date_key", _I),
        ("pickup_zone_key", _I),
        ("dropoff_zone_key", _I),
        ("payment_type_key", _I),
        ("rate_code_key", _I),
        ("vendor_key", _I),
        ("pickup_at", _TS),
        ("dropoff_at", _TS),
        ("pickup_date", _DATE),
        ("pickup_hour", _I),
        ("is_weekend", _B),
        ("passenger_count", _I),
        ("trip_distance_miles", _D),
        ("trip_duration_min", _D),
        ("avg_speed_mph", _D),
        ("fare_amount", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("surcharges_amount", _D),
        ("total_amount", _D),
        ("tip_rate_pct", _D),
        ("source_file", _S),
        ("source_file_month", _DATE),
        ("loaded_at", _TS),
    ]
)

QUARANTINE_COLUMNS = [
    "source_file",
    "source_file_month",
    "loaded_at",
    "rejection_reason",
    "vendor_key",
    "pickup_at",
    "dropoff_at",
    "pickup_zone_key",
    "dropoff_zone_key",
    "trip_distance_miles",
    "fare_amount",
    "total_amount",
    "trip_duration_min",
]
QUARANTINED_TRIPS = _struct([(c, FLAGGED_TRIPS[c].dataType) for c in QUARANTINE_COLUMNS])

# The business key of a trip: twins agree on all eight, NULL equal to NULL.
TRIP_KEY = [
    "vendor_key",
    "pickup_at",
    "dropoff_at",
    "pickup_zone_key",
    "dropoff_zone_key",
    "trip_distance_miles",
    "fare_amount",
    "total_amount",
]

MONTH_COLUMN = "source_file_month"
