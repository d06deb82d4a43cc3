"""Enrichment: keep valid trips, deduplicate twins and add derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.dates import date_key, is_weekend, iso_weekday
from farelake.functions.keys import surrogate_key
from farelake.operators.dedup import keep_first
from farelake.plans.flagging import FLAGGED_TRIPS_CTES
from farelake.plans.sqltext import rnd
from farelake.schemas import MONTH_COLUMN, STAGED_TRIPS, TRIP_KEY

# Non-key columns, in staging order, that break ties among twins loaded at
# the same moment so the survivor does not depend on partitioning.
TIE_BREAK_COLUMNS = [
    c for c in STAGED_TRIPS.fieldNames() if c not in TRIP_KEY and c not in ("loaded_at", MONTH_COLUMN)
]

# The window's partition key: the business key plus the month, led by the
# near-unique pickup time so the sort's prefix comparison settles almost
# every pair of rows without looking at later columns.
DEDUP_PARTITION_KEY = ["pickup_at", "dropoff_at"] + [c for c in TRIP_KEY if c not in ("pickup_at", "dropoff_at")] + [
    MONTH_COLUMN
]


def valid_trips(flagged: DataFrame) -> DataFrame:
    """Flagged rows without a rejection reason."""
    return flagged.where(F.col("rejection_reason").isNull())


def dedupe_trips(valid: DataFrame) -> DataFrame:
    """One row per business key: the earliest load, ties broken deterministically.

    Filtering comes first so a rejected twin never displaces a valid row.
    A valid trip's pickup lies in its file's month, so twins always share
    ``source_file_month``; adding it to the window's partition key changes no
    result but lets a month filter run before the shuffle.
    """
    order = [F.col("loaded_at").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS]
    return keep_first(valid, DEDUP_PARTITION_KEY, order)


def enrich_trips(flagged: DataFrame) -> DataFrame:
    """Valid, distinct trips with key, calendar parts, speed and card tip rate."""
    kept = dedupe_trips(valid_trips(flagged))
    pickup_date = F.to_date(F.col("pickup_at"))
    minutes = F.col("trip_duration_min")
    card_tip = (F.col("payment_type_key") == 1) & (F.col("fare_amount") > 0)
    return kept.select(
        surrogate_key(kept, TRIP_KEY).alias("trip_sk"),
        "vendor_key",
        "rate_code_key",
        "payment_type_key",
        "pickup_zone_key",
        "dropoff_zone_key",
        "pickup_at",
        "dropoff_at",
        pickup_date.alias("pickup_date"),
        date_key(pickup_date).alias("pickup_date_key"),
        F.hour("pickup_at").cast("int").alias("pickup_hour"),
        iso_weekday(pickup_date).alias("pickup_day_of_week_iso"),
        is_weekend(pickup_date).alias("is_weekend"),
        "passenger_count",
        "is_store_and_forward",
        "trip_distance_miles",
        F.round(minutes, 2).alias("trip_duration_min"),
        F.round(F.try_divide(F.col("trip_distance_miles"), F.nullif(minutes, F.lit(0.0))) * 60.0, 2).alias(
            "avg_speed_mph"
        ),
        "fare_amount",
        "extra_amount",
        "mta_tax_amount",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge_amount",
        "congestion_surcharge_amount",
        "airport_fee_amount",
        "cbd_congestion_fee_amount",
        "total_amount",
        F.when(card_tip, F.round(F.col("tip_amount") / F.col("fare_amount") * 100.0, 2)).alias("tip_rate_pct"),
        "source_file",
        "source_file_month",
        "loaded_at",
    )


def _enriched_cte() -> str:
    order = ", ".join(["loaded_at ASC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in TIE_BREAK_COLUMNS])
    parts = []
    for c in TRIP_KEY:
        if c in ("pickup_at", "dropoff_at"):
            parts.append(f"COALESCE(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '')")
        else:
            parts.append(f"COALESCE(CAST({c} AS VARCHAR), '')")
    key_text = " || '|' || ".join(parts)
    return f"""valid_ranked AS (
  SELECT flagged.*, row_number() OVER (PARTITION BY {", ".join(TRIP_KEY)} ORDER BY {order}) AS rn
  FROM flagged WHERE rejection_reason IS NULL
),
enriched AS (
  SELECT
    md5({key_text}) AS trip_sk,
    vendor_key, rate_code_key, payment_type_key, pickup_zone_key, dropoff_zone_key, pickup_at, dropoff_at,
    CAST(pickup_at AS DATE) AS pickup_date,
    CAST(strftime(pickup_at, '%Y%m%d') AS INTEGER) AS pickup_date_key,
    CAST(hour(pickup_at) AS INTEGER) AS pickup_hour,
    CAST(isodow(pickup_at) AS INTEGER) AS pickup_day_of_week_iso,
    isodow(pickup_at) >= 6 AS is_weekend,
    passenger_count, is_store_and_forward, trip_distance_miles,
    {rnd("trip_duration_min", 2)} AS trip_duration_min,
    {rnd("trip_distance_miles / NULLIF(trip_duration_min, 0) * 60.0", 2)} AS avg_speed_mph,
    fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount, improvement_surcharge_amount,
    congestion_surcharge_amount, airport_fee_amount, cbd_congestion_fee_amount, total_amount,
    CASE WHEN payment_type_key = 1 AND fare_amount > 0 THEN {rnd("tip_amount / fare_amount * 100.0", 2)} END
      AS tip_rate_pct,
    source_file, source_file_month, loaded_at
  FROM valid_ranked WHERE rn = 1
)"""


# Reference SQL: enriched trips, as common table expressions over ``taxi_trips``.
ENRICHED_TRIPS_CTES = FLAGGED_TRIPS_CTES + [_enriched_cte()]

# Reference SQL: every enriched trip.
ENRICH_TRIPS_SQL = "WITH " + ",\n".join(ENRICHED_TRIPS_CTES) + "\nSELECT * FROM enriched"
