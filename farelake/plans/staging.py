"""Staging: rename and type the RAW layers without dropping a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.codes import MISSING_RATE_CODE
from farelake.functions.dates import month_from_file_name


def stage_trips(raw: DataFrame) -> DataFrame:
    """One typed row per RAW trip row.

    Codes become ``int``; a missing rate code becomes 99; the three optional
    fees default to 0; the month slice comes from the file name, not from
    the pickup time, because a file is the unit of loading and replacement.
    """
    return raw.select(
        F.col("vendorid").cast("int").alias("vendor_key"),
        F.coalesce(F.col("ratecodeid"), F.lit(MISSING_RATE_CODE)).cast("int").alias("rate_code_key"),
        F.col("payment_type").cast("int").alias("payment_type_key"),
        F.col("pulocationid").cast("int").alias("pickup_zone_key"),
        F.col("dolocationid").cast("int").alias("dropoff_zone_key"),
        F.col("tpep_pickup_datetime").alias("pickup_at"),
        F.col("tpep_dropoff_datetime").alias("dropoff_at"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance_miles"),
        (F.col("store_and_fwd_flag") == F.lit("Y")).alias("is_store_and_forward"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("extra").cast("double").alias("extra_amount"),
        F.col("mta_tax").cast("double").alias("mta_tax_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("improvement_surcharge").cast("double").alias("improvement_surcharge_amount"),
        F.coalesce(F.col("congestion_surcharge").cast("double"), F.lit(0.0)).alias("congestion_surcharge_amount"),
        F.coalesce(F.col("airport_fee").cast("double"), F.lit(0.0)).alias("airport_fee_amount"),
        F.coalesce(F.col("cbd_congestion_fee").cast("double"), F.lit(0.0)).alias("cbd_congestion_fee_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("_source_file").alias("source_file"),
        month_from_file_name("_source_file").alias("source_file_month"),
        F.col("_loaded_at").alias("loaded_at"),
    )


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """Zone rows under the model's names; text is kept exactly as loaded."""
    return raw_zones.select(
        F.col("locationid").cast("int").alias("zone_key"),
        F.col("zone").alias("zone_name"),
        F.col("borough"),
        F.col("service_zone"),
        F.col("_source_file").alias("source_file"),
        F.col("_loaded_at").alias("loaded_at"),
    )


# Reference SQL: staged trips, as a common table expression over ``taxi_trips``.
STAGED_TRIPS_CTE = """staged AS (
  SELECT
    CAST(vendorid AS INTEGER) AS vendor_key,
    CAST(COALESCE(ratecodeid, 99) AS INTEGER) AS rate_code_key,
    CAST(payment_type AS INTEGER) AS payment_type_key,
    CAST(pulocationid AS INTEGER) AS pickup_zone_key,
    CAST(dolocationid AS INTEGER) AS dropoff_zone_key,
    tpep_pickup_datetime AS pickup_at,
    tpep_dropoff_datetime AS dropoff_at,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    trip_distance AS trip_distance_miles,
    (store_and_fwd_flag = 'Y') AS is_store_and_forward,
    fare_amount,
    extra AS extra_amount,
    mta_tax AS mta_tax_amount,
    tip_amount,
    tolls_amount,
    improvement_surcharge AS improvement_surcharge_amount,
    COALESCE(congestion_surcharge, 0.0) AS congestion_surcharge_amount,
    COALESCE(airport_fee, 0.0) AS airport_fee_amount,
    COALESCE(cbd_congestion_fee, 0.0) AS cbd_congestion_fee_amount,
    total_amount,
    _source_file AS source_file,
    CAST(try_strptime(NULLIF(regexp_extract(_source_file, '[0-9]{4}-[0-9]{2}'), '') || '-01', '%Y-%m-%d') AS DATE)
      AS source_file_month,
    _loaded_at AS loaded_at
  FROM taxi_trips
)"""

# Reference SQL: every staged trip row.
STAGE_TRIPS_SQL = "WITH " + STAGED_TRIPS_CTE + "\nSELECT * FROM staged"

# Reference SQL: staged zones.
STAGED_ZONES_CTE = """staged_zones AS (
  SELECT CAST(locationid AS INTEGER) AS zone_key, zone AS zone_name, borough, service_zone,
         _source_file AS source_file, _loaded_at AS loaded_at
  FROM zone_lookup
)"""

STAGE_ZONES_SQL = "WITH " + STAGED_ZONES_CTE + "\nSELECT * FROM staged_zones"
