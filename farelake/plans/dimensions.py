"""The five dimensions: calendar, zone, payment type, rate code and vendor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.codes import AIRPORT_BOROUGH, PAYMENT_TYPES, RATE_CODES, UNKNOWN_ZONE_KEYS, VENDORS
from farelake.config import DEFAULT_CONFIG, RunConfig
from farelake.functions.dates import date_key, is_weekend, iso_weekday
from farelake.plans.staging import STAGED_ZONES_CTE


def inline_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A typed table from literal rows, planned as a local relation.

    The rows go in as SQL parameters of a ``VALUES`` clause, so Spark knows
    the table's exact size and broadcasts it in joins without any hint.
    """
    names = schema.fieldNames()
    args: dict[str, object] = {}
    tuples = []
    for i, row in enumerate(rows):
        marks = []
        for j, value in enumerate(row):
            key = f"v{i}_{j}"
            args[key] = value
            marks.append(f":{key}")
        tuples.append("(" + ", ".join(marks) + ")")
    cols = ", ".join(f"CAST({n} AS {f.dataType.simpleString()}) AS {n}" for n, f in zip(names, schema.fields))
    sql = f"SELECT {cols} FROM VALUES {', '.join(tuples)} AS t({', '.join(names)})"
    return spark.sql(sql, args=args)


def _code_table(spark: SparkSession, rows: list[tuple[int, str]], key: str, label: str) -> DataFrame:
    schema = T.StructType([T.StructField(key, T.IntegerType(), True), T.StructField(label, T.StringType(), True)])
    return inline_table(spark, rows, schema)


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """Payment type code to label."""
    return _code_table(spark, PAYMENT_TYPES, "payment_type_key", "payment_type_label")


def dim_rate_code(spark: SparkSession) -> DataFrame:
    """Rate code to label."""
    return _code_table(spark, RATE_CODES, "rate_code_key", "rate_code_label")


def dim_vendor(spark: SparkSession) -> DataFrame:
    """Vendor code to name."""
    return _code_table(spark, VENDORS, "vendor_key", "vendor_name")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in ``[start, end)`` as column ``full_date``; no length cap."""
    n_days = max((end - start).days, 0)
    return spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def dim_date(spark: SparkSession, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar attributes of every day of the project range."""
    d = F.col("full_date")
    return date_spine(spark, config.start_month, config.end_month).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.monthname(d).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso_weekday(d).alias("day_of_week_iso"),
        F.dayname(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_zone(staged_zones: DataFrame) -> DataFrame:
    """Zones with airport and unknown-zone flags.

    ``is_airport`` follows three-valued logic: true if the name mentions an
    airport in any case or the borough is the airport borough, NULL when
    neither is true and one of them is unknown.
    """
    airport = F.col("zone_name").ilike("%airport%") | (F.col("borough") == F.lit(AIRPORT_BOROUGH))
    return staged_zones.select(
        "zone_key",
        "zone_name",
        "borough",
        "service_zone",
        airport.alias("is_airport"),
        F.coalesce(F.col("zone_key").isin(*UNKNOWN_ZONE_KEYS), F.lit(False)).alias("is_unknown_zone"),
    )


def _values(rows: list[tuple[int, str]]) -> str:
    return ", ".join("({}, '{}')".format(k, v.replace("'", "''")) for k, v in rows)


# Reference SQL: the three code dimensions and the zone dimension as common table expressions.
DIMENSION_CTES = [
    f"dim_payment_type AS (SELECT CAST(k AS INTEGER) AS payment_type_key, v AS payment_type_label "
    f"FROM (VALUES {_values(PAYMENT_TYPES)}) t(k, v))",
    f"dim_rate_code AS (SELECT CAST(k AS INTEGER) AS rate_code_key, v AS rate_code_label "
    f"FROM (VALUES {_values(RATE_CODES)}) t(k, v))",
    f"dim_vendor AS (SELECT CAST(k AS INTEGER) AS vendor_key, v AS vendor_name FROM (VALUES {_values(VENDORS)}) t(k, v))",
    STAGED_ZONES_CTE,
    f"""dim_zone AS (
  SELECT zone_key, zone_name, borough, service_zone,
         (zone_name ILIKE '%airport%' OR borough = '{AIRPORT_BOROUGH}') AS is_airport,
         COALESCE(zone_key IN ({", ".join(map(str, UNKNOWN_ZONE_KEYS))}), false) AS is_unknown_zone
  FROM staged_zones
)""",
]

# Reference SQL: the zone dimension.
DIM_ZONE_SQL = "WITH " + ",\n".join(DIMENSION_CTES) + "\nSELECT * FROM dim_zone"
