"""Analytical reports over the flagged, enriched and fact trips.

Every report aggregates on keys first and joins dimension attributes to the
aggregated groups afterwards, so the joins touch a few thousand rows and the
aggregates stay hash-based with map-side partial aggregation: a hot zone that
holds a large share of all trips is combined inside each map task before
the shuffle.  Windows run only over such aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.codes import FEES_IN_EXTRA_VENDOR
from farelake.config import DEFAULT_CONFIG
from farelake.functions.dates import is_weekend, iso_weekday, month_start, months_between_starts
from farelake.functions.money import exact_mean, exact_sum, pct
from farelake.operators.ranking import top_k_per_group
from farelake.plans.dimensions import DIMENSION_CTES
from farelake.plans.enrichment import ENRICHED_TRIPS_CTES
from farelake.plans.facts import FACT_TRIPS_CTES
from farelake.plans.flagging import FLAGGED_TRIPS_CTES, status_column
from farelake.plans.sqltext import pct as _pct_sql
from farelake.plans.sqltext import rnd, xmean, xsum
from farelake.schemas import QUARANTINE_COLUMNS, STAGED_TRIPS, TRIP_KEY


def rejected_trips(flagged: DataFrame) -> DataFrame:
    """Every rejected row with its reason and lineage, duplicates kept."""
    return flagged.where(F.col("rejection_reason").isNotNull()).select(*QUARANTINE_COLUMNS)


# Columns of a flagged row that twins may disagree on (the key is shared, and
# file and load time are where copies are expected to differ).
_COPY_COLUMNS = [
    c for c in STAGED_TRIPS.fieldNames() if c not in TRIP_KEY and c not in ("source_file", "loaded_at")
] + ["trip_duration_min"]


def duplicate_trip_groups(flagged: DataFrame) -> DataFrame:
    """Groups of valid rows sharing a business key, with copy and load counts.

    Nearly all keys stand alone, so keys are counted first, by hash and without
    other columns; only rows whose hash repeats carry the compared columns on.
    The next aggregate collapses rows of one file and load, so even a key
    with a huge number of copies reaches the second, distinct-counting
    aggregate as a handful of rows.  Whether copies differ is decided from
    per-column minimum, maximum and non-NULL counts, which merge exactly.
    """
    valid = flagged.where(F.col("rejection_reason").isNull()).withColumn("_key", F.xxhash64(*TRIP_KEY))
    repeated = valid.groupBy("_key").count().where("count > 1").select("_key")
    valid = valid.join(repeated, "_key", "left_semi")
    per_load_aggs = [F.count(F.lit(1)).alias("_n")]
    for c in _COPY_COLUMNS:
        per_load_aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_nn_{c}")]
    per_load = valid.groupBy(*TRIP_KEY, "source_file", "loaded_at").agg(*per_load_aggs)
    aggs = [
        F.sum("_n").alias("nb_copies"),
        F.count_distinct("source_file").alias("nb_files"),
        F.count_distinct("loaded_at").alias("nb_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]
    for c in _COPY_COLUMNS:
        aggs += [F.min(f"_min_{c}").alias(f"_min_{c}"), F.max(f"_max_{c}").alias(f"_max_{c}"), F.sum(f"_nn_{c}").alias(f"_nn_{c}")]
    groups = per_load.groupBy(*TRIP_KEY).agg(*aggs).where(F.col("nb_copies") >= 2)
    differs: Column = F.lit(False)
    for c in _COPY_COLUMNS:
        nn = F.col(f"_nn_{c}")
        col_differs = F.coalesce(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(False)) | (
            (nn > 0) & (nn < F.col("nb_copies"))
        )
        differs = differs | col_differs
    return groups.select(
        *TRIP_KEY, "nb_copies", "nb_files", "nb_loads", "first_loaded_at", "last_loaded_at", differs.alias("copies_differ")
    )


def late_pickup_report(flagged: DataFrame) -> DataFrame:
    """Rows rejected for a pickup outside the file's month, by the month they fall in."""
    late = flagged.where(F.col("rejection_reason") == "pickup_outside_file_month").withColumn(
        "pickup_month", month_start("pickup_at")
    )
    out = late.groupBy("source_file", "source_file_month", "pickup_month").agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.min("pickup_at").alias("min_pickup_at"),
        F.max("pickup_at").alias("max_pickup_at"),
    )
    return out.select(
        "source_file",
        "source_file_month",
        "pickup_month",
        months_between_starts("source_file_month", "pickup_month").alias("months_off"),
        "nb_rows",
        "min_pickup_at",
        "max_pickup_at",
    )


def unknown_code_report(
    fact: DataFrame, vendors: DataFrame, rates: DataFrame, payments: DataFrame, zones: DataFrame
) -> DataFrame:
    """Fact trips per code value that has no row in its dimension.

    One pass over the fact: each row yields its five codes, which are
    partially aggregated in the same stage, so only (code column, value)
    groups are shuffled.  The anti join then runs on those few groups.
    """
    code_cols = ["vendor_key", "rate_code_key", "payment_type_key", "pickup_zone_key", "dropoff_zone_key"]
    pairs = ", ".join(f"'{c}', {c}" for c in code_cols)
    long = fact.select(F.expr(f"stack({len(code_cols)}, {pairs}) AS (code_column, code_value)"), "total_amount")
    counts = long.groupBy("code_column", "code_value").agg(
        F.count(F.lit(1)).alias("nb_trips"), exact_sum("total_amount").alias("_revenue")
    )
    known = (
        vendors.select(F.lit("vendor_key").alias("code_column"), F.col("vendor_key").alias("code_value"))
        .unionByName(rates.select(F.lit("rate_code_key").alias("code_column"), F.col("rate_code_key").alias("code_value")))
        .unionByName(
            payments.select(F.lit("payment_type_key").alias("code_column"), F.col("payment_type_key").alias("code_value"))
        )
        .unionByName(zones.select(F.lit("pickup_zone_key").alias("code_column"), F.col("zone_key").alias("code_value")))
        .unionByName(zones.select(F.lit("dropoff_zone_key").alias("code_column"), F.col("zone_key").alias("code_value")))
    )
    unknown = counts.join(known, ["code_column", "code_value"], "left_anti")
    return unknown.select(
        "code_column",
        F.col("code_value").cast("int").alias("code_value"),
        "nb_trips",
        F.round("_revenue", 2).alias("total_revenue"),
    )


def _dec(c: str) -> Column:
    return F.col(c).cast("decimal(18,2)")


def total_amount_reconciliation(enriched: DataFrame) -> DataFrame:
    """Trips whose total is not the sum of its parts, per month and vendor.

    The parts are added as exact decimals, so the 0.005 tolerance is never
    crossed by floating-point error.
    """
    parts = _dec("fare_amount") + _dec("extra_amount") + _dec("mta_tax_amount") + _dec("tip_amount")
    parts = parts + _dec("tolls_amount") + _dec("improvement_surcharge_amount")
    fees = _dec("congestion_surcharge_amount") + _dec("airport_fee_amount") + _dec("cbd_congestion_fee_amount")
    expected = parts + F.when(F.col("vendor_key") == FEES_IN_EXTRA_VENDOR, F.lit(0).cast("decimal(18,2)")).otherwise(fees)
    diff = F.abs(expected - _dec("total_amount"))
    mismatch = expected.isNull() | (diff > F.lit(0.005))
    out = enriched.groupBy("source_file_month", "vendor_key").agg(
        F.count(F.lit(1)).alias("nb_trips"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("nb_mismatch"),
        F.sum(F.when(expected.isNotNull(), diff)).cast("double").alias("_abs_diff"),
    )
    return out.select(
        "source_file_month", "vendor_key", "nb_trips", "nb_mismatch", F.round("_abs_diff", 2).alias("total_abs_diff")
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix of trips, revenue, distance and duration."""
    return fact.groupBy("pickup_zone_key", "dropoff_zone_key").agg(
        F.count(F.lit(1)).alias("nb_trips"),
        F.round(exact_sum("total_amount"), 2).alias("total_revenue"),
        F.round(exact_mean("trip_distance_miles"), 2).alias("avg_distance_miles"),
        F.round(exact_mean("trip_duration_min"), 2).alias("avg_duration_min"),
    )


def revenue_by_vendor_month(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips, revenue, tips and surcharges per month and vendor."""
    out = fact.groupBy("source_file_month", "vendor_key").agg(
        F.count(F.lit(1)).alias("nb_trips"),
        F.round(exact_sum("total_amount"), 2).alias("total_revenue"),
        F.round(exact_sum("tip_amount"), 2).alias("total_tips"),
        F.round(exact_sum("surcharges_amount"), 2).alias("total_surcharges"),
    )
    month_total = F.sum("nb_trips").over(Window.partitionBy("source_file_month"))
    named = out.join(vendors, "vendor_key", "left")
    return named.select(
        "source_file_month",
        "vendor_key",
        "vendor_name",
        "nb_trips",
        "total_revenue",
        "total_tips",
        "total_surcharges",
        pct(F.col("nb_trips"), month_total, 3).alias("share_of_month_pct"),
    )


def revenue_by_rate_code(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per rate code."""
    out = fact.groupBy("rate_code_key").agg(
        F.count(F.lit(1)).alias("nb_trips"),
        F.round(exact_sum("total_amount"), 2).alias("total_revenue"),
        F.round(exact_mean("fare_amount"), 2).alias("avg_fare"),
        F.round(exact_mean("trip_distance_miles"), 2).alias("avg_distance_miles"),
    )
    named = out.join(rates, "rate_code_key", "left")
    return named.select("rate_code_key", "rate_code_label", "nb_trips", "total_revenue", "avg_fare", "avg_distance_miles")


def dropoff_zone_hourly_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Arrivals per drop-off zone, drop-off hour and weekend flag."""
    dropoff_date = F.to_date("dropoff_at")
    out = (
        fact.select(
            "dropoff_zone_key",
            F.hour("dropoff_at").cast("int").alias("dropoff_hour"),
            is_weekend(dropoff_date).alias("is_weekend"),
            "total_amount",
            "trip_duration_min",
        )
        .groupBy("dropoff_zone_key", "dropoff_hour", "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("nb_trips"),
            F.round(exact_sum("total_amount"), 2).alias("total_revenue"),
            F.round(exact_mean("trip_duration_min"), 1).alias("avg_duration_min"),
        )
    )
    z = zones.select("zone_key", F.col("zone_name").alias("dropoff_zone_name"), F.col("borough").alias("dropoff_borough"))
    named = out.join(z, out["dropoff_zone_key"] == z["zone_key"], "left")
    return named.select(
        "dropoff_zone_key",
        "dropoff_zone_name",
        "dropoff_borough",
        "dropoff_hour",
        "is_weekend",
        "nb_trips",
        "total_revenue",
        "avg_duration_min",
    )


def hour_of_week_demand(fact: DataFrame) -> DataFrame:
    """Trips per ISO weekday and pickup hour, with the mean per active day."""
    out = (
        fact.select(iso_weekday("pickup_date").alias("day_of_week_iso"), "pickup_hour", "pickup_date")
        .groupBy("day_of_week_iso", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("nb_trips"), F.count_distinct("pickup_date").alias("nb_days"))
    )
    return out.select(
        "day_of_week_iso",
        "pickup_hour",
        "nb_trips",
        "nb_days",
        F.round(F.try_divide(F.col("nb_trips").cast("double"), F.col("nb_days").cast("double")), 1).alias(
            "avg_trips_per_day"
        ),
    )


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Headline figures per month."""
    return fact.groupBy("source_file_month").agg(
        F.count(F.lit(1)).alias("nb_trips"),
        F.round(exact_sum("total_amount"), 2).alias("total_revenue"),
        F.round(exact_mean("total_amount"), 2).alias("avg_revenue_per_trip"),
        F.round(exact_mean("trip_distance_miles"), 2).alias("avg_distance_miles"),
        F.round(exact_mean("trip_duration_min"), 1).alias("avg_duration_min"),
        pct(F.count_if(F.col("payment_type_key") == 1), F.count(F.lit(1)), 2).alias("card_share_pct"),
        F.round(exact_mean("tip_rate_pct"), 1).alias("avg_tip_rate_pct_card"),
    )


def airport_trip_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from and to airport zones per month.

    The fact is first reduced to (month, pickup zone, drop-off zone) groups
    whose exact sums and counts merge again after the zones are attached.
    """
    pairs = fact.groupBy("source_file_month", "pickup_zone_key", "dropoff_zone_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_dec("total_amount")).alias("_rev"),
        F.sum(_dec("fare_amount")).alias("_fare"),
        F.count("fare_amount").alias("_nfare"),
        F.sum(_dec("trip_distance_miles")).alias("_dist"),
        F.count("trip_distance_miles").alias("_ndist"),
    )
    pu = zones.select(F.col("zone_key").alias("_pu"), F.col("is_airport").alias("_pu_airport"))
    do = zones.select(F.col("zone_key").alias("_do"), F.col("is_airport").alias("_do_airport"))
    joined = pairs.join(pu, pairs["pickup_zone_key"] == pu["_pu"], "left").join(
        do, pairs["dropoff_zone_key"] == do["_do"], "left"
    )
    category = (
        F.when(F.coalesce(F.col("_pu_airport"), F.lit(False)), F.lit("from_airport"))
        .when(F.coalesce(F.col("_do_airport"), F.lit(False)), F.lit("to_airport"))
        .otherwise(F.lit("other"))
    )
    out = joined.groupBy("source_file_month", category.alias("category")).agg(
        F.sum("_n").alias("nb_trips"),
        F.sum("_rev").alias("_rev"),
        F.sum("_fare").alias("_fare"),
        F.sum("_nfare").alias("_nfare"),
        F.sum("_dist").alias("_dist"),
        F.sum("_ndist").alias("_ndist"),
    )
    return out.select(
        "source_file_month",
        "category",
        "nb_trips",
        F.round(F.col("_rev").cast("double"), 2).alias("total_revenue"),
        F.round(F.try_divide(F.col("_fare").cast("double"), F.col("_nfare").cast("double")), 2).alias("avg_fare"),
        F.round(F.try_divide(F.col("_dist").cast("double"), F.col("_ndist").cast("double")), 2).alias(
            "avg_distance_miles"
        ),
    )


def top_zones_per_hour(fact: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """For each pickup hour, the ``k`` zones with most trips (ties by zone key)."""
    counts = (
        fact.where(F.col("pickup_zone_key").isNotNull())
        .groupBy("pickup_hour", "pickup_zone_key")
        .agg(F.count(F.lit(1)).alias("nb_trips"))
    )
    ranked = top_k_per_group(counts, ["pickup_hour"], [F.col("nb_trips").desc(), F.col("pickup_zone_key").asc()], k)
    z = zones.select("zone_key", "zone_name")
    named = ranked.join(z, ranked["pickup_zone_key"] == z["zone_key"], "left")
    return named.select("pickup_hour", "rank", "pickup_zone_key", "zone_name", "nb_trips")


def daily_revenue_running_total(fact: DataFrame) -> DataFrame:
    """Daily revenue with month-to-date and whole-period running totals.

    The running total needs one global order, but it runs over one row per
    calendar day, never over trips.  Running sums stay decimal until the end.
    """
    daily = fact.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("nb_trips"), F.sum(_dec("total_amount")).alias("_rev")
    )
    upto = (Window.unboundedPreceding, Window.currentRow)
    in_month = Window.partitionBy(F.trunc("pickup_date", "month")).orderBy("pickup_date").rowsBetween(*upto)
    overall = Window.orderBy("pickup_date").rowsBetween(*upto)
    return daily.select(
        "pickup_date",
        "nb_trips",
        F.round(F.col("_rev").cast("double"), 2).alias("revenue"),
        F.round(F.sum("_rev").over(in_month).cast("double"), 2).alias("month_to_date_revenue"),
        F.round(F.sum("_rev").over(overall).cast("double"), 2).alias("running_revenue"),
    )


def month_over_month_zone_demand(
    fact: DataFrame, start: dt.date = DEFAULT_CONFIG.start_month, end: dt.date = DEFAULT_CONFIG.end_month
) -> DataFrame:
    """Per zone and month, trips beside the previous calendar month's trips.

    The previous month is found by an equi-join on the month shifted by one,
    over the per-zone monthly counts.
    """
    counts = (
        fact.where(
            F.col("pickup_zone_key").isNotNull()
            & (F.col("source_file_month") >= F.lit(start))
            & (F.col("source_file_month") < F.lit(end))
        )
        .groupBy("pickup_zone_key", "source_file_month")
        .agg(F.count(F.lit(1)).alias("nb_trips"))
    )
    prev = counts.select(
        F.col("pickup_zone_key").alias("_zone"),
        F.add_months("source_file_month", 1).alias("_next_month"),
        F.col("nb_trips").alias("_prev"),
    )
    joined = counts.join(
        prev,
        (counts["pickup_zone_key"] == prev["_zone"]) & (counts["source_file_month"] == prev["_next_month"]),
        "left",
    )
    prev_nb = F.when(F.col("source_file_month") == F.lit(start), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.col("_prev"), F.lit(0).cast("long"))
    )
    out = joined.select("pickup_zone_key", "source_file_month", "nb_trips", prev_nb.alias("prev_nb_trips"))
    change = F.try_divide(
        (F.col("nb_trips") - F.col("prev_nb_trips")).cast("double") * 100.0,
        F.nullif(F.col("prev_nb_trips"), F.lit(0)).cast("double"),
    )
    return out.select("*", F.round(change, 2).alias("change_pct"))


def _month_share(counts: DataFrame, places: int = 3) -> Column:
    return pct(F.col("nb_trips"), F.sum("nb_trips").over(Window.partitionBy("source_file_month")), places)


def trip_duration_histogram(fact: DataFrame, bin_minutes: int = 5) -> DataFrame:
    """Valid trip durations in fixed-width bins, per month, with shares."""
    bin_start = (F.floor(F.col("trip_duration_min") / bin_minutes) * bin_minutes).cast("int")
    counts = fact.groupBy("source_file_month", bin_start.alias("bin_start_min")).agg(F.count(F.lit(1)).alias("nb_trips"))
    return counts.select("*", _month_share(counts).alias("share_pct"))


def passenger_count_mix(fact: DataFrame) -> DataFrame:
    """Share of trips by passenger count, per month."""
    counts = fact.groupBy("source_file_month", "passenger_count").agg(F.count(F.lit(1)).alias("nb_trips"))
    return counts.select("*", _month_share(counts).alias("share_pct"))


def payment_mix_by_borough(fact: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """How trips starting in each borough are paid, as counts and shares."""
    pairs = fact.groupBy("pickup_zone_key", "payment_type_key").agg(F.count(F.lit(1)).alias("_n"))
    z = zones.select("zone_key", "borough")
    joined = pairs.join(z, pairs["pickup_zone_key"] == z["zone_key"], "left").join(payments, "payment_type_key", "left")
    counts = joined.groupBy("borough", "payment_type_label").agg(F.sum("_n").alias("nb_trips"))
    share = pct(F.col("nb_trips"), F.sum("nb_trips").over(Window.partitionBy("borough")), 2)
    return counts.select("borough", "payment_type_label", "nb_trips", share.alias("share_of_borough_pct"))


def speed_outliers(fact: DataFrame, limit_mph: float = 60.0) -> DataFrame:
    """Valid trips faster than a plausibility limit, for review."""
    return fact.where(F.col("avg_speed_mph") > F.lit(float(limit_mph))).select(
        *TRIP_KEY, "trip_duration_min", "avg_speed_mph", "source_file_month"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns.
# ---------------------------------------------------------------------------

_FLAGGED = "WITH " + ",\n".join(FLAGGED_TRIPS_CTES) + "\n"
_ENRICHED = "WITH " + ",\n".join(ENRICHED_TRIPS_CTES) + "\n"
_FACT = "WITH " + ",\n".join(FACT_TRIPS_CTES + DIMENSION_CTES) + "\n"
_KEY = ", ".join(TRIP_KEY)

# Reference SQL: rejected rows kept apart from valid data.
REJECTED_TRIP_QUARANTINE_SQL = _FLAGGED + f"SELECT {', '.join(QUARANTINE_COLUMNS)} FROM flagged WHERE rejection_reason IS NOT NULL"

_differ_terms = " OR ".join(
    f"(COUNT(DISTINCT {c}) > 1 OR (COUNT({c}) > 0 AND COUNT({c}) < COUNT(*)))" for c in _COPY_COLUMNS
)
# Reference SQL: groups of valid twins.
DUPLICATE_TRIP_GROUPS_SQL = _FLAGGED + f"""SELECT {_KEY}, COUNT(*) AS nb_copies, COUNT(DISTINCT source_file) AS nb_files,
  COUNT(DISTINCT loaded_at) AS nb_loads, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
  ({_differ_terms}) AS copies_differ
FROM flagged WHERE rejection_reason IS NULL
GROUP BY {_KEY} HAVING COUNT(*) >= 2"""

# Reference SQL: late or early pickups by the month they fall in.
LATE_PICKUP_REPORT_SQL = _FLAGGED + """SELECT source_file, source_file_month,
  CAST(date_trunc('month', pickup_at) AS DATE) AS pickup_month,
  CAST((year(date_trunc('month', pickup_at)) - year(source_file_month)) * 12
       + month(date_trunc('month', pickup_at)) - month(source_file_month) AS INTEGER) AS months_off,
  COUNT(*) AS nb_rows, MIN(pickup_at) AS min_pickup_at, MAX(pickup_at) AS max_pickup_at
FROM flagged WHERE rejection_reason = 'pickup_outside_file_month'
GROUP BY ALL"""

_unknown_parts = []
for _col, _dim, _dimkey in [
    ("vendor_key", "dim_vendor", "vendor_key"),
    ("rate_code_key", "dim_rate_code", "rate_code_key"),
    ("payment_type_key", "dim_payment_type", "payment_type_key"),
    ("pickup_zone_key", "dim_zone", "zone_key"),
    ("dropoff_zone_key", "dim_zone", "zone_key"),
]:
    _unknown_parts.append(
        f"SELECT '{_col}' AS code_column, CAST({_col} AS INTEGER) AS code_value, COUNT(*) AS nb_trips, "
        f"{rnd(xsum('total_amount'), 2)} AS total_revenue FROM fact "
        f"WHERE {_col} IS NULL OR {_col} NOT IN (SELECT {_dimkey} FROM {_dim} WHERE {_dimkey} IS NOT NULL) GROUP BY {_col}"
    )
# Reference SQL: fact trips per code value missing from its dimension.
UNKNOWN_CODE_REPORT_SQL = _FACT + "\nUNION ALL\n".join(_unknown_parts)

_EXPECTED_SQL = (
    "(CAST(fare_amount AS DECIMAL(18,2)) + CAST(extra_amount AS DECIMAL(18,2)) + CAST(mta_tax_amount AS DECIMAL(18,2))"
    " + CAST(tip_amount AS DECIMAL(18,2)) + CAST(tolls_amount AS DECIMAL(18,2))"
    " + CAST(improvement_surcharge_amount AS DECIMAL(18,2))"
    f" + CASE WHEN vendor_key = {FEES_IN_EXTRA_VENDOR} THEN CAST(0 AS DECIMAL(18,2)) ELSE"
    " CAST(congestion_surcharge_amount AS DECIMAL(18,2)) + CAST(airport_fee_amount AS DECIMAL(18,2))"
    " + CAST(cbd_congestion_fee_amount AS DECIMAL(18,2)) END)"
)
# Reference SQL: totals that differ from the sum of their parts.
TOTAL_AMOUNT_RECONCILIATION_SQL = _ENRICHED + f"""SELECT source_file_month, vendor_key, COUNT(*) AS nb_trips,
  COUNT(*) FILTER (WHERE {_EXPECTED_SQL} IS NULL OR ABS({_EXPECTED_SQL} - CAST(total_amount AS DECIMAL(18,2))) > 0.005)
    AS nb_mismatch,
  {rnd(f"CAST(SUM(ABS({_EXPECTED_SQL} - CAST(total_amount AS DECIMAL(18,2)))) AS DOUBLE)", 2)} AS total_abs_diff
FROM enriched GROUP BY source_file_month, vendor_key"""

# Reference SQL: origin-destination matrix.
ZONE_PAIR_FLOWS_SQL = _FACT + f"""SELECT pickup_zone_key, dropoff_zone_key, COUNT(*) AS nb_trips,
  {rnd(xsum("total_amount"), 2)} AS total_revenue, {rnd(xmean("trip_distance_miles"), 2)} AS avg_distance_miles,
  {rnd(xmean("trip_duration_min"), 2)} AS avg_duration_min
FROM fact GROUP BY ALL"""

# Reference SQL: revenue per month and vendor.
REVENUE_BY_VENDOR_MONTH_SQL = _FACT + f"""SELECT source_file_month, f.vendor_key, vendor_name, COUNT(*) AS nb_trips,
  {rnd(xsum("total_amount"), 2)} AS total_revenue, {rnd(xsum("tip_amount"), 2)} AS total_tips,
  {rnd(xsum("surcharges_amount"), 2)} AS total_surcharges,
  {rnd(_pct_sql("COUNT(*)", "SUM(COUNT(*)) OVER (PARTITION BY source_file_month)"), 3)} AS share_of_month_pct
FROM fact f LEFT JOIN dim_vendor v ON f.vendor_key = v.vendor_key GROUP BY source_file_month, f.vendor_key, vendor_name"""

# Reference SQL: revenue per rate code.
REVENUE_BY_RATE_CODE_SQL = _FACT + f"""SELECT f.rate_code_key, rate_code_label, COUNT(*) AS nb_trips,
  {rnd(xsum("total_amount"), 2)} AS total_revenue, {rnd(xmean("fare_amount"), 2)} AS avg_fare,
  {rnd(xmean("trip_distance_miles"), 2)} AS avg_distance_miles
FROM fact f LEFT JOIN dim_rate_code r ON f.rate_code_key = r.rate_code_key GROUP BY ALL"""

# Reference SQL: arrivals per drop-off zone, hour and weekend flag.
DROPOFF_ZONE_HOURLY_DEMAND_SQL = _FACT + f"""SELECT dropoff_zone_key, zone_name AS dropoff_zone_name, borough AS dropoff_borough,
  CAST(hour(dropoff_at) AS INTEGER) AS dropoff_hour, isodow(dropoff_at) >= 6 AS is_weekend, COUNT(*) AS nb_trips,
  {rnd(xsum("total_amount"), 2)} AS total_revenue, {rnd(xmean("trip_duration_min"), 1)} AS avg_duration_min
FROM fact f LEFT JOIN dim_zone z ON f.dropoff_zone_key = z.zone_key GROUP BY ALL"""

# Reference SQL: trips per weekday and hour.
HOUR_OF_WEEK_DEMAND_SQL = _FACT + f"""SELECT CAST(isodow(pickup_date) AS INTEGER) AS day_of_week_iso, pickup_hour,
  COUNT(*) AS nb_trips, COUNT(DISTINCT pickup_date) AS nb_days,
  {rnd("CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT pickup_date)", 1)} AS avg_trips_per_day
FROM fact GROUP BY ALL"""

# Reference SQL: headline figures per month.
MONTHLY_KPIS_SQL = _FACT + f"""SELECT source_file_month, COUNT(*) AS nb_trips,
  {rnd(xsum("total_amount"), 2)} AS total_revenue, {rnd(xmean("total_amount"), 2)} AS avg_revenue_per_trip,
  {rnd(xmean("trip_distance_miles"), 2)} AS avg_distance_miles, {rnd(xmean("trip_duration_min"), 1)} AS avg_duration_min,
  {rnd(_pct_sql("COUNT(*) FILTER (WHERE payment_type_key = 1)", "COUNT(*)"), 2)} AS card_share_pct,
  {rnd(xmean("tip_rate_pct"), 1)} AS avg_tip_rate_pct_card
FROM fact GROUP BY source_file_month"""

# Reference SQL: airport trips per month.
AIRPORT_TRIP_SUMMARY_SQL = _FACT + f"""SELECT source_file_month,
  CASE WHEN COALESCE(pz.is_airport, false) THEN 'from_airport' WHEN COALESCE(dz.is_airport, false) THEN 'to_airport'
       ELSE 'other' END AS category,
  COUNT(*) AS nb_trips, {rnd(xsum("total_amount"), 2)} AS total_revenue, {rnd(xmean("fare_amount"), 2)} AS avg_fare,
  {rnd(xmean("trip_distance_miles"), 2)} AS avg_distance_miles
FROM fact f LEFT JOIN dim_zone pz ON f.pickup_zone_key = pz.zone_key LEFT JOIN dim_zone dz ON f.dropoff_zone_key = dz.zone_key
GROUP BY ALL"""

# Reference SQL: the three busiest pickup zones of each hour.
TOP_ZONES_PER_HOUR_SQL = _FACT + """, counts AS (
  SELECT pickup_hour, pickup_zone_key, COUNT(*) AS nb_trips FROM fact WHERE pickup_zone_key IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pickup_hour ORDER BY nb_trips DESC, pickup_zone_key) AS INTEGER) AS rank
  FROM counts
)
SELECT pickup_hour, rank, pickup_zone_key, zone_name, nb_trips
FROM ranked LEFT JOIN dim_zone z ON ranked.pickup_zone_key = z.zone_key WHERE rank <= 3"""

# Reference SQL: daily revenue with running totals.
DAILY_REVENUE_RUNNING_TOTAL_SQL = _FACT + f""", daily AS (
  SELECT pickup_date, COUNT(*) AS nb_trips, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev FROM fact GROUP BY pickup_date
)
SELECT pickup_date, nb_trips, {rnd("CAST(rev AS DOUBLE)", 2)} AS revenue,
  {rnd("CAST(SUM(rev) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date) AS DOUBLE)", 2)}
    AS month_to_date_revenue,
  {rnd("CAST(SUM(rev) OVER (ORDER BY pickup_date) AS DOUBLE)", 2)} AS running_revenue
FROM daily"""

# Reference SQL: zone demand beside the previous month's.
MONTH_OVER_MONTH_ZONE_DEMAND_SQL = _FACT + f""", counts AS (
  SELECT pickup_zone_key, source_file_month, COUNT(*) AS nb_trips FROM fact
  WHERE pickup_zone_key IS NOT NULL AND source_file_month >= DATE '2025-01-01' AND source_file_month < DATE '2025-04-01'
  GROUP BY ALL
), withprev AS (
  SELECT c.pickup_zone_key, c.source_file_month, c.nb_trips,
    CASE WHEN c.source_file_month = DATE '2025-01-01' THEN NULL ELSE COALESCE(p.nb_trips, 0) END AS prev_nb_trips
  FROM counts c LEFT JOIN counts p
    ON c.pickup_zone_key = p.pickup_zone_key AND c.source_file_month = CAST(p.source_file_month + INTERVAL 1 MONTH AS DATE)
)
SELECT *, {rnd("CAST(nb_trips - prev_nb_trips AS DOUBLE) * 100.0 / NULLIF(prev_nb_trips, 0)", 2)} AS change_pct
FROM withprev"""

# Reference SQL: five-minute duration histogram per month.
TRIP_DURATION_HISTOGRAM_SQL = _FACT + f"""SELECT source_file_month, CAST(5 * floor(trip_duration_min / 5) AS INTEGER) AS bin_start_min,
  COUNT(*) AS nb_trips, {rnd(_pct_sql("COUNT(*)", "SUM(COUNT(*)) OVER (PARTITION BY source_file_month)"), 3)} AS share_pct
FROM fact GROUP BY source_file_month, bin_start_min"""

# Reference SQL: passenger count mix per month.
PASSENGER_COUNT_MIX_SQL = _FACT + f"""SELECT source_file_month, passenger_count, COUNT(*) AS nb_trips,
  {rnd(_pct_sql("COUNT(*)", "SUM(COUNT(*)) OVER (PARTITION BY source_file_month)"), 3)} AS share_pct
FROM fact GROUP BY source_file_month, passenger_count"""

# Reference SQL: payment mix per pickup borough.
PAYMENT_MIX_BY_BOROUGH_SQL = _FACT + f"""SELECT borough, payment_type_label, COUNT(*) AS nb_trips,
  {rnd(_pct_sql("COUNT(*)", "SUM(COUNT(*)) OVER (PARTITION BY borough)"), 2)} AS share_of_borough_pct
FROM fact f LEFT JOIN dim_zone z ON f.pickup_zone_key = z.zone_key
LEFT JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key GROUP BY borough, payment_type_label"""

# Reference SQL: valid trips faster than 60 miles per hour.
SPEED_OUTLIERS_SQL = _FACT + f"SELECT {_KEY}, trip_duration_min, avg_speed_mph, source_file_month FROM fact WHERE avg_speed_mph > 60.0"


def vendor_reject_reasons(flagged: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per month and vendor, flagged rows by status and each status's share of the vendor's rows.

    A vendor whose rows are rejected far more often than others' points at a
    meter fault rather than at data entry.
    """
    counts = flagged.groupBy("source_file_month", "vendor_key", status_column().alias("status")).agg(
        F.count(F.lit(1)).alias("nb_rows")
    )
    total = F.sum("nb_rows").over(Window.partitionBy("source_file_month", "vendor_key"))
    named = counts.select("*", pct(F.col("nb_rows"), total, 3).alias("pct_of_vendor_month")).join(
        vendors, "vendor_key", "left"
    )
    return named.select(
        "source_file_month", "vendor_key", "vendor_name", "status", "nb_rows", "pct_of_vendor_month"
    )


def zone_pair_flows_by_hour(fact: DataFrame) -> DataFrame:
    """Origin-destination trips per pickup hour, with revenue and mean duration."""
    return fact.groupBy("pickup_hour", "pickup_zone_key", "dropoff_zone_key").agg(
        F.count(F.lit(1)).alias("nb_trips"),
        F.round(exact_sum("total_amount"), 2).alias("total_revenue"),
        F.round(exact_mean("trip_duration_min"), 2).alias("avg_duration_min"),
    )


# Reference SQL: flagged rows per month, vendor and status.
VENDOR_REJECT_REASONS_SQL = _FACT + f""", counts AS (
  SELECT source_file_month, vendor_key, COALESCE(rejection_reason, 'valid') AS status, COUNT(*) AS nb_rows
  FROM flagged GROUP BY ALL
)
SELECT source_file_month, c.vendor_key, vendor_name, status, nb_rows,
  {rnd(_pct_sql("nb_rows", "SUM(nb_rows) OVER (PARTITION BY source_file_month, c.vendor_key)"), 3)} AS pct_of_vendor_month
FROM counts c LEFT JOIN dim_vendor v ON c.vendor_key = v.vendor_key"""

# Reference SQL: origin-destination trips per pickup hour.
ZONE_PAIR_FLOWS_BY_HOUR_SQL = _FACT + f"""SELECT pickup_hour, pickup_zone_key, dropoff_zone_key, COUNT(*) AS nb_trips,
  {rnd(xsum("total_amount"), 2)} AS total_revenue, {rnd(xmean("trip_duration_min"), 2)} AS avg_duration_min
FROM fact GROUP BY ALL"""


def zone_net_flow(fact: DataFrame) -> DataFrame:
    """Per zone and hour of day, trips leaving, trips arriving and the difference.

    A zone whose arrivals exceed its departures accumulates cabs at that hour.
    Each trip yields a departure row and an arrival row, counted in one pass.
    """
    sides = fact.select(
        F.expr(
            "stack(2, 'departure', pickup_zone_key, pickup_hour, 'arrival', dropoff_zone_key,"
            " CAST(hour(dropoff_at) AS INT)) AS (side, zone_key, hour)"
        )
    )
    out = sides.groupBy("zone_key", "hour").agg(
        F.count_if(F.col("side") == "departure").alias("departures"),
        F.count_if(F.col("side") == "arrival").alias("arrivals"),
    )
    return out.select("zone_key", "hour", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net_arrivals"))


def speed_by_borough_hour(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean speed and mean duration per pickup borough and hour of day.

    The fact is reduced to per-zone exact sums and counts first; those merge
    exactly after the borough is attached.
    """
    per_zone = fact.groupBy("pickup_zone_key", "pickup_hour").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_dec("avg_speed_mph")).alias("_speed"),
        F.count("avg_speed_mph").alias("_nspeed"),
        F.sum(_dec("trip_duration_min")).alias("_dur"),
        F.count("trip_duration_min").alias("_ndur"),
    )
    z = zones.select("zone_key", "borough")
    joined = per_zone.join(z, per_zone["pickup_zone_key"] == z["zone_key"], "left")
    out = joined.groupBy(F.col("borough").alias("pickup_borough"), "pickup_hour").agg(
        F.sum("_n").alias("nb_trips"),
        F.sum("_speed").alias("_speed"),
        F.sum("_nspeed").alias("_nspeed"),
        F.sum("_dur").alias("_dur"),
        F.sum("_ndur").alias("_ndur"),
    )
    return out.select(
        "pickup_borough",
        "pickup_hour",
        "nb_trips",
        F.round(F.try_divide(F.col("_speed").cast("double"), F.col("_nspeed").cast("double")), 2).alias("avg_speed_mph"),
        F.round(F.try_divide(F.col("_dur").cast("double"), F.col("_ndur").cast("double")), 2).alias("avg_duration_min"),
    )


# Reference SQL: departures and arrivals per zone and hour.
ZONE_NET_FLOW_SQL = _FACT + """, sides AS (
  SELECT pickup_zone_key AS zone_key, pickup_hour AS hour, 1 AS dep, 0 AS arr FROM fact
  UNION ALL
  SELECT dropoff_zone_key, CAST(hour(dropoff_at) AS INTEGER), 0, 1 FROM fact
)
SELECT zone_key, hour, SUM(dep) AS departures, SUM(arr) AS arrivals, SUM(arr) - SUM(dep) AS net_arrivals
FROM sides GROUP BY zone_key, hour"""

# Reference SQL: speed and duration per pickup borough and hour.
SPEED_BY_BOROUGH_HOUR_SQL = _FACT + f"""SELECT borough AS pickup_borough, pickup_hour, COUNT(*) AS nb_trips,
  {rnd(xmean("avg_speed_mph"), 2)} AS avg_speed_mph, {rnd(xmean("trip_duration_min"), 2)} AS avg_duration_min
FROM fact f LEFT JOIN dim_zone z ON f.pickup_zone_key = z.zone_key GROUP BY borough, pickup_hour"""
