"""Flagging: give every staged trip of a named month at most one rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.config import DEFAULT_CONFIG, RunConfig
from farelake.functions.dates import month_start, whole_seconds_between
from farelake.operators.rules import Rule, first_match_label
from farelake.plans.staging import STAGED_TRIPS_CTE

# Rejection reasons in the order they are tried.
REJECTION_REASONS = [
    "timestamp_null",
    "duration_non_positive",
    "duration_too_long",
    "pickup_outside_file_month",
    "distance_out_of_range",
    "amount_non_positive",
    "zone_null",
]

VALID_STATUS = "valid"


def trip_seconds() -> Column:
    """Whole seconds from pickup to drop-off; NULL when a time is NULL."""
    return whole_seconds_between("pickup_at", "dropoff_at")


def rejection_rules(config: RunConfig = DEFAULT_CONFIG) -> list[Rule]:
    """The seven rejection rules over staged columns, in priority order.

    A rule whose comparison meets a NULL evaluates to NULL, which is not
    true: a NULL distance, fare or total does not by itself reject a trip.
    """
    pickup, dropoff = F.col("pickup_at"), F.col("dropoff_at")
    miles = F.col("trip_distance_miles")
    return [
        ("timestamp_null", pickup.isNull() | dropoff.isNull()),
        ("duration_non_positive", dropoff <= pickup),
        ("duration_too_long", trip_seconds() > F.lit(int(config.max_trip_duration_min) * 60)),
        ("pickup_outside_file_month", month_start(pickup) != F.col("source_file_month")),
        ("distance_out_of_range", (miles <= 0) | (miles > F.lit(float(config.max_trip_distance_miles)))),
        ("amount_non_positive", (F.col("fare_amount") < 0) | (F.col("total_amount") <= 0)),
        ("zone_null", F.col("pickup_zone_key").isNull() | F.col("dropoff_zone_key").isNull()),
    ]


def flag_trips(staged: DataFrame, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """All staged rows whose file names a month, with duration and rejection reason.

    Nothing is dropped except rows whose file name holds no month, which
    belong to no monthly run.
    """
    return staged.where(F.col("source_file_month").isNotNull()).select(
        "*",
        (trip_seconds() / F.lit(60.0)).alias("trip_duration_min"),
        first_match_label(rejection_rules(config)).alias("rejection_reason"),
    )


def status_column() -> Column:
    """A row's status: its rejection reason, or ``valid``."""
    return F.coalesce(F.col("rejection_reason"), F.lit(VALID_STATUS))


def _secs_sql() -> str:
    return (
        "((epoch_us(date_trunc('second', dropoff_at)) - epoch_us(date_trunc('second', pickup_at)))"
        " // 1000000)"
    )


def rule_conditions_sql(config: RunConfig = DEFAULT_CONFIG) -> list[tuple[str, str]]:
    """The seven rule conditions as DuckDB SQL over staged columns."""
    secs = _secs_sql()
    return [
        ("timestamp_null", "(pickup_at IS NULL OR dropoff_at IS NULL)"),
        ("duration_non_positive", "(dropoff_at <= pickup_at)"),
        ("duration_too_long", f"({secs} > {int(config.max_trip_duration_min) * 60})"),
        ("pickup_outside_file_month", "(CAST(date_trunc('month', pickup_at) AS DATE) <> source_file_month)"),
        (
            "distance_out_of_range",
            f"(trip_distance_miles <= 0 OR trip_distance_miles > {float(config.max_trip_distance_miles)})",
        ),
        ("amount_non_positive", "(fare_amount < 0 OR total_amount <= 0)"),
        ("zone_null", "(pickup_zone_key IS NULL OR dropoff_zone_key IS NULL)"),
    ]


def _flagged_cte(config: RunConfig = DEFAULT_CONFIG) -> str:
    whens = "\n".join(f"      WHEN {cond} THEN '{name}'" for name, cond in rule_conditions_sql(config))
    return f"""flagged AS (
  SELECT staged.*,
    CAST({_secs_sql()} AS DOUBLE) / 60.0 AS trip_duration_min,
    CASE
{whens}
    END AS rejection_reason
  FROM staged
  WHERE source_file_month IS NOT NULL
)"""


# Reference SQL: flagged trips, as common table expressions over ``taxi_trips``.
FLAGGED_TRIPS_CTES = [STAGED_TRIPS_CTE, _flagged_cte()]

# Reference SQL: every flagged trip row.
FLAG_TRIPS_SQL = "WITH " + ",\n".join(FLAGGED_TRIPS_CTES) + "\nSELECT * FROM flagged"
