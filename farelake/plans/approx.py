"""Approximate summaries and reproducible samples of the trip tables.

Each uses a mergeable sketch or a per-row decision, so partial results
combine across partitions and no group ever has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.plans.facts import FACT_TRIPS_CTES
from farelake.schemas import TRIP_KEY

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_fare_quantiles_by_zone(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile fare per pickup zone from a quantile sketch.

    The sketch returns observed fares whose rank is within ``n / accuracy``
    of the exact rank; sketches of map partitions merge before the shuffle.
    """
    rows = fact.where(F.col("pickup_zone_key").isNotNull() & F.col("fare_amount").isNotNull())
    out = rows.groupBy("pickup_zone_key").agg(
        F.count(F.lit(1)).alias("nb_trips"),
        F.percentile_approx("fare_amount", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("pickup_zone_key", "nb_trips", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))


def approx_distinct_trip_keys(flagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact valid rows and a HyperLogLog++ estimate of distinct business keys, per month.

    The key is hashed as one struct, so NULL parts compare equal, as they do
    in deduplication.
    """
    valid = flagged.where(F.col("rejection_reason").isNull())
    return valid.groupBy("source_file_month").agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.approx_count_distinct(F.struct(*TRIP_KEY), rsd).alias("approx_distinct_trips"),
    )


def heavy_zone_pairs(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup and drop-off zone pairs carrying at least ``min_share`` of all trips.

    The pair key space is bounded by the square of the zone count whatever
    the data volume, so map-side partial counting already shrinks every
    task's output to at most that many rows; the counts are then exact,
    which is tighter than any sketch.  The total is one number.
    """
    counts = fact.groupBy("pickup_zone_key", "dropoff_zone_key").agg(F.count(F.lit(1)).alias("approx_trips")).checkpoint()
    n = counts.agg(F.coalesce(F.sum("approx_trips"), F.lit(0)).alias("n")).first()["n"]
    return counts.where(F.col("approx_trips") >= F.lit(float(min_share) * n))


def sample_trips(fact: DataFrame, fraction: float = 0.01, seed: int = 20250401) -> DataFrame:
    """Each trip kept independently with probability ``fraction``.

    The decision is a hash of the seed and the trip key, so it does not
    depend on partitioning or on the order rows arrive in: the same seed and
    input always give the same sample.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("trip_sk")), F.lit(buckets))
    return fact.where(h < F.lit(int(round(fraction * buckets)))).select(
        *TRIP_KEY, "payment_type_key", "tip_amount", "source_file_month"
    )


def _heavy_pairs_sql() -> str:
    return (
        "WITH "
        + ",\n".join(FACT_TRIPS_CTES)
        + """
SELECT pickup_zone_key, dropoff_zone_key, COUNT(*) AS approx_trips FROM fact
GROUP BY pickup_zone_key, dropoff_zone_key
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM fact)"""
    )


# Reference SQL: zone pairs with at least one percent of fact trips (counted exactly).
APPROX_HEAVY_ZONE_PAIRS_SQL = _heavy_pairs_sql()
