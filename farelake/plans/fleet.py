"""Fleet planning: trips under way at once, cabs per zone, unusual days and what a zone is worth to a driver."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.dates import epoch_micros, iso_weekday
from farelake.plans.dimensions import DIMENSION_CTES
from farelake.plans.facts import FACT_TRIPS_CTES
from farelake.plans.sqltext import with_ctes

_HOUR = 3_600_000_000


def _hour_start(number: Column) -> Column:
    return F.timestamp_add("HOUR", number, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def trips_in_progress(fact: DataFrame) -> DataFrame:
    """Per hour with a trip under way: trips started, the peak at one instant, and the mean over the hour.

    Starts and ends are summed per instant first, so a busy hour holds at most
    one row per distinct time.  Each hour opens with the trips that the hours
    before it left under way; those totals are one row per hour.
    """
    trips = fact.select(epoch_micros("pickup_at").alias("began"), epoch_micros("dropoff_at").alias("ended")).where("began < ended")
    hours = F.sequence(F.expr(f"began div {_HOUR}"), F.expr(f"(ended - 1) div {_HOUR}"))
    within = F.least("ended", (F.col("hour") + 1) * _HOUR) - F.greatest("began", F.col("hour") * _HOUR)
    per_hour = (
        trips.select("began", "ended", F.explode(hours).alias("hour"))
        .groupBy("hour")
        .agg(F.count_if(F.col("began") >= F.col("hour") * _HOUR).alias("nb_started"), F.sum(within).alias("_busy"))
    )
    moves = [F.struct(F.col(end).alias("at"), F.lit(by).alias("by")) for end, by in (("began", 1), ("ended", -1))]
    changes = trips.select(F.inline(F.array(*moves))).groupBy("at").agg(F.sum("by").alias("by")).withColumn("hour", F.expr(f"at div {_HOUR}"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = changes.groupBy("hour").agg(F.sum("by").alias("_net"))
    opening = (
        opening.join(per_hour.select("hour"), "hour", "full_outer")
        .select("hour", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("by"))
        .select((F.col("hour") * _HOUR).alias("at"), "by", "hour")
    )
    # an hour's opening stands before the changes at its first instant, which come on top of it
    instants = changes.select("at", "by", "hour").union(opening).groupBy("hour", "at").agg(F.sum("by").alias("by"))
    running = F.sum("by").over(Window.partitionBy("hour").orderBy("at"))
    peaks = instants.withColumn("_running", running).groupBy("hour").agg(F.max("_running").alias("peak_trips"))
    return per_hour.join(peaks, "hour").select(
        _hour_start(F.col("hour")).alias("hour_start"), "nb_started", "peak_trips", (F.col("_busy") / _HOUR).alias("avg_trips")
    )


def fleet_placement(fact: DataFrame, zones: DataFrame, cabs: int = 180) -> DataFrame:
    """Share ``cabs`` over the known pickup zones by demand, for each hour of weekdays and of weekends.

    Zones first get the whole part of their exact share; the cabs left over go
    to the largest remainders, equal ones by lower zone key.
    """
    demand = fact.groupBy("pickup_hour", "is_weekend", F.col("pickup_zone_key").alias("zone_key")).agg(F.count(F.lit(1)).alias("nb_trips"))
    demand = demand.join(zones.where("not is_unknown_zone").select("zone_key", "zone_name"), "zone_key")
    plan = Window.partitionBy("pickup_hour", "is_weekend")
    shared = demand.withColumn("_all", F.sum("nb_trips").over(plan))
    shared = shared.withColumn("_whole", F.expr(f"({cabs} * nb_trips) div _all")).withColumn("_rest", F.expr(f"({cabs} * nb_trips) % _all"))
    left = F.lit(cabs) - F.sum("_whole").over(plan)
    turn = F.row_number().over(plan.orderBy(F.desc("_rest"), "zone_key"))
    got = (F.col("_whole") + F.when(turn <= F.col("_left"), 1).otherwise(0)).cast("int")
    placed = shared.withColumn("_left", left).withColumn("nb_cabs", got).where("nb_cabs > 0")
    return placed.select("pickup_hour", "is_weekend", "zone_key", "zone_name", "nb_trips", "nb_cabs")


def unusual_demand_days(fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each pickup zone's trips of every day from ``first`` to ``last`` beside the median of that weekday.

    Days without trips count as zero, for the median too.
    """
    trips = fact.where(F.col("pickup_zone_key").isNotNull() & F.col("pickup_date").between(first, last))
    counts = trips.groupBy("pickup_zone_key", "pickup_date").agg(F.count(F.lit(1)).alias("nb_trips"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    grid = counts.select("pickup_zone_key").distinct().withColumn("pickup_date", days)
    filled = grid.join(counts, ["pickup_zone_key", "pickup_date"], "left").withColumn("nb_trips", F.coalesce("nb_trips", F.lit(0)))
    typical = F.median("nb_trips").over(Window.partitionBy("pickup_zone_key", iso_weekday("pickup_date")))
    return filled.withColumn("typical_trips", typical).select(
        "pickup_zone_key",
        "pickup_date",
        "nb_trips",
        "typical_trips",
        (F.col("nb_trips") - F.col("typical_trips")).alias("difference"),
        F.try_divide(F.col("nb_trips").cast("double"), "typical_trips").alias("ratio"),
    )


# Zone pairs are solved in one place up to this number; a city has a few hundred zones.
MAX_ZONES = 3000


def zone_earning_potential(fact: DataFrame, weight: float = 0.9) -> DataFrame:
    """What a driver earns from each zone on, each later trip counting ``weight`` times the one before.

    A zone's potential is the mean, over its trips, of the fare plus ``weight``
    times the potential of the zone where the trip ends.  All trips are first
    summed per pair of zones; the equations that remain have one unknown per
    zone.  As ``weight`` is below one they have exactly one solution, and
    rounding changes it by at most 2 / (1 - weight) units in the last places.
    """
    if not 0 <= weight < 1:
        raise ValueError(f"no finite potential with a weight of {weight}")
    spark = fact.sparkSession
    trips = fact.where("pickup_zone_key is not null and dropoff_zone_key is not null and total_amount is not null")
    pairs = (
        trips.groupBy(F.col("pickup_zone_key").alias("start"), F.col("dropoff_zone_key").alias("stop"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("total_amount").cast("decimal(28,2)")).alias("revenue"))
        .checkpoint()
    )
    both = pairs.select("start").union(pairs.select("stop")).distinct()
    zones = sorted(row["start"] for row in both.limit(MAX_ZONES + 1).collect())
    if len(zones) > MAX_ZONES:
        raise ValueError(f"more than {MAX_ZONES} zones")
    place = {zone: at for at, zone in enumerate(zones)}
    moves, revenue, trips_from = np.zeros((len(zones), len(zones))), [Fraction(0)] * len(zones), np.zeros(len(zones))
    for row in pairs.toLocalIterator():
        start = place[row["start"]]
        moves[start, place[row["stop"]]] = row["n"]
        revenue[start] += Fraction(row["revenue"])
        trips_from[start] += row["n"]
    means = np.array([float(money) / n if n else 0.0 for money, n in zip(revenue, trips_from)])
    chances = moves / np.maximum(trips_from, 1)[:, None]
    potential = np.linalg.solve(np.eye(len(zones)) - weight * chances, means)
    rows = [
        (zone, int(n), float(mean) if n else None, float(value) if n else 0.0)
        for zone, n, mean, value in zip(zones, trips_from, means, potential)
    ]
    return spark.createDataFrame(rows, "zone_key int, nb_trips bigint, avg_revenue double, potential double")


# Reference SQL: trips under way per hour, counted anew at every start and at every full hour.
TRIPS_IN_PROGRESS_SQL = with_ctes(
    *FACT_TRIPS_CTES,
    "t AS (SELECT epoch_us(pickup_at) AS b, epoch_us(dropoff_at) AS e FROM fact)",
    f"h AS (SELECT unnest(range(b // {_HOUR}, (e - 1) // {_HOUR} + 1)) AS hour, b, e FROM t)",
    f"""a AS (SELECT hour, COUNT(*) FILTER (WHERE b >= hour * {_HOUR}) AS nb_started,
      SUM(least(e, (hour + 1) * {_HOUR}) - greatest(b, hour * {_HOUR})) AS busy FROM h GROUP BY hour)""",
    f"i AS (SELECT DISTINCT b AS at, b // {_HOUR} AS hour FROM t UNION SELECT hour * {_HOUR}, hour FROM a)",
    "c AS (SELECT i.hour, i.at, COUNT(*) AS n FROM i JOIN h ON h.hour = i.hour AND h.b <= i.at AND h.e > i.at GROUP BY ALL)",
    select=f"""SELECT make_timestamp(a.hour * {_HOUR}) AS hour_start, nb_started, MAX(n) AS peak_trips,
  CAST(busy AS DOUBLE) / {_HOUR} AS avg_trips FROM a JOIN c USING (hour) GROUP BY a.hour, nb_started, busy""",
)

# Reference SQL: 180 cabs shared over the known pickup zones.
FLEET_PLACEMENT_SQL = with_ctes(
    *FACT_TRIPS_CTES,
    *DIMENSION_CTES,
    """d AS (SELECT pickup_hour, is_weekend, zone_key, zone_name, COUNT(*) AS t FROM fact
      JOIN dim_zone ON zone_key = pickup_zone_key AND NOT is_unknown_zone GROUP BY ALL)""",
    "s AS (SELECT *, SUM(t) OVER p AS total FROM d WINDOW p AS (PARTITION BY pickup_hour, is_weekend))",
    """r AS (SELECT *, 180 * t // total AS whole, ROW_NUMBER() OVER (PARTITION BY pickup_hour, is_weekend
      ORDER BY 180 * t % total DESC, zone_key) AS turn FROM s)""",
    "g AS (SELECT *, whole + CASE WHEN turn <= 180 - SUM(whole) OVER (PARTITION BY pickup_hour, is_weekend) THEN 1 ELSE 0 END AS cabs FROM r)",
    select="""SELECT pickup_hour, is_weekend, zone_key, zone_name, t AS nb_trips, CAST(cabs AS INTEGER) AS nb_cabs FROM g WHERE cabs > 0""",
)

# Reference SQL: every zone and day of January to March 2025 beside its weekday's median.
UNUSUAL_DEMAND_DAYS_SQL = with_ctes(
    *FACT_TRIPS_CTES,
    "days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d))",
    "f AS (SELECT * FROM fact WHERE pickup_zone_key IS NOT NULL AND pickup_date IN (SELECT day FROM days))",
    """g AS (SELECT z.pickup_zone_key, day AS pickup_date, COUNT(f.pickup_date) AS nb_trips
      FROM (SELECT DISTINCT pickup_zone_key FROM f) z CROSS JOIN days
      LEFT JOIN f ON f.pickup_zone_key = z.pickup_zone_key AND f.pickup_date = day GROUP BY ALL)""",
    "m AS (SELECT *, MEDIAN(nb_trips) OVER (PARTITION BY pickup_zone_key, isodow(pickup_date)) AS typical_trips FROM g)",
    select="""SELECT pickup_zone_key, pickup_date, nb_trips, typical_trips, nb_trips - typical_trips AS difference,
  nb_trips / NULLIF(typical_trips, 0) AS ratio FROM m""",
)
