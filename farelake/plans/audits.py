"""Audits of what was delivered and published: revenue from load to report, refunded trips and silent vendors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.dates import iso_weekday
from farelake.plans.facts import FACT_TRIPS_CTES
from farelake.plans.flagging import FLAGGED_TRIPS_CTES, REJECTION_REASONS
from farelake.plans.sqltext import with_ctes, xsum
from farelake.schemas import MONTH_COLUMN, TRIP_KEY

BRIDGE_STEPS = ["loaded", *REJECTION_REASONS, "duplicate", "published"]


def revenue_bridge(flagged: DataFrame) -> DataFrame:
    """Per month, rows and revenue from all loaded rows over every deduction to the published trips.

    Repeated rows of a valid trip share its total, so counting rows per trip
    tells what deduplication removes, whichever row it keeps.  Rejected rows
    need no trip key and meet in one group per month and reason.
    """
    valid = F.col("rejection_reason").isNull()
    trip = [F.when(valid, F.col(name)).alias(f"_{name}") for name in TRIP_KEY]
    money = F.coalesce(F.col("total_amount").cast("decimal(18,2)"), F.lit(0))
    groups = flagged.groupBy(MONTH_COLUMN, "rejection_reason", *trip).agg(F.count(F.lit(1)).alias("_rows"), F.sum(money).alias("_money"))
    rows, amount = F.col("_rows"), F.col("_money")
    once = F.coalesce(F.col("_total_amount").cast("decimal(18,2)"), F.lit(0))
    parts = {"loaded": (F.lit(True), rows, amount), "duplicate": (valid, rows - 1, amount - once), "published": (valid, F.lit(1), once)}
    parts |= {reason: (F.col("rejection_reason") == reason, rows, amount) for reason in REJECTION_REASONS}
    steps = [
        F.struct(
            F.lit(at).alias("position"),
            F.lit(step).alias("step"),
            F.coalesce(F.sum(F.when(parts[step][0], parts[step][1])), F.lit(0)).cast("bigint").alias("nb_rows"),
            F.coalesce(F.sum(F.when(parts[step][0], parts[step][2])), F.lit(0)).cast("double").alias("amount"),
        )
        for at, step in enumerate(BRIDGE_STEPS, 1)
    ]
    return groups.groupBy(MONTH_COLUMN).agg(F.array(*steps).alias("_steps")).select(MONTH_COLUMN, F.inline("_steps"))


def refunded_trips(flagged: DataFrame, fact: DataFrame) -> DataFrame:
    """Published trips that a refund cancels, with the number of refund rows.

    A refund has a negative total and otherwise the trip's key with fare and
    total negated.  With the signs turned back, trips and their refunds fall
    into one group, so no join is needed; NULL equals NULL, and zero minus zero.
    """
    back = [(-F.col(name)).alias(name) if name in ("fare_amount", "total_amount") else F.col(name) for name in TRIP_KEY]
    refunds = flagged.where("total_amount < 0").select(*back, F.lit(None).cast("date").alias(MONTH_COLUMN), F.lit(1).alias("_refund"))
    both = fact.select(*TRIP_KEY, MONTH_COLUMN, F.lit(0).alias("_refund")).union(refunds)
    trips = both.groupBy(*TRIP_KEY).agg(F.max(MONTH_COLUMN).alias(MONTH_COLUMN), F.sum("_refund").alias("nb_refunds"))
    return trips.where(F.col(MONTH_COLUMN).isNotNull() & (F.col("nb_refunds") > 0))


def vendor_feed_gaps(flagged: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Unbroken runs of hours from ``first`` to before ``end`` without a row of a vendor, and the rows usual then.

    Usual is the vendor's mean per hour over all hours of the range with the
    same weekday and hour of day.  Rows are counted per vendor and hour first;
    what follows holds one row per vendor and hour of the range.
    """
    start, stop = (F.lit(day).cast("timestamp_ntz") for day in (first, end))
    hour = F.date_trunc("hour", "pickup_at").cast("timestamp_ntz").alias("hour")
    rows = flagged.where(F.col("vendor_key").isNotNull() & (F.col("pickup_at") >= start) & (F.col("pickup_at") < stop))
    counts = rows.groupBy("vendor_key", hour).agg(F.count(F.lit(1)).alias("_rows"))
    number = F.explode(F.sequence(F.lit(0), F.lit((end - first).days * 24 - 1))).alias("_number")
    grid = counts.select("vendor_key").distinct().select("vendor_key", number).withColumn("hour", F.timestamp_add("HOUR", F.col("_number"), start))
    filled = grid.join(counts, ["vendor_key", "hour"], "left").withColumn("_rows", F.coalesce("_rows", F.lit(0)))
    usual = F.avg("_rows").over(Window.partitionBy("vendor_key", iso_weekday("hour"), F.hour("hour")))
    silent = filled.withColumn("_usual", usual).where("_rows = 0")
    run = F.col("_number") - F.row_number().over(Window.partitionBy("vendor_key").orderBy("_number"))
    gaps = silent.withColumn("_run", run).groupBy("vendor_key", "_run")
    return gaps.agg(
        F.min("hour").alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(1), F.max("hour")).alias("gap_end"),
        F.count(F.lit(1)).alias("nb_hours"),
        F.sum("_usual").alias("usual_rows"),
    ).drop("_run")


_STEP_LIST = ", ".join(f"({at}, '{step}')" for at, step in enumerate(BRIDGE_STEPS, 1))

# Reference SQL: the bridge from the flagged, enriched and fact tables themselves.
REVENUE_BRIDGE_SQL = with_ctes(
    *FACT_TRIPS_CTES,
    f"steps AS (SELECT * FROM (VALUES {_STEP_LIST}) t(position, step))",
    f"""parts AS (
      SELECT source_file_month, 'loaded' AS step, total_amount FROM flagged
      UNION ALL SELECT source_file_month, rejection_reason, total_amount FROM flagged WHERE rejection_reason IS NOT NULL
      UNION ALL SELECT source_file_month, 'duplicate', total_amount FROM valid_ranked WHERE rn > 1
      UNION ALL SELECT source_file_month, 'published', total_amount FROM fact)""",
    f"sums AS (SELECT source_file_month, step, COUNT(*) AS n, {xsum('total_amount')} AS amount FROM parts GROUP BY ALL)",
    select="""SELECT m.source_file_month, s.position, s.step, COALESCE(n, 0) AS nb_rows, COALESCE(amount, 0.0) AS amount
FROM (SELECT DISTINCT source_file_month FROM flagged) m CROSS JOIN steps s
LEFT JOIN sums ON sums.source_file_month = m.source_file_month AND sums.step = s.step""",
)

# Reference SQL: hours of January to March 2025 in which a vendor has no row, joined to runs.
VENDOR_FEED_GAPS_SQL = with_ctes(
    *FLAGGED_TRIPS_CTES,
    "hours AS (SELECT h FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 HOUR) t(h))",
    """g AS (SELECT v.vendor_key, h, COUNT(f.pickup_at) AS n FROM (SELECT DISTINCT vendor_key FROM flagged
      WHERE vendor_key IS NOT NULL AND pickup_at >= '2025-01-01' AND pickup_at < '2025-04-01') v CROSS JOIN hours
      LEFT JOIN flagged f ON f.vendor_key = v.vendor_key AND date_trunc('hour', f.pickup_at) = h GROUP BY ALL)""",
    "u AS (SELECT *, AVG(n) OVER (PARTITION BY vendor_key, isodow(h), hour(h)) AS usual FROM g)",
    "r AS (SELECT *, h - INTERVAL 1 HOUR * ROW_NUMBER() OVER (PARTITION BY vendor_key ORDER BY h) AS run FROM u WHERE n = 0)",
    select="""SELECT vendor_key, MIN(h) AS gap_start, MAX(h) + INTERVAL 1 HOUR AS gap_end, COUNT(*) AS nb_hours, SUM(usual) AS usual_rows
FROM r GROUP BY vendor_key, run""",
)
