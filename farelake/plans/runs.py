"""Monthly runs, backfills and rebuilds over a stored :class:`Warehouse`.

A monthly run takes one month from its file to the marts: load the file once,
gate that RAW holds it, flag the month (setting its rejected rows apart in the
quarantine table) and gate its reject rate, deduplicate
and build the fact, gate key uniqueness, then rebuild the dimensions and
marts.  Each gate runs after the table it checks is written and stops the
month when it fails, so later tables keep their previous contents.

Gate results are one-row aggregates; only those rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.config import DEFAULT_CONFIG, RunConfig, month_file_name
from farelake.functions.dates import month_from_file_name
from farelake.plans import dimensions, enrichment, facts, flagging, marts, quality, reports, staging
from farelake.plans.loading import load_new_files
from farelake.schemas import MONTH_COLUMN
from farelake.sources.store import TABLES, Warehouse

DIMENSIONS_AND_MARTS = [
    "dim_date",
    "dim_zone",
    "dim_payment_type",
    "dim_rate_code",
    "dim_vendor",
    "mart_daily_revenue",
    "mart_zone_hourly_demand",
    "mart_data_quality",
]

MONTH_RUN_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("month_loaded", T.BooleanType()),
        T.StructField("flagged_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("rejected_pct", T.DoubleType()),
        T.StructField("reject_gate_passed", T.BooleanType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("unique_gate_passed", T.BooleanType()),
        T.StructField("marts_rebuilt", T.BooleanType()),
    ]
)

BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("flagged_rows", T.LongType()),
        T.StructField("rejected_pct", T.DoubleType()),
        T.StructField("reject_gate_passed", T.BooleanType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("published", T.BooleanType()),
    ]
)


def raw_month(raw: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """RAW rows whose file name yields one of ``months``.

    On a RAW table partitioned by file name this is a partition filter.
    """
    return raw.where(month_from_file_name("_source_file").isin(*months))


def rebuild_dimensions_and_marts(
    wh: Warehouse, raw_zones: DataFrame | None = None, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Overwrite the five dimensions and three marts from the stored flagged and fact tables.

    Returns each rebuilt table's row count.
    """
    spark = wh.spark
    zones_src = raw_zones if raw_zones is not None else wh.read("raw_zones")
    dim_zone = dimensions.dim_zone(staging.stage_zones(zones_src))
    built = {
        "dim_date": dimensions.dim_date(spark, config),
        "dim_zone": dim_zone,
        "dim_payment_type": dimensions.dim_payment_type(spark),
        "dim_rate_code": dimensions.dim_rate_code(spark),
        "dim_vendor": dimensions.dim_vendor(spark),
    }
    for name, df in built.items():
        wh.replace_table(df, name)
    fact = wh.read("fact")
    mart_inputs = {
        "mart_daily_revenue": marts.mart_daily_revenue(fact, wh.read("dim_date"), wh.read("dim_payment_type")),
        "mart_zone_hourly_demand": marts.mart_zone_hourly_demand(fact, wh.read("dim_zone")),
        "mart_data_quality": marts.mart_data_quality(wh.read("flagged")),
    }
    for name, df in mart_inputs.items():
        wh.replace_table(df, name)
    return table_counts(wh, DIMENSIONS_AND_MARTS)


def table_counts(wh: Warehouse, names: Sequence[str]) -> DataFrame:
    """Row count of each named stored table, one row per table."""
    out = None
    for name in names:
        part = wh.read(name).agg(F.count(F.lit(1)).alias("nb_rows")).select(F.lit(name).alias("table_name"), "nb_rows")
        out = part if out is None else out.unionByName(part)
    return out


def _first_row(df: DataFrame) -> dict:
    row = df.first()
    return row.asDict() if row is not None else {}


def process_month(
    wh: Warehouse,
    month: dt.date,
    config: RunConfig = DEFAULT_CONFIG,
    landing_folder: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> dict:
    """Run one month end to end; returns the month's report as a dict."""
    spark = wh.spark
    wh.ensure_tables()
    file_name = month_file_name(month)
    report = {
        "month": month,
        "file_name": file_name,
        "rows_loaded": 0,
        "month_loaded": False,
        "flagged_rows": 0,
        "rejected_rows": 0,
        "rejected_pct": None,
        "reject_gate_passed": False,
        "fact_rows": 0,
        "unique_gate_passed": False,
        "marts_rebuilt": False,
    }
    if landing_folder is not None:
        loads = load_new_files(wh, [f"{landing_folder.rstrip('/')}/{file_name}"], loaded_at=loaded_at, missing_ok=True)
        report["rows_loaded"] = int(loads[0]["rows_loaded_now"]) if loads else 0

    gate1 = _first_row(quality.gate_month_loaded(spark, wh.read("raw_trips"), [month]))
    report["month_loaded"] = bool(gate1.get("passed"))
    if not report["month_loaded"]:
        return report

    flagged = flagging.flag_trips(staging.stage_trips(raw_month(wh.read("raw_trips"), [month])), config)
    wh.replace_month(flagged, "flagged", month)
    month_flagged = wh.read("flagged").where(F.col(MONTH_COLUMN) == F.lit(month))
    wh.replace_month(reports.rejected_trips(month_flagged), "quarantine", month)

    gate2 = _first_row(quality.gate_reject_rate(spark, month_flagged, [month], config.max_rejected_pct))
    report["flagged_rows"] = int(gate2["nb_rows"])
    report["rejected_rows"] = int(gate2["nb_rejected"])
    report["rejected_pct"] = gate2["rejected_pct"]
    report["reject_gate_passed"] = bool(gate2["passed"])
    if not report["reject_gate_passed"]:
        return report

    wh.replace_month(enrichment.enrich_trips(month_flagged), "enriched", month)
    month_enriched = wh.read("enriched").where(F.col(MONTH_COLUMN) == F.lit(month))
    wh.replace_month(facts.trip_fact(month_enriched), "fact", month)
    month_fact = wh.read("fact").where(F.col(MONTH_COLUMN) == F.lit(month))

    gate3 = _first_row(quality.gate_unique_trip_key(spark, month_fact, [month]).where(F.col("scope") != "all"))
    report["unique_gate_passed"] = bool(gate3["passed"])
    report["fact_rows"] = int(gate3["nb_rows"]) if report["unique_gate_passed"] else 0
    if not report["unique_gate_passed"]:
        return report

    rebuild_dimensions_and_marts(wh, config=config)
    report["marts_rebuilt"] = True
    return report


def monthly_runs(
    wh: Warehouse,
    months: Sequence[dt.date],
    config: RunConfig = DEFAULT_CONFIG,
    landing_folder: str | None = None,
) -> DataFrame:
    """Run each month in order; one report row per month."""
    reports = [process_month(wh, m, config, landing_folder) for m in months]
    return wh.spark.createDataFrame([tuple(r[f.name] for f in MONTH_RUN_SCHEMA.fields) for r in reports], MONTH_RUN_SCHEMA)


def backfill(
    wh: Warehouse,
    raw_trips: DataFrame,
    raw_zones: DataFrame | None = None,
    config: RunConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Process ``[config.start_month, config.end_month)`` in one plan.

    A month passes if RAW holds its exact file and its reject rate, taken for
    all months from one aggregate over the flagged plan, is below the limit.
    Passing months are then written in one job per table,
    failing months keep their old slices, and the marts are rebuilt once.
    """
    spark = wh.spark
    wh.ensure_tables()
    months = config.months()
    flagged = flagging.flag_trips(staging.stage_trips(raw_month(raw_trips, months)), config)
    gate2 = {r["month"]: r.asDict() for r in quality.gate_reject_rate(spark, flagged, months, config.max_rejected_pct).collect()}
    loaded = {r["month"] for r in quality.gate_month_loaded(spark, raw_trips, months).where("passed").collect()}
    passing = [m for m in months if m in loaded and gate2[m]["passed"]]
    fact_rows: dict[dt.date, int] = {}
    unique_ok: dict[dt.date, bool] = {}
    if passing:
        wh.replace_months(flagged, "flagged", passing)
        written_flagged = wh.read("flagged").where(F.col(MONTH_COLUMN).isin(*passing))
        wh.replace_months(reports.rejected_trips(written_flagged), "quarantine", passing)
        wh.replace_months(enrichment.enrich_trips(written_flagged), "enriched", passing)
        written_enriched = wh.read("enriched").where(F.col(MONTH_COLUMN).isin(*passing))
        wh.replace_months(facts.trip_fact(written_enriched), "fact", passing)
        written_fact = wh.read("fact").where(F.col(MONTH_COLUMN).isin(*passing))
        for r in quality.gate_unique_trip_key(spark, written_fact, passing).collect():
            if r["scope"] != "all":
                m = dt.date.fromisoformat(r["scope"])
                fact_rows[m] = int(r["nb_rows"])
                unique_ok[m] = bool(r["passed"])
    rebuild_dimensions_and_marts(wh, raw_zones, config)
    rows = []
    for m in months:
        g = gate2[m]
        passed = bool(g["passed"])
        rows.append(
            (
                m,
                int(g["nb_rows"]),
                g["rejected_pct"],
                passed,
                fact_rows.get(m, 0),
                unique_ok.get(m, False),
            )
        )
    return spark.createDataFrame(rows, BACKFILL_SCHEMA)


def write_all_months(wh: Warehouse, raw_trips: DataFrame, config: RunConfig = DEFAULT_CONFIG) -> None:
    """Rebuild the flagged, enriched and fact tables from every named month in RAW; months RAW lacks are gone."""
    wh.ensure_tables()
    flagged = flagging.flag_trips(staging.stage_trips(raw_trips), config)
    wh.replace_table(flagged, "flagged")
    wh.replace_table(enrichment.enrich_trips(wh.read("flagged")), "enriched")
    wh.replace_table(facts.trip_fact(wh.read("enriched")), "fact")


def new_session_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse at ``root`` with its layers and fixed tables in place."""
    wh = Warehouse(spark, root)
    wh.ensure_tables()
    return wh


def replay_month(
    wh: Warehouse,
    month: dt.date,
    config: RunConfig = DEFAULT_CONFIG,
    landing_folder: str | None = None,
    tables: Sequence[str] = (
        "raw_trips",
        "raw_zones",
        "flagged",
        "enriched",
        "fact",
        "mart_daily_revenue",
        "mart_zone_hourly_demand",
        "mart_data_quality",
    ),
) -> DataFrame:
    """Re-run an already processed month and report every table's row count before and after."""
    before = {r["table_name"]: int(r["nb_rows"]) for r in table_counts(wh, tables).collect()}
    process_month(wh, month, config, landing_folder)
    after = {r["table_name"]: int(r["nb_rows"]) for r in table_counts(wh, tables).collect()}
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("rows_before", T.LongType()),
            T.StructField("rows_after", T.LongType()),
        ]
    )
    return wh.spark.createDataFrame([(t, before[t], after[t]) for t in tables], schema)


def describe_tables(wh: Warehouse, names: Sequence[str]) -> DataFrame:
    """Column name and type of each stored table, one row per column in stored order."""
    rows = []
    for name in names:
        for i, f in enumerate(wh.stored_schema(name).fields):
            rows.append((name, i + 1, f.name, f.dataType.simpleString().lower()))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return wh.spark.createDataFrame(rows, schema)


def publish_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Register the stored tables and the two staging views as temporary SQL views.

    After this, ``spark.sql`` can query every layer by name; the staging
    views stay lazy projections of RAW, so they never go stale.
    """
    names = []
    for name in TABLES:
        if wh.exists(name):
            wh.read(name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
    if wh.exists("raw_trips"):
        staging.stage_trips(wh.read("raw_trips")).createOrReplaceTempView(prefix + "staged_trips")
        names.append(prefix + "staged_trips")
    if wh.exists("raw_zones"):
        staging.stage_zones(wh.read("raw_zones")).createOrReplaceTempView(prefix + "staged_zones")
        names.append(prefix + "staged_zones")
    return names


def _count_of(sql: str) -> str:
    return f"(SELECT COUNT(*) FROM ({sql}))"


# Reference SQL: row counts of the rebuilt dimensions and marts.
REBUILD_DIMENSIONS_AND_MARTS_SQL = f"""
SELECT 'dim_date' AS table_name,
  (SELECT COUNT(*) FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY)) AS nb_rows
UNION ALL SELECT 'dim_zone', {_count_of(dimensions.DIM_ZONE_SQL)}
UNION ALL SELECT 'dim_payment_type', {len(dimensions.PAYMENT_TYPES)}
UNION ALL SELECT 'dim_rate_code', {len(dimensions.RATE_CODES)}
UNION ALL SELECT 'dim_vendor', {len(dimensions.VENDORS)}
UNION ALL SELECT 'mart_daily_revenue', {_count_of(marts.MART_DAILY_REVENUE_SQL)}
UNION ALL SELECT 'mart_zone_hourly_demand', {_count_of(marts.MART_ZONE_HOURLY_DEMAND_SQL)}
UNION ALL SELECT 'mart_data_quality', {_count_of(marts.MART_DATA_QUALITY_SQL)}"""

# Reference SQL: per-month outcome of the backfill of January to March 2025.
BACKFILL_MONTHS_SQL = (
    "WITH "
    + ",\n".join(facts.FACT_TRIPS_CTES)
    + """,
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 MONTH) t(m)),
g AS (
  SELECT month, COUNT(f.source_file_month) AS flagged_rows,
         CAST(COUNT(f.rejection_reason) AS DOUBLE) * 100.0 / NULLIF(CAST(COUNT(f.source_file_month) AS DOUBLE), 0)
           AS rejected_pct
  FROM months LEFT JOIN flagged f ON f.source_file_month = months.month GROUP BY month
),
k AS (
  SELECT month, COUNT(fact.trip_sk) AS n, COUNT(DISTINCT fact.trip_sk) AS d
  FROM months LEFT JOIN fact ON fact.source_file_month = months.month GROUP BY month
)
SELECT g.month, flagged_rows, rejected_pct, COALESCE(rejected_pct < 10.0, false) AS reject_gate_passed,
       CASE WHEN COALESCE(rejected_pct < 10.0, false) THEN n ELSE 0 END AS fact_rows,
       COALESCE(rejected_pct < 10.0, false) AND n = d AS published
FROM g JOIN k ON g.month = k.month"""
)
