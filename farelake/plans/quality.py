"""Quality gates and audits.

Gates return one row per month (or scope) with a ``passed`` column; callers
treat NULL as failure.  Audits profile RAW tables and the rule set.  Every
one is a single aggregate pass over its input, reshaped with ``stack`` when
one measured row must become several output rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.config import DEFAULT_CONFIG, RunConfig, month_file_name
from farelake.functions.dates import month_from_file_name
from farelake.functions.money import pct
from farelake.operators.rules import rule_is_true
from farelake.plans.dimensions import inline_table
from farelake.plans.flagging import FLAGGED_TRIPS_CTES, REJECTION_REASONS, rejection_rules, rule_conditions_sql
from farelake.plans.marts import MART_DATA_QUALITY_SQL, MART_ZONE_HOURLY_DEMAND_SQL
from farelake.plans.facts import FACT_TRIPS_CTES
from farelake.plans.sqltext import pct as pct_sql
from farelake.plans.staging import STAGED_TRIPS_CTE
from farelake.schemas import RAW_TRIPS

RAW_TRIPS_TABLE = "RAW.YELLOW_TRIPDATA"


def month_spine(spark: SparkSession, months: Sequence[dt.date], name: str = "month") -> DataFrame:
    """One row per listed month."""
    return inline_table(spark, [(m,) for m in months], T.StructType([T.StructField(name, T.DateType(), True)]))


def _lit_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def gate_month_loaded(spark: SparkSession, raw: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Per month, whether RAW holds a row from the month's exact file name."""
    names = [month_file_name(m) for m in months]
    spine = inline_table(
        spark,
        [(m, n) for m, n in zip(months, names)],
        T.StructType([T.StructField("month", T.DateType(), True), T.StructField("file_name", T.StringType(), True)]),
    )
    present = raw.where(F.col("_source_file").isin(*names)).groupBy("_source_file").agg(F.count(F.lit(1)).alias("_n"))
    joined = spine.join(present, spine["file_name"] == present["_source_file"], "left")
    return joined.select("month", "file_name", F.coalesce(F.col("_n") > 0, F.lit(False)).alias("passed"))


def gate_reject_rate(
    spark: SparkSession, flagged: DataFrame, months: Sequence[dt.date], max_pct: float = DEFAULT_CONFIG.max_rejected_pct
) -> DataFrame:
    """Per month, the rejected share of flagged rows and whether it is strictly below the limit."""
    counts = (
        flagged.where(F.col("source_file_month").isin(*months))
        .groupBy("source_file_month")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("rejection_reason").isNotNull()).alias("_rej"))
    )
    spine = month_spine(spark, months)
    joined = spine.join(counts, spine["month"] == counts["source_file_month"], "left")
    nb_rows = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    nb_rej = F.coalesce(F.col("_rej"), F.lit(0).cast("long"))
    rejected_pct = pct(nb_rej, F.nullif(nb_rows, F.lit(0)))
    out = joined.select("month", nb_rows.alias("nb_rows"), nb_rej.alias("nb_rejected"), rejected_pct.alias("rejected_pct"))
    return out.select("*", (F.col("rejected_pct") < F.lit(float(max_pct))).alias("passed"))


def gate_unique_trip_key(spark: SparkSession, fact: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Rows against distinct trip keys, over the whole fact and per listed month."""
    per_month = (
        fact.where(F.col("source_file_month").isin(*months))
        .groupBy("source_file_month")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("trip_sk").alias("_k"))
    )
    spine = month_spine(spark, months)
    months_out = spine.join(per_month, spine["month"] == per_month["source_file_month"], "left").select(
        F.date_format("month", "yyyy-MM-dd").alias("scope"),
        F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("nb_rows"),
        F.coalesce(F.col("_k"), F.lit(0).cast("long")).alias("nb_keys"),
    )
    overall = fact.agg(F.count(F.lit(1)).alias("nb_rows"), F.count_distinct("trip_sk").alias("nb_keys")).select(
        F.lit("all").alias("scope"), "nb_rows", "nb_keys"
    )
    both = overall.unionByName(months_out)
    return both.select("*", (F.col("nb_rows") == F.col("nb_keys")).alias("passed"))


def rule_hit_counts(
    spark: SparkSession, staged: DataFrame, months: Sequence[dt.date], config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per month, all staged rows and the rows meeting each rule on its own."""
    rules = rejection_rules(config)
    counts = (
        staged.where(F.col("source_file_month").isin(*months))
        .groupBy("source_file_month")
        .agg(F.count(F.lit(1)).alias("nb_rows"), *[F.count_if(rule_is_true(c)).alias(n) for n, c in rules])
    )
    spine = month_spine(spark, months)
    joined = spine.join(counts, spine["month"] == counts["source_file_month"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "month",
        F.coalesce(F.col("nb_rows"), zero).alias("nb_rows"),
        *[F.coalesce(F.col(n), zero).alias(n) for n, _ in rules],
    )


def rule_overlap_matrix(staged: DataFrame, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows where both rules of each ordered pair (diagonal included) hold."""
    rules = rejection_rules(config)
    named = staged.where(F.col("source_file_month").isNotNull())
    aggs, pairs = [], []
    for i, (a, ca) in enumerate(rules):
        for b, cb in rules[i:]:
            alias = f"_{a}__{b}"
            aggs.append(F.count_if(rule_is_true(ca) & rule_is_true(cb)).alias(alias))
            pairs.append((a, b, alias))
    stack = "stack({}, {}) AS (rule_a, rule_b, nb_rows)".format(
        len(pairs), ", ".join(f"'{a}', '{b}', {alias}" for a, b, alias in pairs)
    )
    return named.agg(*aggs).select(F.expr(stack))


def file_quality(quality_mart: DataFrame, source_file: str) -> DataFrame:
    """One file's statuses from the quality mart, in binary text order."""
    rows = quality_mart.where(F.col("source_file") == F.lit(source_file))
    w = Window.orderBy(F.col("status").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "status", "nb_rows", "pct_of_file")


def compare_rule_counts(
    spark: SparkSession,
    staged: DataFrame,
    flagged: DataFrame,
    months: Sequence[dt.date],
    config: RunConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Each rule's independent hits beside its exclusive first-match count, per month."""
    hits = rule_hit_counts(spark, staged, months, config)
    stack = "stack({}, {}) AS (reason, independent_count)".format(
        len(REJECTION_REASONS), ", ".join(f"'{r}', {r}" for r in REJECTION_REASONS)
    )
    independent = hits.select("month", F.expr(stack))
    exclusive = (
        flagged.where(F.col("source_file_month").isin(*months) & F.col("rejection_reason").isNotNull())
        .groupBy(F.col("source_file_month").alias("_m"), F.col("rejection_reason").alias("_r"))
        .agg(F.count(F.lit(1)).alias("_x"))
    )
    joined = independent.join(
        exclusive, (independent["month"] == exclusive["_m"]) & (independent["reason"] == exclusive["_r"]), "left"
    )
    excl = F.coalesce(F.col("_x"), F.lit(0).cast("long"))
    return joined.select(
        "month",
        "reason",
        "independent_count",
        excl.alias("exclusive_count"),
        (F.col("independent_count") - excl).alias("overlap"),
    )


def file_inventory(raw: DataFrame) -> DataFrame:
    """Row count and first and last load time of each file in RAW."""
    return raw.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def load_history(
    ledger: DataFrame,
    table_name: str,
    pattern: str,
    as_of: dt.datetime | None = None,
    days: int = 14,
) -> DataFrame:
    """Recent load attempts of files whose whole name matches ``pattern``, newest first.

    ``as_of`` defaults to the current local time.
    """
    as_of_lit, start_lit = _period(as_of, days)
    kept = ledger.where(
        (F.col("table_name") == F.lit(table_name))
        & (F.col("last_load_time") >= start_lit)
        & (F.col("last_load_time") <= as_of_lit)
        & F.col("file_name").rlike(f"^(?:{pattern})$")
    )
    w = Window.orderBy(F.col("last_load_time").desc(), F.col("file_name").asc())
    return kept.select(
        F.row_number().over(w).cast("int").alias("position"),
        "file_name",
        "last_load_time",
        "status",
        "row_count",
        "row_parsed",
        "error_count",
    )


def _non_whole(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.floor(F.col(c)))


def check_raw_contract(raw: DataFrame, zones: DataFrame, expected_zones: int = 265) -> DataFrame:
    """Five contract checks of the RAW tables, each with its measured value."""
    expected = {n.lower() for n in RAW_TRIPS.fieldNames()}
    actual = {n.lower() for n in raw.columns}
    unmatched = len(expected ^ actual)
    names_row = raw.sparkSession.range(1).select(
        F.lit("trip_columns").alias("check_name"),
        F.lit(unmatched == 0).alias("passed"),
        F.lit(str(unmatched)).alias("observed"),
    )
    trip_stats = raw.agg(
        F.count_if(F.col("_source_file").isNull() | F.col("_loaded_at").isNull()).alias("_null_lineage"),
        (F.count_if(_non_whole("fare_amount")) + F.count_if(_non_whole("total_amount"))).alias("_non_whole"),
    ).select(
        F.expr(
            "stack(2, 'lineage_filled', _null_lineage = 0, CAST(_null_lineage AS STRING),"
            " 'decimals_kept', _non_whole > 0, CAST(_non_whole AS STRING)) AS (check_name, passed, observed)"
        )
    )
    zone_stats = zones.agg(
        F.count(F.lit(1)).alias("_n"),
        (F.count_if(F.col("locationid").isNull()) + F.count("locationid") - F.count_distinct("locationid")).alias("_bad"),
    ).select(
        F.expr(
            f"stack(2, 'zone_count', _n = {int(expected_zones)}, CAST(_n AS STRING),"
            " 'zone_unique', _bad = 0, CAST(_bad AS STRING)) AS (check_name, passed, observed)"
        )
    )
    return names_row.unionByName(trip_stats).unionByName(zone_stats)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, column count, and per column its stored name, type and NULL count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_nulls_{i}") for i, f in enumerate(fields)
    ]
    stack = "stack({}, {}) AS (position, column_name, data_type, nb_nulls)".format(
        len(fields),
        ", ".join(
            f"{i + 1}, {_lit_str(f.name)}, {_lit_str(f.dataType.simpleString().lower())}, _nulls_{i}"
            for i, f in enumerate(fields)
        ),
    )
    return df.agg(*aggs).select(
        F.lit(table_name).alias("table_name"),
        F.expr(stack),
        F.col("_rows").alias("nb_rows"),
        F.lit(len(fields)).cast("int").alias("nb_columns"),
    ).select(
        "table_name",
        F.col("position").cast("int").alias("position"),
        "column_name",
        "data_type",
        "nb_rows",
        "nb_nulls",
        "nb_columns",
    )


def profile_source(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`profile_table` for several named tables, stacked."""
    out = None
    for name, df in tables.items():
        part = profile_table(df, name)
        out = part if out is None else out.unionByName(part)
    return out


CODE_COLUMNS = ["vendorid", "ratecodeid", "payment_type", "store_and_fwd_flag"]


def code_domains(raw: DataFrame, cols: Sequence[str] = CODE_COLUMNS) -> DataFrame:
    """Observed values of each code column, NULL included, with row counts."""
    stack = "stack({}, {}) AS (column_name, value)".format(
        len(cols), ", ".join(f"'{c}', CAST({c} AS STRING)" for c in cols)
    )
    return raw.select(F.expr(stack)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("nb_rows"))


def profile_anomalies(raw: DataFrame) -> DataFrame:
    """Per monthly file, pickups outside its month, negative totals and negative durations."""
    file_month = month_from_file_name("_source_file")
    dated = raw.select(
        "_source_file",
        file_month.alias("file_month"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "total_amount",
    ).where(F.col("file_month").isNotNull())
    pickup = F.col("tpep_pickup_datetime")
    outside = (pickup < F.col("file_month").cast("timestamp_ntz")) | (
        pickup >= F.add_months("file_month", 1).cast("timestamp_ntz")
    )
    return dated.groupBy(F.col("_source_file").alias("source_file"), "file_month").agg(
        F.count_if(outside).alias("nb_outside_month"),
        F.min(F.when(outside, pickup)).alias("min_outside_pickup"),
        F.max(F.when(outside, pickup)).alias("max_outside_pickup"),
        F.count_if(F.col("total_amount") < 0).alias("nb_negative_total"),
        F.min("total_amount").alias("min_total"),
        F.count_if(F.col("tpep_dropoff_datetime") < pickup).alias("nb_negative_duration"),
    )


def _period(as_of: dt.datetime | None, days: int) -> tuple[Column, Column]:
    """The end (``as_of``, default now) and the start of a trailing period, as wall-clock literals."""
    if as_of is None:
        hi = F.localtimestamp()
        return hi, F.timestamp_add("DAY", F.lit(-int(days)), hi)
    start = as_of - dt.timedelta(days=days)
    hi = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return hi, F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def usage_rollup(
    metering: DataFrame, warehouse: str, as_of: dt.datetime | None = None, days: int = 365
) -> DataFrame:
    """Credits of one warehouse over ``[as_of - days, as_of)``; no row if none qualifies.

    ``as_of`` defaults to the current local time.
    """
    hi, lo = _period(as_of, days)
    kept = metering.where(
        (F.col("warehouse_name") == F.lit(warehouse)) & (F.col("start_time") >= lo) & (F.col("start_time") < hi)
    )
    return kept.groupBy("warehouse_name").agg(
        F.min("start_time").alias("first_metered_hour"),
        F.max("end_time").alias("last_metered_hour"),
        F.sum("credits_used").alias("total_credits"),
        F.sum("credits_used_compute").alias("compute_credits"),
        F.sum("credits_used_cloud_services").alias("cloud_services_credits"),
    )


def reconcile_volumes(counts: dict[str, DataFrame], expected: dict[str, int | None]) -> DataFrame:
    """Row counts of named tables beside caller-supplied expected counts."""
    out = None
    for name, df in counts.items():
        exp = expected.get(name)
        part = df.agg(F.count(F.lit(1)).alias("nb_rows")).select(
            F.lit(name).alias("table_name"), "nb_rows", F.lit(exp).cast("long").alias("expected_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the gates and audits, with the default
# parameters: months 2025-01 to 2025-03 (gates add 2025-04), 180 minutes,
# 100 miles, 10 percent.
# ---------------------------------------------------------------------------

_MONTHS3 = "(VALUES (DATE '2025-01-01'), (DATE '2025-02-01'), (DATE '2025-03-01')) m(month)"
_MONTHS4 = "(VALUES (DATE '2025-01-01'), (DATE '2025-02-01'), (DATE '2025-03-01'), (DATE '2025-04-01')) m(month)"
_RULES_SQL = rule_conditions_sql(DEFAULT_CONFIG)

# Reference SQL: month gate.
GATE_MONTH_LOADED_SQL = f"""SELECT month, 'yellow_tripdata_' || strftime(month, '%Y-%m') || '.parquet' AS file_name,
  EXISTS (SELECT 1 FROM taxi_trips t WHERE t._source_file = 'yellow_tripdata_' || strftime(month, '%Y-%m') || '.parquet')
    AS passed
FROM {_MONTHS4}"""

# Reference SQL: reject-rate gate.
GATE_REJECT_RATE_SQL = ("WITH " + ",\n".join(FLAGGED_TRIPS_CTES) + f""",
c AS (SELECT source_file_month, COUNT(*) AS n, COUNT(rejection_reason) AS r FROM flagged GROUP BY 1)
SELECT month, COALESCE(n, 0) AS nb_rows, COALESCE(r, 0) AS nb_rejected,
  {pct_sql("COALESCE(r, 0)", "COALESCE(n, 0)")} AS rejected_pct,
  {pct_sql("COALESCE(r, 0)", "COALESCE(n, 0)")} < 10.0 AS passed
FROM {_MONTHS4} LEFT JOIN c ON m.month = c.source_file_month""")

# Reference SQL: unique-key gate.
GATE_UNIQUE_TRIP_KEY_SQL = ("WITH " + ",\n".join(FACT_TRIPS_CTES) + f"""
SELECT 'all' AS scope, COUNT(*) AS nb_rows, COUNT(DISTINCT trip_sk) AS nb_keys, COUNT(*) = COUNT(DISTINCT trip_sk) AS passed
FROM fact
UNION ALL
SELECT strftime(month, '%Y-%m-%d'), COUNT(trip_sk), COUNT(DISTINCT trip_sk), COUNT(trip_sk) = COUNT(DISTINCT trip_sk)
FROM {_MONTHS4} LEFT JOIN fact ON fact.source_file_month = m.month GROUP BY month""")

_hit_cols = ",\n  ".join(f"COUNT(*) FILTER (WHERE {cond}) AS {name}" for name, cond in _RULES_SQL)
_RULE_HITS_CTE = f"""hits AS (
  SELECT source_file_month, COUNT(*) AS nb_rows,
  {_hit_cols}
  FROM staged GROUP BY source_file_month
)"""
# Reference SQL: independent rule hits per month.
RULE_HIT_COUNTS_SQL = ("WITH " + STAGED_TRIPS_CTE + ",\n" + _RULE_HITS_CTE + "\nSELECT month, COALESCE(nb_rows, 0) AS nb_rows, "
    + ", ".join(f"COALESCE({n}, 0) AS {n}" for n, _ in _RULES_SQL)
    + f"\nFROM {_MONTHS3} LEFT JOIN hits ON hits.source_file_month = m.month")

_pairs = []
for _i, (_a, _ca) in enumerate(_RULES_SQL):
    for _b, _cb in _RULES_SQL[_i:]:
        _pairs.append(f"SELECT '{_a}' AS rule_a, '{_b}' AS rule_b, COUNT(*) FILTER (WHERE ({_ca}) AND ({_cb})) AS nb_rows "
                      "FROM staged WHERE source_file_month IS NOT NULL")
# Reference SQL: pairwise rule overlaps.
RULE_OVERLAP_MATRIX_SQL = "WITH " + STAGED_TRIPS_CTE + "\n" + "\nUNION ALL\n".join(_pairs)

# Reference SQL: one file's statuses.
FILE_QUALITY_SQL = ("WITH q AS (" + MART_DATA_QUALITY_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY status COLLATE "C") AS INTEGER) AS position, status, nb_rows, pct_of_file
FROM q WHERE source_file = 'yellow_tripdata_2025-01.parquet'""")

_unpivot = "\nUNION ALL\n".join(f"SELECT month, '{n}' AS reason, {n} AS independent_count FROM h" for n, _ in _RULES_SQL)
# Reference SQL: independent beside exclusive counts.
COMPARE_RULE_COUNTS_SQL = ("WITH " + ",\n".join(FLAGGED_TRIPS_CTES) + ",\n" + _RULE_HITS_CTE + f""",
h AS (SELECT month, {", ".join(f"COALESCE({n}, 0) AS {n}" for n, _ in _RULES_SQL)}
      FROM {_MONTHS3} LEFT JOIN hits ON hits.source_file_month = m.month),
i AS ({_unpivot}),
x AS (SELECT source_file_month, rejection_reason, COUNT(*) AS n FROM flagged WHERE rejection_reason IS NOT NULL GROUP BY ALL)
SELECT month, reason, independent_count, COALESCE(n, 0) AS exclusive_count, independent_count - COALESCE(n, 0) AS overlap
FROM i LEFT JOIN x ON x.source_file_month = i.month AND x.rejection_reason = i.reason""")

# Reference SQL: RAW file inventory.
FILE_INVENTORY_SQL = """SELECT _source_file AS source_file, COUNT(*) AS nb_rows, MIN(_loaded_at) AS first_loaded_at,
  MAX(_loaded_at) AS last_loaded_at FROM taxi_trips GROUP BY 1"""

# Reference SQL: recent loads of the three monthly files.
LOAD_HISTORY_SQL = r"""SELECT CAST(row_number() OVER (ORDER BY last_load_time DESC, file_name) AS INTEGER) AS position,
  file_name, last_load_time, status, row_count, row_parsed, error_count
FROM load_ledger
WHERE table_name = 'RAW.YELLOW_TRIPDATA'
  AND last_load_time >= TIMESTAMP '2025-04-22 00:00:00' - INTERVAL 14 DAY
  AND last_load_time <= TIMESTAMP '2025-04-22 00:00:00'
  AND regexp_full_match(file_name, '.*yellow_tripdata_2025-0[123][.]parquet')"""

# Reference SQL: per-file anomaly profile.
PROFILE_ANOMALIES_SQL = """WITH d AS (
  SELECT *, CAST(try_strptime(NULLIF(regexp_extract(_source_file, '[0-9]{4}-[0-9]{2}'), '') || '-01', '%Y-%m-%d') AS DATE)
    AS file_month FROM taxi_trips
), o AS (
  SELECT *, (tpep_pickup_datetime < file_month OR tpep_pickup_datetime >= file_month + INTERVAL 1 MONTH) AS outside FROM d
  WHERE file_month IS NOT NULL
)
SELECT _source_file AS source_file, file_month, COUNT(*) FILTER (WHERE outside) AS nb_outside_month,
  MIN(tpep_pickup_datetime) FILTER (WHERE outside) AS min_outside_pickup,
  MAX(tpep_pickup_datetime) FILTER (WHERE outside) AS max_outside_pickup,
  COUNT(*) FILTER (WHERE total_amount < 0) AS nb_negative_total, MIN(total_amount) AS min_total,
  COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS nb_negative_duration
FROM o GROUP BY 1, 2"""

# Reference SQL: trailing-year credit use of one warehouse.
USAGE_ROLLUP_SQL = """SELECT warehouse_name, MIN(start_time) AS first_metered_hour, MAX(end_time) AS last_metered_hour,
  SUM(credits_used) AS total_credits, SUM(credits_used_compute) AS compute_credits,
  SUM(credits_used_cloud_services) AS cloud_services_credits
FROM warehouse_metering
WHERE warehouse_name = 'TRIPS_WH' AND start_time >= TIMESTAMP '2025-04-22 00:00:00' - INTERVAL 365 DAY
  AND start_time < TIMESTAMP '2025-04-22 00:00:00'
GROUP BY warehouse_name"""

# Reference SQL: observed code values.
CODE_DOMAINS_SQL = """SELECT 'vendorid' AS column_name, CAST(vendorid AS VARCHAR) AS value, COUNT(*) AS nb_rows FROM taxi_trips GROUP BY 2
UNION ALL SELECT 'ratecodeid', CAST(ratecodeid AS VARCHAR), COUNT(*) FROM taxi_trips GROUP BY 2
UNION ALL SELECT 'payment_type', CAST(payment_type AS VARCHAR), COUNT(*) FROM taxi_trips GROUP BY 2
UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag, COUNT(*) FROM taxi_trips GROUP BY 2"""

def _count_of(sql: str) -> str:
    return f"(SELECT COUNT(*) FROM ({sql}))"


# Reference SQL: main table volumes beside expected counts.
RECONCILE_VOLUMES_SQL = ("WITH " + ",\n".join(FACT_TRIPS_CTES) + f"""
SELECT 'raw_trips' AS table_name, (SELECT COUNT(*) FROM taxi_trips) AS nb_rows, CAST(NULL AS BIGINT) AS expected_rows
UNION ALL SELECT 'raw_zones', (SELECT COUNT(*) FROM zone_lookup), 265
UNION ALL SELECT 'flagged', (SELECT COUNT(*) FROM flagged), NULL
UNION ALL SELECT 'fact', (SELECT COUNT(*) FROM fact), NULL
UNION ALL SELECT 'mart_zone_hourly_demand', {_count_of(MART_ZONE_HOURLY_DEMAND_SQL)}, NULL
UNION ALL SELECT 'mart_data_quality', {_count_of(MART_DATA_QUALITY_SQL)}, NULL""")

_RAW_NAMES = ", ".join(f"'{n}'" for n in RAW_TRIPS.fieldNames())
# Reference SQL: the five RAW contract checks.
CHECK_RAW_CONTRACT_SQL = f"""WITH names AS (
  SELECT COUNT(*) AS bad FROM (SELECT lower(column_name) AS c FROM (DESCRIBE taxi_trips)) a
  FULL JOIN (SELECT unnest([{_RAW_NAMES}]) AS c) b USING (c) WHERE a.c IS NULL OR b.c IS NULL
), trips AS (
  SELECT COUNT(*) FILTER (WHERE _source_file IS NULL OR _loaded_at IS NULL) AS null_lineage,
         COUNT(*) FILTER (WHERE fare_amount <> floor(fare_amount))
           + COUNT(*) FILTER (WHERE total_amount <> floor(total_amount)) AS non_whole
  FROM taxi_trips
), zones AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE locationid IS NULL) + COUNT(locationid) - COUNT(DISTINCT locationid) AS bad
  FROM zone_lookup
)
SELECT 'trip_columns' AS check_name, bad = 0 AS passed, CAST(bad AS VARCHAR) AS observed FROM names
UNION ALL SELECT 'lineage_filled', null_lineage = 0, CAST(null_lineage AS VARCHAR) FROM trips
UNION ALL SELECT 'decimals_kept', non_whole > 0, CAST(non_whole AS VARCHAR) FROM trips
UNION ALL SELECT 'zone_count', n = 265, CAST(n AS VARCHAR) FROM zones
UNION ALL SELECT 'zone_unique', bad = 0, CAST(bad AS VARCHAR) FROM zones"""
