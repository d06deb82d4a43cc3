"""Loading files into RAW exactly once, despite schema drift.

Each monthly file is read on its own, because files of different months may
store the same column with different types; it is then bound to the RAW
schema by case-insensitive name.  A file's rows are written as that file's
partition of RAW, so a retried load replaces rather than duplicates, and the
ledger row is appended only after the data write succeeded.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schemas import LOAD_LEDGER, RAW_TRIPS, RAW_ZONES, TRIP_FILE, ZONE_FILE_COLUMNS
from farelake.sources.store import Warehouse

RAW_TRIPS_TABLE = "RAW.YELLOW_TRIPDATA"
RAW_ZONES_TABLE = "RAW.TAXI_ZONE_LOOKUP"
LOADED, FAILED = "Loaded", "Load failed"
ZONE_FILE = T.StructType([T.StructField(name, kind, True) for name, kind in ZONE_FILE_COLUMNS])

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def load_time_now() -> dt.datetime:
    """Wall-clock start of a load, to the microsecond."""
    return dt.datetime.now().replace(tzinfo=None)


def ntz_literal(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that does not pass through any time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def lossless_cast(col: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast ``col`` to ``target``, failing the job rather than losing information.

    Whole doubles become integers; a fractional value bound for an integer
    column raises.  Other conversions use ANSI casts, which raise on
    overflow or unparsable text.
    """
    if isinstance(target, _INTEGRAL) and isinstance(source, _FRACTIONAL):
        whole = col.isNull() | (col == F.floor(col))
        return F.when(whole, col.cast(target)).otherwise(
            F.raise_error(F.concat(F.lit(f"column {name}: value is not whole: "), col.cast("string")))
        )
    return col.cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by case-insensitive name.

    Missing columns become typed NULLs, extra columns are dropped and values
    convert to the target types without loss.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(lossless_cast(F.col(f"`{src}`"), df.schema[src].dataType, f.dataType, f.name).alias(f.name))
    return df.select(*cols)


def with_lineage(df: DataFrame, file_name: str, loaded_at: dt.datetime) -> DataFrame:
    """Add the bare file name and the load time."""
    return df.select("*", F.lit(file_name).alias("_source_file"), ntz_literal(loaded_at).alias("_loaded_at"))


def read_trip_file(spark: SparkSession, path: str, loaded_at: dt.datetime, file_name: str | None = None) -> DataFrame:
    """One monthly file in the RAW schema, with lineage."""
    name = file_name or posixpath.basename(path.rstrip("/"))
    conformed = conform(spark.read.parquet(path), TRIP_FILE)
    return with_lineage(conformed, name, loaded_at).select(*RAW_TRIPS.fieldNames())


def read_trip_files(spark: SparkSession, paths: Sequence[str], loaded_at: dt.datetime) -> DataFrame:
    """Several files, each read with its own schema, then stacked by name."""
    out = None
    for p in paths:
        part = read_trip_file(spark, p, loaded_at)
        out = part if out is None else out.unionByName(part)
    return out


def loaded_file_names(wh: Warehouse, names: Sequence[str], table_name: str = RAW_TRIPS_TABLE) -> set[str]:
    """Which of ``names`` RAW already holds or the ledger lists as loaded."""
    in_raw = {
        r["_source_file"]
        for r in wh.read("raw_trips").where(F.col("_source_file").isin(*names)).select("_source_file").distinct().collect()
    }
    in_ledger = {
        r["file_name"]
        for r in wh.read("load_ledger")
        .where((F.col("table_name") == table_name) & (F.col("status") == LOADED) & F.col("file_name").isin(*names))
        .select("file_name")
        .distinct()
        .collect()
    }
    return in_raw | in_ledger


def ledger_row(spark: SparkSession, table_name: str, file_name: str, at: dt.datetime, rows: int, status: str = LOADED) -> DataFrame:
    """One load attempt; a failed one has no rows and one error."""
    return spark.createDataFrame([(table_name, file_name, status, at, rows, rows, int(status == FAILED))], LOAD_LEDGER)


# Error conditions of a value or column type that RAW cannot take.  Anything
# else, such as a lost executor or a full disk, says nothing about the file.
_BAD_VALUE = re.compile(
    r"value is not whole|CAST_INVALID_INPUT|CAST_OVERFLOW|NUMERIC_VALUE_OUT_OF_RANGE|ARITHMETIC_OVERFLOW|DATATYPE_MISMATCH"
    r"|PARQUET_COLUMN_DATA_TYPE_MISMATCH|CANNOT_PARSE_TIMESTAMP"
)


def load_new_files(
    wh: Warehouse,
    paths: Sequence[str],
    loaded_at: dt.datetime | None = None,
    missing_ok: bool = False,
) -> list[dict]:
    """Append each file that RAW has not taken yet; report rows per file.

    A file whose values cannot be converted fails on its own: none of its rows
    are kept, and the ledger records the failure, so it can be offered again
    once it is repaired.  Every other error is raised.
    """
    spark = wh.spark
    wh.ensure_tables()
    load_at = loaded_at or load_time_now()
    names = [posixpath.basename(p.rstrip("/")) for p in paths]
    already = loaded_file_names(wh, names)
    out = []
    for path, name in zip(paths, names):
        status, rows_now, error = "skipped", 0, None
        if name not in already:
            if missing_ok and not wh.path_exists(path):
                status = "missing"
            else:
                obs = Observation(f"load_{len(out)}")
                df = read_trip_file(spark, path, load_at, name).observe(obs, F.count(F.lit(1)).alias("rows"))
                try:
                    wh.replace_partitions(df, "raw_trips")
                    rows_now = int(obs.get["rows"])
                    wh.append(ledger_row(spark, RAW_TRIPS_TABLE, name, load_at, rows_now), "load_ledger")
                    status = "loaded"
                    already.add(name)
                except PySparkException as err:
                    if not _BAD_VALUE.search(str(err)):
                        raise
                    status, error = "failed", str(err).partition("\n")[0]
                    wh.append(ledger_row(spark, RAW_TRIPS_TABLE, name, load_at, 0, FAILED), "load_ledger")
        out.append({"file_name": name, "rows_loaded_now": rows_now, "status": status, "error": error})
    counts = {
        r["_source_file"]: int(r["n"])
        for r in wh.read("raw_trips")
        .where(F.col("_source_file").isin(*names))
        .groupBy("_source_file")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    for rec in out:
        rec["rows_in_raw"] = counts.get(rec["file_name"], 0)
    return out


LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("rows_loaded_now", T.LongType()),
        T.StructField("rows_in_raw", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def load_report(spark: SparkSession, loads: list[dict]) -> DataFrame:
    """The per-file load results as a DataFrame."""
    return spark.createDataFrame([tuple(r[name] for name in LOAD_REPORT_SCHEMA.names) for r in loads], LOAD_REPORT_SCHEMA)


def load_attempts(wh: Warehouse, attempts: Sequence[Sequence[str]]) -> DataFrame:
    """Offer batches of files one after the other; one row per attempt and file."""
    out = None
    for number, paths in enumerate(attempts, 1):
        report = load_report(wh.spark, load_new_files(wh, paths)).select(
            F.lit(number).alias("attempt"), "file_name", "status", F.col("rows_loaded_now").alias("rows_added"), "rows_in_raw", "error"
        )
        out = report if out is None else out.union(report)
    return out


def reset_raw(wh: Warehouse, table_name: str = RAW_TRIPS_TABLE) -> None:
    """Empty RAW trips and forget its files in the ledger so they can load again.

    Ledger rows of other tables stay.  The kept ledger rows are checkpointed
    to the shared checkpoint folder before the ledger is overwritten, since
    a table cannot be overwritten while it is being read.
    """
    spark = wh.spark
    wh.replace_table(spark.createDataFrame([], RAW_TRIPS), "raw_trips")
    kept = wh.read("load_ledger").where(F.col("table_name") != F.lit(table_name)).checkpoint(eager=True)
    wh.replace_table(kept, "load_ledger")


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone CSV bound to the RAW zone columns by header name, ignoring case.

    Fields are read as text in permissive mode, so a short line gets NULLs
    for its missing fields; spaces and quotes inside fields are kept.
    """
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return conform(raw, ZONE_FILE)


def load_zone_csv(wh: Warehouse, path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append the zone CSV to RAW zones with lineage and record the load, unless RAW has taken that file.

    Returns the file's rows in RAW zones.
    """
    spark = wh.spark
    wh.ensure_tables(["raw_zones", "load_ledger"])
    load_at = loaded_at or load_time_now()
    name = posixpath.basename(path.rstrip("/"))
    held = wh.read("raw_zones").where(F.col("_source_file") == name)
    if not held.isEmpty():
        return held
    obs = Observation("zone_load")
    rows = with_lineage(read_zone_csv(spark, path), name, load_at).observe(obs, F.count(F.lit(1)).alias("rows"))
    wh.append(rows.select(*RAW_ZONES.fieldNames()), "raw_zones")
    wh.append(ledger_row(spark, RAW_ZONES_TABLE, name, load_at, int(obs.get["rows"])), "load_ledger")
    return wh.read("raw_zones").where(F.col("_loaded_at") == ntz_literal(load_at))


def schema_drift(raw_schema: T.StructType, file_schema: T.StructType) -> list[tuple]:
    """Column-by-column comparison of a file's schema with the RAW schema.

    Status is ``missing`` (RAW only), ``extra`` (file only), ``same``,
    ``widened`` (the file holds a narrower integer type) or ``converted``.
    """
    raw_by = {f.name.lower(): f for f in raw_schema.fields}
    file_by = {f.name.lower(): f for f in file_schema.fields}
    order = list(raw_by) + [n for n in file_by if n not in raw_by]
    rank = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
    rows = []
    for n in order:
        r, f = raw_by.get(n), file_by.get(n)
        raw_type = r.dataType.simpleString().lower() if r else None
        file_type = f.dataType.simpleString().lower() if f else None
        if f is None:
            status = "missing"
        elif r is None:
            status = "extra"
        elif r.dataType == f.dataType:
            status = "same"
        elif type(r.dataType) in rank and type(f.dataType) in rank and rank[type(f.dataType)] < rank[type(r.dataType)]:
            status = "widened"
        else:
            status = "converted"
        rows.append((n, f.name if f else None, raw_type, file_type, status))
    return rows


SCHEMA_DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("file_column", T.StringType()),
        T.StructField("raw_type", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_drift_report(raw: DataFrame, incoming: DataFrame) -> DataFrame:
    """:func:`schema_drift` of two tables, RAW lineage columns left out."""
    raw_schema = T.StructType([f for f in raw.schema.fields if f.name not in ("_source_file", "_loaded_at")])
    rows = schema_drift(raw_schema, incoming.schema)
    return raw.sparkSession.createDataFrame(rows, SCHEMA_DRIFT_SCHEMA)


def _spark_type_sql(col: str) -> str:
    return (
        f"CASE {col} WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'"
        " WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'"
        " WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'"
        f" WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower({col}) END"
    )


def _int_rank_sql(col: str) -> str:
    return f"CASE {col} WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'int' THEN 3 WHEN 'bigint' THEN 4 END"


# Reference SQL: the incoming file's columns against the RAW trip schema.
SCHEMA_DRIFT_REPORT_SQL = f"""WITH r AS (
  SELECT lower(column_name) AS c, {_spark_type_sql("column_type")} AS raw_type FROM (DESCRIBE taxi_trips)
  WHERE column_name NOT IN ('_source_file', '_loaded_at')
), f AS (
  SELECT lower(column_name) AS c, column_name AS file_column, {_spark_type_sql("column_type")} AS file_type
  FROM (DESCRIBE trip_file_drift)
), j AS (
  SELECT c AS column_name, file_column, raw_type, file_type FROM r FULL JOIN f USING (c)
)
SELECT column_name, file_column, raw_type, file_type,
  CASE WHEN file_type IS NULL THEN 'missing' WHEN raw_type IS NULL THEN 'extra' WHEN raw_type = file_type THEN 'same'
       WHEN {_int_rank_sql("file_type")} < {_int_rank_sql("raw_type")} THEN 'widened' ELSE 'converted' END AS status
FROM j"""
