"""How far a new file's values have moved from those already loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schemas import RAW_TRIPS, TRIP_FILE

_TIMES = (T.TimestampNTZType, T.TimestampType)


def _value(frame: DataFrame, name: str) -> Column:
    """A column's value as number or text: times as their hour, numbers of any type as doubles, both zeros alike."""
    kind, column = frame.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.struct(F.lit(None).cast("double").alias("number"), column.alias("text"))
    number = F.hour(column) if isinstance(kind, _TIMES) else column
    return F.struct((number.cast("double") + 0.0).alias("number"), F.lit(None).cast("string").alias("text"))


def value_shift(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per column of both tables: missing values, values never seen before, and the distance of the two distributions.

    For columns that are doubles in the history the distance is the largest
    difference between the two running shares, for others half the sum of all
    differences.  Both are worked out in whole numbers and divided last.

    Values are counted first.  Running sums go slice by slice along the sorted
    values, each slice starting from the totals of those before, so no task
    holds a whole column.
    """
    names = {name.lower(): name for name in incoming.columns}
    known = [name for name in history.columns if name.lower() in names]
    sides = []
    for frame, of, here, there in ((history, lambda name: name, 1, 0), (incoming, lambda name: names[name.lower()], 0, 1)):
        values = [F.struct(F.lit(name.lower()).alias("column_name"), _value(frame, of(name)).alias("value")) for name in known]
        rows = frame.select(F.explode(F.array(*values)).alias("_v")).groupBy("_v.column_name", "_v.value.number", "_v.value.text")
        sides.append(rows.agg((F.count(F.lit(1)) * here).alias("old"), (F.count(F.lit(1)) * there).alias("new")))
    counts = sides[0].union(sides[1]).groupBy("column_name", "number", "text").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    counts = counts.repartitionByRange("column_name", "number", "text").withColumn("_slice", F.spark_partition_id()).checkpoint()

    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("old", "new")),
        *(F.sum(F.when(filled, F.col(side)).otherwise(0)).cast("decimal(19,0)").alias(f"{side}_filled") for side in ("old", "new")),
        F.sum(F.when(filled & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("nb_unseen"),
    )
    slices = counts.where(filled).groupBy("column_name", "_slice").agg(F.sum("old").alias("_old"), F.sum("new").alias("_new"))
    before = Window.partitionBy("column_name").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("column_name", "_slice", *(F.coalesce(F.sum(f"_{side}").over(before), F.lit(0)).alias(f"_{side}") for side in ("old", "new")))
    within = Window.partitionBy("column_name", "_slice").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = {side: (F.col(f"_{side}") + F.sum(side).over(within)).alias(f"{side}_up_to") for side in ("old", "new")}
    placed = counts.where(filled).join(starts, ["column_name", "_slice"]).select("column_name", "old", "new", *running.values())

    def apart(old: str, new: str) -> Column:
        return F.abs(F.col(old).cast("decimal(18,0)") * F.col("new_filled") - F.col(new).cast("decimal(18,0)") * F.col("old_filled"))

    distances = placed.join(totals, "column_name").groupBy("column_name").agg(
        F.max(apart("old_up_to", "new_up_to")).cast("double").alias("_largest"), F.sum(apart("old", "new")).cast("double").alias("_all")
    )
    doubles = [name.lower() for name in known if isinstance(history.schema[name].dataType, T.DoubleType)]
    distance = F.when(F.col("column_name").isin(*doubles), F.col("_largest")).otherwise(F.col("_all") / 2)
    shares = (F.try_divide((F.col(f"{side}_rows") - F.col(f"{side}_filled")).cast("double") * 100, F.col(f"{side}_rows")) for side in ("old", "new"))
    return totals.join(distances, "column_name", "left").select(
        "column_name",
        *(share.alias(name) for share, name in zip(shares, ("history_null_pct", "new_null_pct"))),
        "nb_unseen",
        F.try_divide(distance, F.col("old_filled").cast("double") * F.col("new_filled").cast("double")).alias("shift"),
    )


def _shift_sql(name: str) -> str:
    kind = TRIP_FILE[name].dataType
    value = f"hour({name})" if isinstance(kind, _TIMES) else name if isinstance(kind, T.StringType) else f"CAST({name} AS DOUBLE) + 0.0"
    largest = "MAX(ABS(up_old / n_old - up_new / n_new))" if isinstance(kind, T.DoubleType) else "SUM(ABS(old / n_old - new / n_new)) / 2"
    return f"""SELECT '{name}' AS column_name,
  (SELECT COUNT(*) FILTER (WHERE {name} IS NULL) * 100.0 / COUNT(*) FROM taxi_trips) AS history_null_pct,
  (SELECT COUNT(*) FILTER (WHERE {name} IS NULL) * 100.0 / COUNT(*) FROM trip_file_drift) AS new_null_pct,
  CAST(COALESCE(SUM(new) FILTER (WHERE old = 0), 0) AS BIGINT) AS nb_unseen, {largest} AS shift
FROM (SELECT *, SUM(old) OVER () AS n_old, SUM(new) OVER () AS n_new, SUM(old) OVER (ORDER BY v) AS up_old, SUM(new) OVER (ORDER BY v) AS up_new
  FROM (SELECT v, SUM(o) AS old, SUM(1 - o) AS new FROM (SELECT {value} AS v, 1 AS o FROM taxi_trips UNION ALL SELECT {value}, 0 FROM trip_file_drift)
    WHERE v IS NOT NULL GROUP BY v))"""


# Reference SQL: every column the new file shares with the RAW trip table.
NEW_FILE_VALUE_SHIFT_SQL = "\nUNION ALL ".join(_shift_sql(name) for name in RAW_TRIPS.fieldNames() if name in TRIP_FILE.fieldNames() and name != "cbd_congestion_fee")
