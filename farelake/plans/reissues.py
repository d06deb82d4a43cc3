"""Corrections that a re-issued file brings to trips loaded before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.plans.enrichment import valid_trips
from farelake.plans.flagging import FLAGGED_TRIPS_CTES
from farelake.plans.sqltext import with_ctes
from farelake.schemas import FLAGGED_TRIPS, TRIP_KEY

# Columns that a re-issued row may correct: the trip's key is the same by definition, file and load time always differ.
CORRECTABLE = sorted(set(FLAGGED_TRIPS.fieldNames()) - set(TRIP_KEY) - {"source_file", "loaded_at"})


def reissue_corrections(flagged: DataFrame) -> DataFrame:
    """One row per file and valid trip whose values differ from those that other files held before.

    A trip's values in a column are compared as sets, NULL included.  Trips of
    a single file, nearly all, are dropped by a count that runs before the
    shuffle; of the rest one row per trip, file and load goes on.  Rows of other
    files count as earlier when they were loaded before all of the file's own.
    """
    valid = valid_trips(flagged)
    names = {name: f"_key{at}" for at, name in enumerate(TRIP_KEY)}
    several = (
        valid.groupBy(*(F.col(name).alias(alias) for name, alias in names.items()))
        .agg(F.min("source_file").alias("_one"), F.max("source_file").alias("_other"))
        .where("_one != _other")
        .drop("_one", "_other")
    )
    same = reduce(lambda one, other: one & other, (F.col(name).eqNullSafe(F.col(alias)) for name, alias in names.items()))
    loads = (
        valid.join(several, same, "left_semi")
        .groupBy(*TRIP_KEY, "source_file", "loaded_at")
        .agg(F.struct(*(F.collect_set(F.struct(name)).alias(name) for name in CORRECTABLE)).alias("_values"), F.max("tip_amount").alias("_tip"))
    )
    trips = loads.groupBy(*TRIP_KEY).agg(F.collect_list(F.struct("source_file", "loaded_at", "_values", "_tip")).alias("_loads"))
    files = trips.select("*", F.explode(F.array_distinct("_loads.source_file")).alias("source_file"))
    files = files.withColumn("_own", F.expr("filter(_loads, one -> one.source_file = source_file)"))
    files = files.withColumn("_since", F.array_min("_own.loaded_at"))
    files = files.withColumn("_before", F.expr("filter(_loads, one -> one.source_file != source_file and one.loaded_at < _since)"))

    def held(side: str, name: str):
        return F.array_sort(F.array_distinct(F.flatten(F.col(f"{side}._values").getField(name))))

    changed = [F.when(~held("_own", name).eqNullSafe(held("_before", name)), name) for name in CORRECTABLE]
    return (
        files.where("size(_before) > 0")
        .withColumn("changed_columns", F.array_compact(F.array(*changed)))
        .where("size(changed_columns) > 0")
        .select(
            "source_file", *TRIP_KEY, "changed_columns", F.array_max("_before._tip").alias("tip_before"), F.array_max("_own._tip").alias("tip_after")
        )
    )


_SAME_TRIP = " AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in TRIP_KEY)
_CHANGES = ", ".join(
    f"CASE WHEN list_sort(list(DISTINCT {{'v': a.{name}}})) IS DISTINCT FROM list_sort(list(DISTINCT {{'v': b.{name}}})) THEN '{name}' END"
    for name in CORRECTABLE
)

# Reference SQL: every row of a file beside every earlier row of the same trip in other files.
REISSUE_CORRECTIONS_SQL = with_ctes(
    *FLAGGED_TRIPS_CTES,
    "v AS (SELECT * FROM flagged WHERE rejection_reason IS NULL)",
    f"a AS (SELECT *, MIN(loaded_at) OVER (PARTITION BY source_file, {', '.join(TRIP_KEY)}) AS since FROM v)",
    f"""j AS (SELECT a.source_file, {", ".join(f"a.{name}" for name in TRIP_KEY)},
      list_filter([{_CHANGES}], lambda c: c IS NOT NULL) AS changed_columns, MAX(b.tip_amount) AS tip_before, MAX(a.tip_amount) AS tip_after
      FROM a JOIN v b ON {_SAME_TRIP} AND a.source_file != b.source_file AND b.loaded_at < a.since GROUP BY a.source_file, {", ".join(f"a.{name}" for name in TRIP_KEY)})""",
    select="SELECT * FROM j WHERE len(changed_columns) > 0",
)
