"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_within(frame: DataFrame, group: str, order: list[str], number: str) -> DataFrame:
    """Add ``number``: the row's place in its group, from 0 without gaps.

    A group's rows are dealt into hash buckets and numbered there; the counts
    of the buckets before give each bucket its first number.  So no task holds
    a whole group, even when all rows are in a few groups.  The frame is read
    twice and should be stored or cheap.  ``group`` must not be null.
    """
    buckets = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = frame.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select(
        group,
        "_bucket",
        (F.sum("_rows").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_rows")).alias("_before"),
    )
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(before, [group, "_bucket"])
        .withColumn(number, F.col("_before") + F.col("_place"))
        .drop("_bucket", "_before", "_place")
    )
