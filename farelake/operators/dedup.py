"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``; NULL keys group together.

    The plan is ``row_number() = 1`` over a window.  Spark turns that filter
    into a group limit that also runs before the shuffle, so each map task
    already keeps a single row per key: a key with millions of copies
    shuffles only one row per map partition.
    """
    rank_col = "__keep_first_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)
