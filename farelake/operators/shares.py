"""Shares of a group total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(
    counts: DataFrame,
    by: Sequence[str],
    count_col: str,
    total_col: str = "total",
) -> DataFrame:
    """Add the sum of ``count_col`` over rows sharing ``by``.

    ``counts`` is an already aggregated table, so the window runs over a few
    rows per group rather than over the raw data.
    """
    w = Window.partitionBy(*by)
    return counts.withColumn(total_col, F.sum(count_col).over(w))
