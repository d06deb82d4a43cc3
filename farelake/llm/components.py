"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked node but the smallest of its component, with that smallest one as ``root``.

    Large-star and small-star steps alternate until nothing changes.  Each
    hangs a node's neighbours on the smallest of them, so the number of rounds
    grows with the logarithm of the largest component, and the number of edges
    never grows.  Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .where("low < high")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour or itself."""
    both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select("high", "low"))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    larger = edges.select(F.col("low").alias("node"), "high")
    return larger.join(smallest, "node").select("low", "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").where("low > root").select(F.col("root").alias("low"), F.col("low").alias("high"))
    return moved.union(smallest.select(F.col("root").alias("low"), "high")).distinct()
