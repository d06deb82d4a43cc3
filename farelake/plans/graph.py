"""Zone importance in the trip flow graph (PageRank over weighted edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flow_edges(fact: DataFrame) -> DataFrame:
    """Weighted directed edges: trips from pickup zone to drop-off zone, loops included."""
    return (
        fact.where(F.col("pickup_zone_key").isNotNull() & F.col("dropoff_zone_key").isNotNull())
        .groupBy(F.col("pickup_zone_key").alias("src"), F.col("dropoff_zone_key").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 5,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank of a weighted directed graph given as ``src, dst, w``.

    ``r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + dangling / N)``
    where ``dangling`` is the rank held by nodes without out-edges.  Each
    round joins the rank table to the edges (the ranks are one row per node,
    so the join is broadcast), aggregates contributions by destination, and
    is checkpointed to the shared checkpoint folder to keep lineage short.
    Iteration stops once the largest relative change is below
    ``tolerance``; a graph that has not converged after
    ``max_rounds`` is an error.  Returns ``zone_key, rank_score``.
    """
    edges = edges.checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(eager=True)
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), "out_w"), "node", "left").checkpoint(eager=True)
    n = nodes.count()
    ranks = nodes.select("node", "out_w", F.lit(1.0 / n).alias("r")).checkpoint(eager=True)
    for round_no in range(1, max_rounds + 1):
        dangling = ranks.where(F.col("out_w").isNull()).agg(F.coalesce(F.sum("r"), F.lit(0.0)).alias("s")).first()["s"]
        contrib = (
            norm.join(ranks.select(F.col("node").alias("src"), "r"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        )
        new = (
            ranks.select("node", "out_w", F.col("r").alias("r_old"))
            .join(contrib, "node", "left")
            .select(
                "node",
                "out_w",
                "r_old",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))
                ).alias("r"),
            )
            .checkpoint(eager=True)
        )
        done = False
        if round_no % check_every == 0:
            delta = new.agg(F.max(F.abs(F.col("r") - F.col("r_old")) / F.col("r")).alias("d")).first()["d"]
            done = delta is not None and delta < tolerance
        ranks = new.select("node", "out_w", "r")
        if done:
            break
    else:
        raise RuntimeError(f"the ranks have not converged after {max_rounds} rounds")
    total = ranks.agg(F.sum("r").alias("t")).first()["t"]
    return ranks.select(F.col("node").cast("int").alias("zone_key"), (F.col("r") / F.lit(total)).alias("rank_score"))


def zone_flow_rank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """Zones ranked by PageRank over trip flows, with their position.

    The position is a window over one row per zone.
    """
    scores = pagerank(flow_edges(fact), damping)
    w = Window.orderBy(F.col("rank_score").desc(), F.col("zone_key").asc())
    return scores.select("zone_key", "rank_score", F.row_number().over(w).cast("int").alias("position"))
