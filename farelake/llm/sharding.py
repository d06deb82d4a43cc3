"""Placement of rows on shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.ranking import numbered_within

# A tree is a list of regions, a region a list of racks, a rack a list of shard
# weights.  Shards are numbered from 0 in this order.
Tree = list[list[list[float]]]


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Equal shards filled into racks and regions in order; the last ones may be part full."""
    weights = [1.0] * shards
    filled = [weights[start : start + per_rack] for start in range(0, shards, per_rack)]
    return [filled[start : start + racks] for start in range(0, len(filled), racks)]


def _weight(node: list | float) -> float:
    return node if isinstance(node, (int, float)) else sum(map(_weight, node))


def _descend(node: list | float, path: str, first: int, key: Column) -> Column:
    """The shard below ``node``: every child draws an exponential time at the rate of its weight; the earliest wins."""
    if isinstance(node, (int, float)):
        return F.lit(first)
    draws, below = [], []
    for number, child in enumerate(node):
        if _weight(child) <= 0:
            first += _leaves(child)
            continue
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{number}"), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(_weight(child)))).alias("time"), F.lit(number).alias("child")))
        below.append((number, _descend(child, f"{path}/{number}", first, key)))
        first += _leaves(child)
    if len(below) == 1:
        return below[0][1]
    winner = F.array_min(F.array(*draws))["child"]
    chosen = below[-1][1]
    for number, shard in below[-2::-1]:
        chosen = F.when(winner == number, shard).otherwise(chosen)
    return chosen


def _leaves(node: list | float) -> int:
    return 1 if isinstance(node, (int, float)) else sum(map(_leaves, node))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key.

    Only the key and the tree decide.  A child's draw depends on its own path
    and weight alone, so a changed weight moves rows only into or out of the
    subtrees that hold it: adding a region takes rows only into that region.
    Rows with a null key share one shard.
    """
    return _descend(tree, "", 0, key).cast("int")


def sharded(documents: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Every document's shard, its place there, and its shard once the tree has grown.

    Columns: doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard,
    slot (from 0 without gaps in each shard), grown_shard.  A null text counts
    as no bytes; repeated rows keep one slot each; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return numbered_within(placed, "shard", ["doc_id", "text_crc32"], "slot")
