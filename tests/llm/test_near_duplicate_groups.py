"""Near duplicates in groups too large for one comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import near_duplicates
from farelake.llm.components import components
from farelake.llm.storage import stored


def _roots(links):
    return {row["node"]: row["root"] for row in components(links).collect()}


@pytest.mark.parametrize("reach", [1, 40])
def test_large_groups_keep_every_connection(spark, reach):
    """Members are numbers, alike when close: long chains, of which a leader reaches only a little."""
    rng = random.Random(reach)
    values = sorted(rng.sample(range(3000), 900))
    rows = [(group, value) for value in values for group in (0, 1 + value // 1500)]
    relation = near_duplicates.Relation(
        lambda content: np.frombuffer(content, "<i8"),
        lambda found: lambda row: np.abs(np.concatenate(found) - found[row][0]) <= reach,
    )
    grouped = spark.createDataFrame(rows, "group long, member long")
    contents = spark.createDataFrame([(value, np.int64(value).tobytes()) for value in values], "member long, content binary")
    wanted, root = {}, values[0]
    for before, value in zip(values, values[1:]):
        root = root if value - before <= reach else value
        if root != value:
            wanted[value] = root
    assert _roots(near_duplicates._linked(grouped, contents, relation)) == wanted


def test_links_grow_in_line_with_a_group_of_copies(spark):
    """5,000 invented near copies of one text: one group, and fewer links than rows."""
    rng = random.Random(9)
    base = [f"w{number}" for number in range(60)]
    texts = []
    for number in range(5000):
        words = list(base)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(60)] = f"x{rng.randrange(50)}"
        texts.append((number, " ".join(words)))
    documents = stored(spark.createDataFrame(texts, "doc_id long, text string"), "test-copies")
    contents = documents.select(F.col("doc_id").alias("member"), F.col("text").cast("binary").alias("content"))
    rows = documents.select(F.lit(0).cast("long").alias("group"), F.col("doc_id").alias("member"))
    links = near_duplicates._linked(rows, contents, near_duplicates._alike_sets(2, 80))
    assert links.count() < 5000 and set(_roots(links).values()) == {0} and len(_roots(links)) == 4999
    found = near_duplicates.near_duplicates(documents, words=2)
    assert found.where("component_id = 0").count() == 5000 and found.where("kept").count() == 1
