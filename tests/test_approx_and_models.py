"""Approximate, sampled and learned outputs against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake import jobs
from farelake.plans import approx, graph
from farelake.schemas import TRIP_KEY
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def model(spark):
    return jobs.trip_model(spark, scale_dir("sf0.01"))


def test_fare_quantiles_within_rank_error(model):
    got = {r["pickup_zone_key"]: r for r in approx.approx_fare_quantiles_by_zone(model.fact).collect()}
    fares = (
        model.fact.where(F.col("pickup_zone_key").isNotNull() & F.col("fare_amount").isNotNull())
        .groupBy("pickup_zone_key")
        .agg(F.sort_array(F.collect_list("fare_amount")).alias("f"))
        .collect()
    )
    for r in fares:
        values = r["f"]
        n = len(values)
        tol = math.ceil(0.01 * n)
        g = got[r["pickup_zone_key"]]
        assert g["nb_trips"] == n
        for q, col in [(0.5, "fare_p50"), (0.9, "fare_p90")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == g[col]]
            assert ranks, (r["pickup_zone_key"], col)
            assert min(abs(rk - q * n) for rk in ranks) <= tol + 1


def test_distinct_keys_within_five_percent(model):
    exact = {r[0]: r[1] for r in model.enriched.groupBy("source_file_month").count().collect()}
    for r in approx.approx_distinct_trip_keys(model.flagged).collect():
        assert abs(r["approx_distinct_trips"] - exact[r["source_file_month"]]) <= 0.05 * exact[r["source_file_month"]]


def test_heavy_pairs_bounds(model):
    n = model.fact.count()
    exact = {
        (r[0], r[1]): r[2]
        for r in model.fact.groupBy("pickup_zone_key", "dropoff_zone_key").count().collect()
    }
    got = {(r[0], r[1]): r[2] for r in approx.heavy_zone_pairs(model.fact).collect()}
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(k in got for k, c in exact.items() if c >= 0.01 * n)
    assert all(abs(got[k] - exact[k]) <= 0.005 * n for k in got)
    half = {(r[0], r[1]) for r in approx.heavy_zone_pairs(model.fact, 0.002).collect()}
    assert half == {k for k, c in exact.items() if c >= 0.002 * n}


def test_sample_size_and_reproducibility(model):
    a = approx.sample_trips(model.fact)
    b = approx.sample_trips(model.fact.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = {r[0]: r[1] for r in model.fact.groupBy("source_file_month").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("source_file_month").count().collect()}
    for month, n in counts.items():
        assert abs(got.get(month, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert a.join(model.fact, TRIP_KEY, "left_anti").count() == 0
    assert a.select(*TRIP_KEY).distinct().count() == a.count()


def test_pagerank_matches_power_iteration(spark):
    fact = jobs.trip_model(spark, scale_dir("sf0.001")).fact
    edges = graph.flow_edges(fact).collect()
    nodes = sorted({e["src"] for e in edges} | {e["dst"] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e["src"]], idx[e["dst"]]] += e["w"]
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = (1 - 0.85) / n + 0.85 * (contrib + dangling / n)
    got = {row["zone_key"]: row["rank_score"] for row in graph.zone_flow_rank(fact).collect()}
    for v, i in idx.items():
        assert abs(got[v] - r[i]) <= 1e-6 * r[i]
