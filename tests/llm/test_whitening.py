"""Whitened embeddings against numpy's eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from farelake.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def _coded(vectors):
    return (np.floor(1024 * np.array(vectors, np.float32).astype(float)) + 100_000).astype(int)


def _checked(spark, vectors, ids=None, components=8):
    """Compare all rows with exact whole-number arithmetic and numpy."""
    ids = list(range(len(vectors))) if ids is None else ids
    frame = spark.createDataFrame([(i, [float(c) for c in v], 1, "x") for i, v in zip(ids, vectors)], SCHEMA).repartition(3)
    found = whitening.whitened(frame, components).toPandas().sort_values(["vec_id", "component"], kind="stable")
    codes = _coded(vectors)
    n, sums = len(codes), codes.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(codes.T, bias=True))
    kept = min(components, int((variances > 1e-12 * variances.sum()).sum()))
    assert len(found) == n * kept and set(found["n"]) == {n}
    order = np.argsort(ids, kind="stable")
    deviation = ((n * codes - sums) ** 2).sum(axis=1)
    assert sorted(found["deviation"]) == sorted(np.repeat(deviation, kept))
    for number in range(1, kept + 1):
        rows = found[found["component"] == number]
        assert np.allclose(rows["explained"], variances[-number] / variances.sum(), rtol=1e-9)
        wanted = ((codes - sums / n) @ axes[:, -number] / np.sqrt(variances[-number]))[order]
        if len(set(ids)) == n:
            sign = np.sign(wanted @ rows["whitened"])
            assert np.allclose(sign * rows["whitened"], wanted, atol=1e-8)
    assert found["identity_error"].max() < 1e-10
    return found


def test_components_match_numpy(spark):
    rng = np.random.default_rng(1)
    _checked(spark, rng.standard_normal((300, 24)) * np.linspace(1, 2, 24))


def test_steeply_falling_variances_settle_early(spark):
    rng = np.random.default_rng(2)
    _checked(spark, rng.standard_normal((200, 40)) * 2.0 ** -np.arange(40.0) * 50, components=3)


def test_repeated_rows_and_missing_directions(spark):
    rng = np.random.default_rng(3)
    few = rng.standard_normal((4, 12))
    _checked(spark, few[rng.integers(0, 4, 100)], ids=[i % 50 for i in range(100)])


def test_equal_variances_are_all_found(spark):
    corners = np.concatenate([np.eye(6), -np.eye(6)])
    frame = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(corners)], SCHEMA)
    found = whitening.whitened(frame, 4).toPandas()
    assert np.allclose(found["explained"], 1 / 6) and found["identity_error"].max() < 1e-10


def test_unusable_vectors_are_dropped(spark):
    nan, inf = float("nan"), float("inf")
    good = [[0.1, 0.2, -0.3], [0.5, -0.1, 0.0], [-0.2, 0.9, 0.4], [0.3, 0.3]]
    odd = [None, [None, 1.0, 2.0], [nan, 1.0, 2.0], [1.0, inf, 2.0], [1e30, 0.0, 0.0]]
    frame = spark.createDataFrame([(None if i == 2 else i, v, 1, "x") for i, v in enumerate(good + odd)], SCHEMA)
    found = whitening.whitened(frame).collect()
    assert {row["vec_id"] for row in found} == {0, 1, None, 3} and {row["n"] for row in found} == {4}
    assert whitening.whitened(frame.where("vec_id > 3")).isEmpty()
    assert whitening.whitened(frame.where("vec_id = 1")).isEmpty()


def test_far_vectors_have_no_exact_deviation(spark):
    frame = spark.createDataFrame([(i, [float(i % 2) * 1e8, float(i)], 1, "x") for i in range(2)], SCHEMA)
    assert {row["deviation"] for row in whitening.whitened(frame).collect()} == {None}


@pytest.mark.parametrize("rows", [0, 40])
def test_whitened_embeddings(spark, tmp_path, rows):
    rng = np.random.default_rng(4)
    data = [(i, rng.standard_normal(10).tolist()) for i in range(rows)]
    spark.createDataFrame(data, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 8 * rows
