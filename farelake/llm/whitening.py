"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays on the executors.
Starting from a random direction, every step multiplies X by a direction and
its transpose by the result, and orthogonalises both against all earlier ones.
That turns X into a small bidiagonal matrix, whose singular values and vectors
give the components and their deviations.

A left vector has one entry per embedding, so none is ever stored: each is X
times a short vector, and it is that short vector which is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.storage import stored

SCALE, SHIFT = 1024, 100_000
# Codes are bounded so that their multiples and sums stay exact.
_LARGEST = 1 << 40
_ZERO = 1e-9
_SETTLED = 1e-13

_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """Number and per-dimension sums of the coded vectors; unit components as columns, by falling variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, codes: np.ndarray) -> np.ndarray:
        return (self.count * codes - self.sums) / self.count

    def whitened(self, codes: np.ndarray) -> np.ndarray:
        return self.centred(codes) @ self.components / np.sqrt(self.variances)


def coded(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector as whole numbers, ``floor(1024 * entry) + 100000``, packed as 64-bit integers.

    Rows whose vector is null, or holds a null, non-finite or absurdly large entry (a code of 2**40 or more), go.
    """

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, made = [], []
            for vec_id, entries in zip(batch.column("vec_id"), batch.column("embedding")):
                values = entries.values
                if values is None or values.null_count:
                    continue
                found = np.floor(SCALE * values.to_numpy(zero_copy_only=False).astype(np.float64)) + SHIFT
                if (np.abs(found) < _LARGEST).all():
                    ids.append(vec_id.as_py())
                    made.append(found.astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(made, pa.binary())], ["vec_id", "codes"])

    return embeddings.selectExpr("cast(vec_id as long) vec_id", "embedding").mapInArrow(code, "vec_id long, codes binary")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled up with the code of zero."""
    filling = np.full(width, SHIFT, "<i8").tobytes()
    rows = b"".join(one + filling[len(one) :] for one in column.to_pylist())
    return np.frombuffer(rows, "<i8").reshape(len(column), width)


def _summed(codes: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors.

    Each task adds up its own batches, so what reaches the driver depends on
    the number of tasks and dimensions, not of vectors.
    """

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [part(_matrix(batch.column("codes"), width)) for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(found, axis=0).tolist()])], ["total"])

    kind = "long" if part is _counted else "double"
    return np.sum(codes.select("codes").mapInArrow(sums, f"total array<{kind}>").toArrow().column("total").to_pylist(), axis=0)


def fit(codes: DataFrame, components: int = 8) -> Whitening | None:
    """Find the components of largest variance of all coded vectors; None without vectors.

    ``codes`` is read once per step and should be stored.  The steps end when
    the wanted components have settled and what variance is left is too little
    for another one like them, or when every dimension has been used.
    Directions without variance are no components, so there may be fewer.
    """
    width = (codes.selectExpr("max(length(codes))").first()[0] or 0) // 8
    if not width:
        return None
    count, *sums = _summed(codes, _counted, width).tolist()
    plain = Whitening(count, np.array(sums), np.eye(width), np.ones(width), 0.0)

    def products(direction: np.ndarray) -> tuple[float, np.ndarray]:
        """The squared length of u = X direction, and X^T u."""

        def part(rows: np.ndarray) -> np.ndarray:
            centred = plain.centred(rows)
            left = centred @ direction
            return np.concatenate([[left @ left], left @ centred])

        found = _summed(codes, part, width)
        return float(found[0]), found[1:]

    total = float(_summed(codes, lambda rows: (plain.centred(rows) ** 2).sum(axis=0), width).sum())
    deviations, vectors = _bidiagonalised(products, width, total, components)
    return Whitening(count, plain.sums, vectors, deviations**2 / count, total / count)


def _counted(rows: np.ndarray) -> np.ndarray:
    """Number and sums of coded vectors."""
    return np.concatenate([[len(rows)], rows.sum(axis=0)])


def _bidiagonalised(
    products: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, total: float, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right vectors as columns.

    ``total`` is the sum of all squared singular values.
    """
    if not total:
        return np.zeros(0), np.zeros((width, 0))
    rng, size = np.random.default_rng(7), np.sqrt(total)
    right, short, turned = (np.zeros((width, 0)) for _ in range(3))
    band = np.zeros((width, width))
    after, length = rng.standard_normal(width), 0.0
    for step in range(width):
        if length <= _ZERO * size:  # the directions so far are closed under X^T X: go on with any other one
            after, length = rng.standard_normal(width), 0.0
        direction = _orthogonal(after, right)
        right = np.column_stack([right, direction])
        if step:
            band[step - 1, step] = length
        # the earlier left vectors are X @ short, and turned is X^T times them
        behind = direction
        for _ in range(2):
            behind = behind - short @ (turned.T @ behind)
        squared, back = products(behind)
        norm = np.sqrt(squared)
        if norm <= _ZERO * size:
            short, turned = (np.column_stack([known, np.zeros(width)]) for known in (short, turned))
            length = 0.0
            continue
        band[step, step] = norm
        short, turned = np.column_stack([short, behind / norm]), np.column_stack([turned, back / norm])
        after = back / norm - norm * direction
        after = after - right @ (right.T @ after)
        length = float(np.linalg.norm(after))
        if step + 1 >= wanted:
            left, found, _ = np.linalg.svd(band[: step + 1, : step + 1])
            settled = length * np.abs(left[step, :wanted]).max() <= _SETTLED * size
            if settled and total - (found**2).sum() < found[wanted - 1] ** 2:
                break
    used = right.shape[1]
    _, found, turns = np.linalg.svd(band[:used, :used])
    kept = min(wanted, int((found > _ZERO * size).sum()))
    return found[:kept], right @ turns[:kept].T


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(3):
        vector = vector - basis @ (basis.T @ vector)
        vector = vector / np.linalg.norm(vector)
    return vector


def identity_error(codes: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    kept = len(model.variances)

    def part(rows: np.ndarray) -> np.ndarray:
        found = model.whitened(rows)
        return np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])

    sums = _summed(codes, part, len(model.sums)) / model.count
    covariance = sums[kept:].reshape(kept, kept) - np.outer(sums[:kept], sums[:kept])
    return float(np.abs(covariance - np.eye(kept)).max())


def whitened(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Every usable vector's whitened value for each component, one row per vector and component.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the number of vectors, and null if it exceeds a 64-bit integer.
    ``explained`` is the component's share of all variance.  Vectors shorter
    than the longest count as ending in zeros; repeated rows count each time.
    Without usable vectors, or if all are equal, there are no rows.
    """
    codes = stored(coded(embeddings), "vectors")
    model = fit(codes, components)
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], _RESULT)
    error, kept = identity_error(codes, model), len(model.variances)
    explained = model.variances / model.total_variance

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("codes"), len(model.sums))
            apart = model.count * rows - model.sums
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(rows)), kept))),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * kept, model.count)),
                pa.array(np.repeat((apart * apart).sum(axis=1), kept), mask=np.repeat(~fits, kept)),
                pa.array(model.whitened(rows).ravel()),
                pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(rows) * kept, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _RESULT.split(", ")])

    return codes.mapInArrow(project, _RESULT)
