"""Hashed n-gram features and linear classifiers over them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.text import code_points, mixed, slices, strings, windows, word_hashes

_ODD = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(text: str | None, size: int, chars: tuple[int, ...], words: tuple[int, ...]) -> np.ndarray:
    """A unit vector of the text's character and word n-grams, hashed into ``size`` cells.

    ``size`` is a power of two.  Cells hold the square roots of the n-grams'
    shares, which keeps a few very frequent ones from hiding the rest.  A text
    without n-grams gives zeros.
    """
    shift = np.uint64(65 - size.bit_length())
    counts = np.zeros(size, np.int64)
    points = code_points(text)
    for order in chars:
        for part in slices(points, order - 1):
            hashes = np.full(max(len(part) - order + 1, 0), order, np.uint64)
            for at in range(order):
                hashes = hashes * _ODD + part[at : at + len(hashes)]
            counts += np.bincount(((hashes * _ODD) >> shift).view(np.int64), minlength=size)
    if words:
        hashes = word_hashes((text or "").encode("utf-8", "replace"))
        for order in words:
            counts += np.bincount((mixed(windows(hashes, order)) >> shift).view(np.int64), minlength=size)
    total = counts.sum()
    return np.sqrt(counts / total).astype(np.float32) if total else counts.astype(np.float32)


def collected_features(
    rows: DataFrame, size: int, chars: tuple[int, ...], words: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Feature matrix and labels of a bounded training sample with columns text and label.

    Executors turn each text into a vector of fixed length, so what reaches the
    driver depends on the number of rows alone.
    """

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [hashed_ngrams(text, size, chars, words).tobytes() for text in strings(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(made, pa.binary())], ["label", "vector"])

    found = rows.select("label", "text").mapInArrow(vectors, f"label {rows.schema['label'].dataType.simpleString()}, vector binary")
    table = found.toArrow()
    data = b"".join(table.column("vector").to_pylist())
    return np.frombuffer(data, np.float32).reshape(-1, size), np.array(table.column("label").to_pylist())


def fit_logistic(features: np.ndarray, targets: np.ndarray, penalty: float = 1e-5, rounds: int = 200) -> np.ndarray:
    """Weights of one logistic regression per column of ``targets`` (0 or 1), the intercept last.

    Accelerated gradient descent; rows are unit vectors, which fixes the step.
    """
    rows = np.hstack([features, np.ones((len(features), 1), np.float32)])
    targets = targets.astype(np.float32)
    weights = np.zeros((rows.shape[1], targets.shape[1]), np.float32)
    ahead, step = weights, 2.0
    for turn in range(rounds):
        error = sigmoid(rows @ ahead) - targets
        moved = ahead - np.float32(step) * (rows.T @ error / np.float32(max(len(rows), 1)) + np.float32(penalty) * ahead)
        ahead = moved + np.float32(turn / (turn + 3)) * (moved - weights)
        weights = moved
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
