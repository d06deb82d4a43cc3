"""Quality rules: counted limits first, then a calibrated classifier of labelled rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.features import collected_features, fit_logistic, hashed_ngrams, sigmoid
from farelake.llm.text import strings, windows, word_hashes

_SIZE, _CHARS, _WORDS = 4096, (1, 2, 3), (1, 2)
_SYMBOLS = b"#*$%&|<>"
_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PROBABILITY = 0.5

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, good_probability double"
)

_TYPES = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
_NONE = pa.array([], pa.struct([(name, _TYPES[kind]) for name, kind in map(str.split, VERDICT.split(", "))]))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-gram classifier and the two numbers that make its scores probabilities."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, text: str) -> float:
        score = hashed_ngrams(text, _SIZE, _CHARS, _WORDS) @ self.weights[:-1, 0] + self.weights[-1, 0]
        return float(sigmoid(self.slope * score + self.intercept))


def train(documents: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Fit on the labelled documents (quality 0 or 1), at most ``rows`` of them drawn by a hash of their id.

    Of rows that share an id one counts.  Two thirds train the classifier, the
    rest calibrate its probabilities.
    Without rows of both kinds every text is taken to be good.
    """
    drawn = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = sample.groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("_row")).select("_row.*")
    features, good = collected_features(sample, _SIZE, _CHARS, _WORDS)
    # rows are dealt by their content, not by where their files lie
    order = sorted(range(len(good)), key=lambda row: features[row].tobytes())
    features, good = features[order], good[order]
    if len(set(good.tolist())) < 2:
        return QualityModel(np.zeros((_SIZE + 1, 1), np.float32), 1.0, 30.0)
    held = np.arange(len(good)) % 3 == 0
    if len(set(good[held].tolist())) < 2 or len(set(good[~held].tolist())) < 2:
        held = np.zeros(len(good), bool)
    weights = fit_logistic(features[~held], good[~held, None])
    checked = held if held.any() else ~held
    slope, intercept = _calibrated(features[checked] @ weights[:-1, 0] + weights[-1, 0], good[checked])
    return QualityModel(weights, slope, intercept)


def _calibrated(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Platt's sigmoid: targets are drawn in by the number of rows, so that it stays finite."""
    ones = good.sum()
    targets = np.where(good == 1, (ones + 1) / (ones + 2), 1 / (len(good) - ones + 2))
    rows = np.stack([scores, np.ones(len(scores))], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        likely = sigmoid(rows @ found)
        curve = (rows * (likely * (1 - likely))[:, None]).T @ rows + 1e-6 * np.eye(2)
        found = found - np.linalg.solve(curve, rows.T @ (likely - targets))
    return float(found[0]), float(found[1])


def _counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in them, symbols, repeated lines and words in repeated windows."""
    data = (text or "").encode("utf-8", "replace")
    plain = data.translate(None, b" \t\n\v\f\r")
    lines = [line for line in data.split(b"\n") if line.strip()]
    hashes = word_hashes(data)
    runs, place, times = np.unique(windows(hashes, _WINDOW), return_inverse=True, return_counts=True)
    repeated = 0
    if len(runs) and times.max() > 1:
        covered = np.zeros(len(hashes) + 1, np.int64)
        starts = np.flatnonzero(times[place] > 1)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + _WINDOW, -1)
        repeated = int((np.cumsum(covered)[:-1] > 0).sum())
    return (
        len(hashes),
        len(plain.decode("utf-8")),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def verdict(model: QualityModel) -> Callable[[str], Column]:
    """A column function that gives a text column's counts, probability and verdict.

    A text fails outright with fewer than 20 words or more than 30 % of them in
    eight-word windows that it repeats; otherwise it is kept when its
    probability of being good reaches one half.  A null text has no words.
    """

    def judge(texts: pa.Array) -> pa.Array:
        made = []
        for text in strings(texts):
            counted = _counts(text)
            failed = counted[0] < MIN_WORDS or 100 * counted[4] > MAX_REPEATED_PERCENT * counted[0]
            good = model.probability(text)
            made.append((*counted, failed, not failed and good >= MIN_PROBABILITY, good))
        names = [field.split()[0] for field in VERDICT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(column) for column in zip(*made)], names) if made else _NONE

    return F.arrow_udf(judge, VERDICT)


def judged(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and the verdict's columns for every document; other columns are ignored."""
    return documents.select("doc_id", verdict(model)("text").alias("_verdict")).select("doc_id", "_verdict.*")
