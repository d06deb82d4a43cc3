"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  One binary n-gram classifier predicts
each bit; the language whose codeword costs least, each bit weighted by how
well its classifier separates, is the prediction.  Two codewords that cost
nearly the same flag the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.features import collected_features, fit_logistic, hashed_ngrams, sigmoid
from farelake.llm.text import strings

_SIZE, _CHARS = 4096, (1, 2, 3, 4)
_MAX_BITS = 31
_CLEAR_MARGIN = 0.5
UNDETERMINED = "und"
_FOUND = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (-1 or 1), the bit classifiers' weights and the bits' weights."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1 and whether the choice is ambiguous."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        scores = hashed_ngrams(text, _SIZE, _CHARS, ()) @ self.weights[:-1] + self.weights[-1]
        costs = np.logaddexp(0, -self.codewords * scores) @ self.bit_weights
        likely = np.exp(costs.min() - costs)
        likely /= likely.sum()
        best = np.sort(likely)[::-1]
        return self.languages[int(costs.argmin())], float(best[0]), bool(len(best) > 1 and best[0] - best[1] < _CLEAR_MARGIN)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; no two rows are equal and no column is constant.

    Few languages get every way to split them in two, many a fixed random half
    of those splits, of which any two rows differ in about half.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    drawn = np.random.default_rng(7).permuted(
        np.tile(np.arange(languages) % 2, (max(_MAX_BITS, 4 * languages.bit_length()), 1)), axis=1
    )
    return np.where(drawn.T == 1, 1.0, -1.0)


def train(labelled: DataFrame, rows: int = 4000) -> LanguageModel:
    """Fit on documents with a known ``lang``, at most ``rows`` of them, as many of each language.

    The sample is drawn by a hash of the document id.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = sorted(row["lang"] for row in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((_SIZE + 1, 1), np.float32), np.ones(1))
    each = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (
        known.select("doc_id", F.col("lang").alias("label"))
        .withColumn("_place", F.row_number().over(each))
        .where(F.col("_place") <= max(rows // len(languages), 1))
        .drop("_place")
    )
    sample = known.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    features, named = collected_features(sample, _SIZE, _CHARS, ())
    code = codewords(len(languages))
    bits = code[np.searchsorted(languages, named)]
    weights = fit_logistic(features, (bits + 1) / 2)
    margins = sigmoid(bits * (features @ weights[:-1] + weights[-1])).mean(axis=0)
    return LanguageModel(languages, code, weights, margins / margins.mean())


def identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous of every document, from its whole text alone.

    ``und`` with score 0 if the text is null or has no letter, or if there was
    no language to learn.
    """

    def predict(texts: pa.Array) -> pa.Array:
        found = [dict(zip(("lang_pred", "score", "ambiguous"), model.predict(text))) for text in strings(texts)]
        return pa.array(found, _FOUND)

    udf = F.arrow_udf(predict, "lang_pred string, score double, ambiguous boolean")
    return documents.select("doc_id", udf("text").alias("_found")).select("doc_id", "_found.*")
