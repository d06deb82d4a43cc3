"""Quality classifier: perplexity of spelling under a modified Kneser-Ney model of trusted text.

The model predicts each character class from the three before it.  N-gram
counts of all trusted text are gathered, discounted and joined as DataFrames,
sharded by context.  With 64 classes the finished model has at most 64**4
n-grams whatever the size of the corpus, so it is sent to the executors whole
and every document is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.storage import with_ids
from farelake.llm.text import code_points, slices, strings

CLASSES, ORDER = 64, 4
_GATHERED = 1 << 20


def _ascii_classes() -> np.ndarray:
    """0 is kept for the start of a text; then letters, one class of capitals, digits, white space, the rest."""
    table = np.array([32 + code % 16 for code in range(128)], np.int32)
    table[97:123] = np.arange(1, 27)
    table[65:91] = 27
    table[48:58] = 28
    table[[9, 10, 11, 12, 13, 32]] = 29
    table[[ord("."), ord(",")]] = 30, 31
    return table


_ASCII = _ascii_classes()


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The codes of all n-grams of a text's character classes, one per character, part by part."""
    points = code_points(text)
    if not len(points):
        return
    classes = np.where(points < 128, _ASCII[np.minimum(points, 127)], 48 + (points % 16).astype(np.int32))
    padded = np.concatenate([np.zeros(ORDER - 1, np.int32), classes])
    for part in slices(padded, ORDER - 1):
        codes = part[: len(part) - ORDER + 1].copy()
        for at in range(1, ORDER):
            codes = codes * CLASSES + part[at : at + len(codes)]
        yield codes


def counted(texts: DataFrame) -> DataFrame:
    """Occurrences of every n-gram (code, n) in the column ``text``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            codes, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(times, pa.int64())], ["code", "n"])

        for batch in batches:
            for text in strings(batch.column("text")):
                for codes in ngrams(text):
                    held.append(codes)
                    size += len(codes)
                if size > _GATHERED:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    return texts.select("text").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def discounts(grams: DataFrame) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    times = {row["n"]: row["count"] for row in grams.where("n <= 4").groupBy("n").count().collect()}
    one, two, three, four = (times.get(n, 0) for n in (1, 2, 3, 4))
    if not (one and two and three):
        return 0.5, 0.75, 0.9
    base = one / (one + 2 * two)
    found = (1 - 2 * base * two / one, 2 - 3 * base * three / two, 3 - 4 * base * four / three)
    return tuple(min(max(value, 0.1), seen - 0.1) for value, seen in zip(found, (1, 2, 3)))


def bits(counts: DataFrame) -> np.ndarray:
    """The model: bits that each n-gram's last character costs after the others, for all possible n-grams.

    ``counts`` is read once per order and should be stored.  Lower orders count
    in how many contexts an n-gram occurs.
    """
    grams = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        suffix = (F.col("code") % CLASSES**order).alias("code")
        grams[order] = grams[order + 1].groupBy(suffix).agg(F.count(F.lit(1)).alias("n"))
    likely = np.full(1, 1 / CLASSES)
    for order in range(1, ORDER + 1):
        first, second, more = discounts(grams[order])
        cut = F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)
        shares = grams[order].withColumn("context", F.floor(F.col("code") / CLASSES).cast("int"))
        contexts = shares.groupBy("context").agg(F.sum("n").alias("total"), F.sum(cut).alias("freed"))
        seen = (
            shares.join(contexts, "context")
            .select("code", "context", ((F.col("n") - cut) / F.col("total")).alias("own"), (F.col("freed") / F.col("total")).alias("rest"))
            .toArrow()
        )
        code, context = (seen.column(name).to_numpy() for name in ("code", "context"))
        rest = np.ones(CLASSES ** (order - 1), np.float32)
        rest[context] = seen.column("rest").to_numpy()
        # an unseen n-gram costs what the shorter one does, times what its context leaves over
        shorter = likely.reshape(1, -1, CLASSES) if order > 1 else likely.reshape(1, 1, 1)
        spread = rest.reshape(CLASSES, -1, 1) if order > 1 else rest.reshape(1, 1, 1)
        longer = np.empty((*spread.shape[:2], CLASSES), np.float32)
        likely = np.multiply(spread, shorter, out=longer, casting="same_kind").reshape(-1)
        likely[code] += seen.column("own").to_numpy().astype(np.float32)
    np.negative(np.log2(likely, out=likely), out=likely)
    return likely.astype(np.float16)


def mean_bits(model: np.ndarray, text: str | None) -> float:
    """Mean bits per character of the whole text; not a number for a null or empty one."""
    total, count = 0.0, 0
    for codes in ngrams(text):
        total += float(model[codes].sum(dtype=np.float64))
        count += len(codes)
    return total / count if count else float("nan")


@dataclass(frozen=True)
class PerplexityModel:
    """The broadcast model and the highest perplexity allowed in each language; None holds for all others."""

    model: object
    limits: dict[str | None, float]

    def verdict(self) -> Callable[..., Column]:
        """A column function of text and language: perplexity, the language's limit, and whether the text is kept."""
        model, limits = self.model, self.limits

        def judge(texts: pa.Array, languages: pa.Array) -> pa.Array:
            found = 2 ** np.array([mean_bits(model.value, text) for text in strings(texts)], float)
            allowed = np.array([limits.get(language, limits[None]) for language in languages.to_pylist()], float)
            columns = [pa.array(found), pa.array(allowed), pa.array(found <= allowed)]
            return pa.StructArray.from_arrays(columns, ["perplexity", "allowed", "kept"])

        return F.arrow_udf(judge, "perplexity double, allowed double, kept boolean")


def trusted_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and language of every document labelled as good and not as toxic."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return with_ids(documents.select("doc_id", "text", "lang"), good, "doc_id").select("text", "lang")


def language_limits(scored: DataFrame, column: str, quantile: float, slack: float) -> dict[str | None, float]:
    """The given quantile of ``column`` times ``slack``, in each language and, under None, in all together."""
    found = scored.rollup("lang").agg(F.percentile_approx(column, quantile, 10_000).alias("limit"), F.grouping("lang").alias("all"))
    limits = {None: float("inf")}
    for row in found.orderBy("all").collect():
        if row["limit"] is not None and (row["lang"] is not None or row["all"]):
            limits[row["lang"]] = slack * row["limit"]
    return limits


def train(trusted: DataFrame, quantile: float = 0.99, slack: float = 1.25) -> PerplexityModel:
    """Count all trusted text and set each language's limit.

    The limit is the given quantile of the perplexities of that language's
    trusted documents, times ``slack``.  A language without any gets the limit
    of all together.  Without trusted text every text with characters is kept.
    """
    spark = trusted.sparkSession
    counts = counted(trusted).persist()
    model = spark.sparkContext.broadcast(bits(counts))
    counts.unpersist()

    def score(texts: pa.Array) -> pa.Array:
        found = [2 ** mean_bits(model.value, text) for text in strings(texts)]
        return pa.array(found, pa.float64(), from_pandas=True)

    # texts without characters score null, which no quantile counts; a filter would score every text twice
    scored = trusted.select("lang", F.arrow_udf(score, "double")("text").alias("perplexity"))
    limits = language_limits(scored, "perplexity", quantile, slack)
    return PerplexityModel(model, limits)


def judged(documents: DataFrame, model: PerplexityModel) -> DataFrame:
    """doc_id, lang, perplexity, allowed and kept for every document.

    A null or empty text has no perplexity and is not kept.
    """
    found = model.verdict()("text", "lang").alias("_verdict")
    return documents.select("doc_id", "lang", found).select(
        "doc_id", "lang", F.nanvl("_verdict.perplexity", F.lit(None).cast("double")).alias("perplexity"), "_verdict.allowed", "_verdict.kept"
    )
