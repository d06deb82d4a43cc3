"""Quality classifier: perplexity of word sequences under a modified Kneser-Ney model of trusted text.

The model predicts each word from the two before it and holds every word n-gram
of all trusted text, so it grows with the corpus.  It is never gathered in one
place: counts, model and scores are DataFrames, and each document's own n-gram
counts are joined with the model.

The logarithm of a sequence's probability is a sum over its n-grams.  Every
predicted word starts at the cost of an unknown one, each context adds what it
leaves over for other words, and each known n-gram adds what it makes its last
word likelier than the shorter n-gram does.  One join thus serves all orders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.perplexity import discounts, language_limits
from farelake.llm.storage import stored, without_ids
from farelake.llm.text import ASCII_LOWER, strings, windows, word_hashes

ORDER = 3
START, END = np.uint64(1), np.uint64(2)
# the key that stands for every predicted word
ANY = 0
_WORDS = [f"w{at}" for at in range(ORDER)]
_GATHERED = 1 << 19


def text_key() -> Column:
    """Names a text in counts and scores; copies share it."""
    return F.xxhash64("text")


def sequence(data: bytes | None) -> np.ndarray:
    """Hashes of the text's words with A-Z lower-cased, between marks for start and end; nothing without words."""
    words = word_hashes((data or b"").translate(ASCII_LOWER))
    return np.concatenate([np.full(ORDER - 1, START), words, [END]]) if len(words) else words


def _per_text(texts: DataFrame, count: Callable[[np.ndarray], list[np.ndarray]], names: list[str]) -> DataFrame:
    """The long columns ``names`` that ``count`` makes of each text's word sequence, and the text's key."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def joined() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts)) for parts in zip(*held)], [*names, "owner"])

        for batch in batches:
            for key, data in zip(batch.column("owner").to_pylist(), strings(batch.column("text"))):
                words = sequence(data)
                if len(words):
                    found = [column.astype(np.int64) for column in count(words)]
                    held.append([*found, np.full(len(found[0]), key, np.int64)])
                    size += len(found[0])
                if size > _GATHERED:
                    yield joined()
                    held, size = [], 0
        if held:
            yield joined()

    source = texts.select(text_key().alias("owner"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(rows, ", ".join(f"{name} long" for name in [*names, "owner"]))


def counted(texts: DataFrame) -> DataFrame:
    """Occurrences n of every sequence of three words, with the lowest and highest key of the texts that hold it."""

    def count(words: np.ndarray) -> list[np.ndarray]:
        _, first, times = np.unique(windows(words, ORDER), return_index=True, return_counts=True)
        return [*(words[first + at] for at in range(ORDER)), times]

    found = _per_text(texts, count, [*_WORDS, "n"])
    return found.groupBy(*_WORDS).agg(F.sum("n").alias("n"), F.min("owner").alias("low"), F.max("owner").alias("high"))


def _weighted(rows: DataFrame, words: list[str], weight: Column) -> DataFrame:
    """Key, weight and, if only one text holds the n-gram, that text's key."""

    def key(*columns: pa.Array) -> pa.Array:
        each = np.stack([column.to_numpy(zero_copy_only=False) for column in columns], axis=1).astype(np.int64).view(np.uint64)
        return pa.array(windows(each.T, len(columns))[0].view(np.int64))

    only = F.when(F.col("low") == F.col("high"), F.col("low"))
    return rows.select(F.arrow_udf(key, "long")(*words).alias("key"), weight.alias("weight"), only.alias("only"))


def weights(counts: DataFrame) -> DataFrame:
    """The model: what each n-gram adds to the logarithm, to base 2, of a text's probability.

    ``counts`` is read several times and should be stored.  Lower orders count
    in how many contexts an n-gram occurs.
    """
    owners = (F.min("low").alias("low"), F.max("high").alias("high"))
    grams = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        shorter = grams[order + 1].groupBy(*_WORDS[-order:]).agg(F.count(F.lit(1)).alias("n"), *owners)
        grams[order] = stored(shorter, f"word-grams-{order}")
    model, likely = None, None
    for order in range(1, ORDER + 1):
        words = _WORDS[-order:]
        first, second, more = discounts(grams[order])
        cut = F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)
        sums = (F.sum("n").alias("total"), F.sum(cut).alias("freed"))
        if order == 1:
            whole = grams[1].agg(*sums, F.count(F.lit(1)).alias("types")).first()
            if not whole["types"]:
                return counts.sparkSession.createDataFrame([], "key long, weight double, only long")
            unknown = whole["freed"] / whole["total"] / (whole["types"] + 1)
            model = counts.sparkSession.range(1).select(
                F.lit(ANY).cast("long").alias("key"), F.lit(float(np.log2(unknown))).alias("weight"), F.lit(None).cast("long").alias("only")
            )
            seen = grams[1].select("*", ((F.col("n") - cut) / whole["total"]).alias("own"), F.lit(unknown).alias("shorter"))
        else:
            contexts = grams[order].groupBy(*words[:-1]).agg(*sums, *owners)
            model = model.unionByName(_weighted(contexts, words[:-1], F.log2(F.col("freed") / F.col("total"))))
            seen = (
                grams[order]
                .join(contexts.drop("low", "high"), words[:-1])
                .join(likely, words[1:])
                .select(*words, "low", "high", ((F.col("n") - cut) / F.col("total")).alias("own"), (F.col("freed") / F.col("total") * F.col("likely")).alias("shorter"))
            )
        model = model.unionByName(_weighted(seen, words, F.log2(1 + F.col("own") / F.col("shorter"))))
        likely = seen.select(*words, (F.col("own") + F.col("shorter")).alias("likely"))
    return model


def scored(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Key and perplexity per word of every text with words.

    What only the text itself has brought into the model does not count for
    it, so that trusted texts are measured like all others.
    """

    def count(words: np.ndarray) -> list[np.ndarray]:
        keys, times = np.unique(np.concatenate([windows(words[order == 1 :], order) for order in range(1, ORDER + 1)]), return_counts=True)
        return [np.append(keys, np.uint64(ANY)), np.append(times, len(words) - ORDER + 1)]

    bits = F.sum(F.col("n") * F.col("weight")) / F.sum(F.when(F.col("key") == ANY, F.col("n")))
    return (
        _per_text(documents, count, ["key", "n"])
        .join(model, "key")
        .where(F.col("only").isNull() | (F.col("only") != F.col("owner")))
        .groupBy(F.col("owner").alias("_text_key"))
        .agg(F.pow(F.lit(2.0), -bits).alias("word_perplexity"))
    )


def judged(documents: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 1.25) -> DataFrame:
    """_text_key, lang, word_perplexity, word_allowed and in_order for every text with words and each of its languages.

    Limits are set from the trusted texts, which must be among the documents,
    as ``perplexity.train`` sets them.  Without trusted text there are no rows.
    """
    scores = stored(scored(documents, weights(stored(counted(trusted), "word-counts"))), "word-scores")
    limits = language_limits(trusted.select("lang", text_key().alias("_text_key")).join(scores, "_text_key"), "word_perplexity", quantile, slack)
    rows = documents.sparkSession.createDataFrame([(k, v) for k, v in limits.items() if k is not None], "lang string, _limit double")
    texts = documents.select(text_key().alias("_text_key"), "lang").distinct().join(scores, "_text_key").join(F.broadcast(rows), "lang", "left")
    allowed = F.coalesce("_limit", F.lit(limits[None]))
    return texts.select(
        "_text_key", "lang", "word_perplexity", allowed.alias("word_allowed"), (F.col("word_perplexity") <= allowed).alias("in_order")
    )


def drop_disordered(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents without those whose word sequence is too unlikely for their language."""
    key = "_refused"
    while key in documents.columns:
        key += "_"
    refused = stored(verdicts.where("not in_order").select(F.xxhash64("_text_key", "lang").alias(key)), "disordered")
    return without_ids(documents.withColumn(key, F.xxhash64(text_key(), "lang")), refused, key).drop(key).select(documents.columns)
