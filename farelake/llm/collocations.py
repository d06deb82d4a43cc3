"""Phrases whose words occur together more often than their parts would by chance.

1. Words are counted, and the frequent ones of each language numbered by
   falling frequency.
2. Pairs of neighbouring numbers are counted in square tiles.  A tile of low
   numbers holds many pairs and is counted in place, one cell per pair; the
   others hold few, which are sorted.
3. Frequent pairs are numbered by frequency in turn.  Neighbouring pairs share
   a word, so pairs of them are phrases of three words, and so on.

The first ``HEAD`` words and phrases of each length, with their numbers, go to
every executor.  Should more be frequent, the rest go by hashes instead, so that
none is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.storage import stored
from farelake.llm.text import ASCII_LOWER, mixed, strings

HEAD = 1 << 18
LONGEST = 5
UNKNOWN_LANGUAGE = "und"

_ENDS = b".,;:!?\n\v\f\r"
# every separator but space and tab ends a piece
_MARKS = bytes.maketrans(_ENDS + b"\t", b"\n" * len(_ENDS) + b" ")
_MARK = re.compile(rb"[ \n]")
_NONE = -1
# HEAD numbers in each direction make SIDE tiles of TILE numbers
_TILE, _SIDE = 1 << 10, 1 << 8
# pairs counted at a time, distinct words held at a time, bytes split at a time
_GATHERED, _HELD, _CHUNK = 1 << 19, 1 << 18, 1 << 20
# numbers after which a row is full; Parquet readers hold thousands of rows at once
_PACKED = 1 << 10


def _words(data: bytes) -> Iterator[list[bytes]]:
    """The text's words with A-Z lower-cased, in lists of bounded size; an empty word stands between pieces."""
    data, start = data.translate(ASCII_LOWER).translate(_MARKS), 0
    while start < len(data):
        cut = _MARK.search(data, start + _CHUNK)
        end = cut.start() if cut else len(data)
        pieces = [piece.split() for piece in data[start:end].split(b"\n")]
        yield [word for piece in pieces for word in (*piece, b"")][:-1]
        start = end


def _texts(documents: DataFrame) -> DataFrame:
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return documents.select(language.alias("lang"), F.col("text").cast("binary").alias("text"))


def word_counts(documents: DataFrame) -> DataFrame:
    """lang, word and number of occurrences n."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter[bytes]] = {}

        def summed() -> pa.RecordBatch:
            found = [(lang, word, n) for lang, words in held.items() for word, n in words.items() if word]
            lang, word, n = zip(*found) if found else ((), (), ())
            columns = [pa.array(lang, pa.string()), pa.array(word, pa.binary()), pa.array(n, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), strings(batch.column("text"))):
                words = held.setdefault(lang, Counter())
                for part in _words(text or b""):
                    words.update(part)
                if sum(map(len, held.values())) > _HELD:
                    yield summed()
                    held.clear()
        yield summed()

    found = _texts(documents).mapInArrow(count, "lang string, word binary, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _hashed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers from ``HEAD`` up for what has no place among the first ``HEAD``."""
    found = mixed(mixed(first.astype(np.uint64)) + second.astype(np.uint64)) >> np.uint64(1)
    return found.astype(np.int64) | HEAD


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(lang)) >> 1 | HEAD


@dataclass(frozen=True)
class Head:
    """Numbers of the most frequent words or pairs; ``whole`` tells that no other is frequent."""

    words: dict[str, dict[bytes, int]]
    pairs: np.ndarray
    numbers: np.ndarray
    whole: bool

    def word_numbers(self, lang: str, words: list[bytes]) -> np.ndarray:
        """Each word's number; -1 for the empty word and for rare ones."""
        known = self.words.get(lang, {})
        found = np.array([known.get(word, _NONE) for word in words], np.int64)
        if not self.whole:
            for at in np.flatnonzero(found == _NONE):
                if words[at]:
                    found[at] = _word_hash(lang, words[at])
        return found

    def pair_numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Each pair's number; -1 for rare ones."""
        wanted = np.where((first < HEAD) & (second < HEAD), first * HEAD + second, _NONE)
        at = np.searchsorted(self.pairs, wanted)
        at[at == len(self.pairs)] = 0
        known = self.pairs[at] == wanted if len(self.pairs) else np.zeros(len(wanted), bool)
        found = np.full(len(wanted), _NONE, np.int64) if self.whole else _hashed(first, second)
        found[known] = self.numbers[at[known]]
        return found


def _neighbours(numbers: np.ndarray) -> np.ndarray:
    """The places whose number and the next one both stand for something."""
    return np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))


def _tiled_counts(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Distinct pairs as two columns, and how often each occurs."""
    near = (first < HEAD) & (second < HEAD)
    far = np.unique(np.stack([first[~near], second[~near]], axis=1), axis=0, return_counts=True)
    found = [(*far[0].T, far[1])]
    first, second = first[near], second[near]
    tiles = (first // _TILE * _SIDE + second // _TILE).astype(np.uint16)
    order = np.argsort(tiles, kind="stable")
    ends = np.cumsum(np.bincount(tiles, minlength=_SIDE * _SIDE))
    full = np.flatnonzero(np.diff(ends, prepend=0) > _TILE * _TILE // 16)
    for tile in full:
        inside = order[ends[tile - 1] if tile else 0 : ends[tile]]
        times = np.bincount(first[inside] % _TILE * _TILE + second[inside] % _TILE)
        cells = np.flatnonzero(times)
        row, column = divmod(int(tile), _SIDE)
        found.append((row * _TILE + cells // _TILE, column * _TILE + cells % _TILE, times[cells]))
    rest = ~np.isin(tiles, full.astype(np.uint16))
    pairs, times = np.unique(first[rest] * HEAD + second[rest], return_counts=True)
    found.append((pairs // HEAD, pairs % HEAD, times))
    return [np.concatenate(column) for column in zip(*found)]


def _pair_counts(numbers: DataFrame, heads: list[Head]) -> DataFrame:
    """Occurrences n of every pair of neighbours (first, second) among the numbers that ``heads`` lead to."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            columns = _tiled_counts(*(np.concatenate(side) for side in zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["first", "second", "n"])

        for batch in batches:
            for packed in strings(batch.column("numbers")):
                found = np.frombuffer(packed, "<i8")
                for head in heads:
                    places, longer = _neighbours(found), np.full(max(len(found) - 1, 0), _NONE, np.int64)
                    longer[places] = head.value.pair_numbers(found[places], found[places + 1])
                    found = longer
                places = _neighbours(found)
                held.append((found[places], found[places + 1]))
                size += len(places)
                if size > _GATHERED:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    found = numbers.mapInArrow(count, "first long, second long, n long")
    return found.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _word_numbers(documents: DataFrame, head: object) -> DataFrame:
    """The numbers of all words in order, packed in rows of bounded size; -1 stands for rare words and between pieces and texts."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).astype("<i8").tobytes()], pa.binary())], ["numbers"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), strings(batch.column("text"))):
                for part in _words(text or b""):
                    held.append(head.value.word_numbers(lang, part))
                    size += len(part)
                held.append(np.array([_NONE]))
                if size > _PACKED:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    return _texts(documents).mapInArrow(number, "numbers binary")


def _word_number(head: object) -> Callable[..., Column]:
    def number(langs: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array([int(head.value.word_numbers(lang, [word])[0]) for lang, word in zip(langs.to_pylist(), words.to_pylist())], pa.int64())

    return F.arrow_udf(number, "long")


def _pair_number(head: object) -> Callable[..., Column]:
    def number(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(head.value.pair_numbers(first.to_numpy(), second.to_numpy()))

    return F.arrow_udf(number, "long")


def frequent_phrases(documents: DataFrame, least: int, known: int = HEAD) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to five words that occur at least ``least`` times, and the number of all words per language.

    The phrases have columns lang, words and n.
    """
    spark = documents.sparkSession
    send = spark.sparkContext.broadcast
    counts = stored(word_counts(documents), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.where(F.col("n") >= least)
    top = frequent.orderBy(F.desc("n"), "lang", "word").limit(known).toArrow()
    ranks: dict[str, dict[bytes, int]] = {}
    for rank, (lang, word) in enumerate(zip(top.column("lang").to_pylist(), top.column("word").to_pylist())):
        ranks.setdefault(lang, {})[word] = rank
    none = np.empty(0, np.int64)
    head = send(Head(ranks, none, none, frequent.count() <= known))

    level = stored(
        frequent.select(
            _word_number(head)("lang", "word").alias("number"),
            "lang",
            F.array(F.col("word").cast("string")).alias("words"),
            "n",
        ),
        "phrases-1",
    )
    numbers = stored(_word_numbers(documents, head), "word-numbers")
    phrases, heads = level, []
    for length in range(2, LONGEST + 1):
        pairs = stored(_pair_counts(numbers, heads).where(F.col("n") >= least), f"pairs-{length}")
        top = pairs.orderBy(F.desc("n"), "first", "second").limit(known).toArrow()
        first, second = (top.column(name).to_numpy() for name in ("first", "second"))
        low = (first < HEAD) & (second < HEAD)
        keys, places = (first * HEAD + second)[low], np.flatnonzero(low)
        order = np.argsort(keys)
        head = send(Head({}, keys[order], places[order], pairs.count() == len(keys)))

        begun = level.select(F.col("number").alias("first"), "lang", "words")
        ended = level.select(F.col("number").alias("second"), F.element_at("words", -1).alias("_last"))
        level = stored(
            pairs.join(begun, "first")
            .join(ended, "second")
            .select(
                _pair_number(head)("first", "second").alias("number"),
                "lang",
                F.concat("words", F.array("_last")).alias("words"),
                "n",
            ),
            f"phrases-{length}",
        )
        phrases, heads = phrases.union(level), [*heads, head]
    return phrases.drop("number"), totals


def collocations(documents: DataFrame, least: int = 100, top: int = 2000, covered: int = 100, known: int = HEAD) -> DataFrame:
    """The best-scored phrases of two to five words of each language.

    Words are separated by spaces and tabs, and phrases do not cross
    ``.,;:!?`` or the end of a line.  A phrase with ``a`` occurrences, cut in
    two parts with ``l`` and ``r``, scores ``1000 * a * n / (l * r)`` rounded
    down, where ``n`` counts all words of the language; its worst cut counts.
    A phrase is left out if ``covered`` percent of its occurrences lie in one
    longer phrase.  A missing language counts as ``und``, a missing text as
    empty; repeated rows count each time.
    """
    phrases, totals = frequent_phrases(documents, least, known)
    named = phrases.select("lang", "words", F.concat_ws(" ", "words").alias("phrase"), "n")
    longer = named.where("size(words) > 1")
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    within = longer.select("lang", F.col("n").alias("_around"), inner.alias("_inner")).groupBy("lang", F.concat_ws(" ", "_inner").alias("phrase"))
    candidates = longer.join(within.agg(F.max("_around").alias("_around")), ["lang", "phrase"], "left").where(
        F.col("_around").isNull() | (100 * F.col("_around") < covered * F.col("n"))
    )
    parts = named.select("lang", "phrase", "n")
    cuts = candidates.select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")
    )
    exact = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000 * {exact('a')} * {exact('total')}) div ({exact('l')} * {exact('r')})")
    scored = (
        cuts.withColumn("_left", F.expr("array_join(slice(words, 1, cut), ' ')"))
        .withColumn("_right", F.expr("array_join(slice(words, cut + 1, size(words)), ' ')"))
        .join(parts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l")), ["lang", "_left"])
        .join(parts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r")), ["lang", "_right"])
        .join(totals, "lang")
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_worst"))
        .select("lang", "phrase", "a", "_worst.l", "_worst.r", "n", "_worst.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
