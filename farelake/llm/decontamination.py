"""Benchmark passages in documents, found by shared q-grams and confirmed by alignment.

Texts are compared in lower case with every run of white space as one space.
A copy of a passage with at most ``e`` edits keeps all but ``q * e`` of its
q-grams, on neighbouring diagonals (place in the document less place in the
passage).  So q-grams are counted in overlapping bands of diagonals, and only
regions that reach that bound are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.text import code_points, mixed, strings

Q = 8
EDIT_SHARE = 0.1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
# Characters of passages sent to the executors at a time; a larger benchmark takes several passes.
_BLOCK_CHARS = 2_000_000
_SLICE = 200_000

MATCH = "item_id long, start long, end long, edits int"


def normal(text: str | None) -> str:
    """Lower case, each run of white space as one space, none at the ends."""
    return " ".join((text or "").lower().split())


def _qgrams(text: str) -> np.ndarray:
    points = code_points(text).astype(np.uint64)
    width = 1
    while width < Q and len(points) > width:
        points = mixed(points[:-width] * _ODD + points[width:])
        width *= 2
    return points if width == Q else points[:0]


class Passages:
    """An index of benchmark passages by q-gram."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        known = [(item, normal(text)) for item, text in items]
        self.items = [(item, passage) for item, passage in known if len(passage) >= Q]
        self._short = [(item, re.compile(rf"(?<!\w){re.escape(passage)}(?!\w)")) for item, passage in known if 0 < len(passage) < Q]
        lengths = np.array([len(passage) for _, passage in self.items], np.int64)
        self._longest = int(lengths.max(initial=0))
        # as many edits as leave at least one q-gram whole
        self._edits = np.minimum((EDIT_SHARE * lengths).astype(np.int64), (lengths - Q) // Q)
        self._needed = lengths - Q + 1 - Q * self._edits
        grams = [_qgrams(passage) for _, passage in self.items]
        hashes = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self._grams = hashes[order]
        self._item = np.repeat(np.arange(len(grams)), [len(one) for one in grams])[order]
        self._place = np.concatenate([np.arange(len(one)) for one in grams])[order] if grams else order
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[self._grams >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Item, start, end (in the normalised text) and edits of every passage found in a text."""
        whole = normal(text)
        for item, passage in self._short:
            yield from ((item, *match.span(), 0) for match in passage.finditer(whole))
        if not self.items:
            return
        seen = set()
        for start in range(0, max(len(whole), 1), _SLICE):
            # slices overlap by more than a passage with its edits, so each match lies whole in one of them
            part = whole[start : start + _SLICE + 2 * self._longest]
            for item, first, last, edits in self._found(part):
                match = (item, start + first, start + last, edits)
                if match not in seen:
                    seen.add(match)
                    yield match

    def _found(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        hashes = _qgrams(text)
        at = np.flatnonzero(self._maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self._grams, hashes[at], "left")
        times = np.searchsorted(self._grams, hashes[at], "right") - low
        total = int(times.sum())
        if not total:
            return
        hit = np.repeat(low - np.cumsum(times) + times, times) + np.arange(total)
        items = self._item[hit]
        often = np.bincount(items, minlength=len(self.items)) >= self._needed
        chosen = often[items]
        if not chosen.any():
            return
        items, places = items[chosen], self._place[hit][chosen]
        diagonals = np.repeat(at, times)[chosen] - places
        order = np.lexsort((diagonals, items))
        items, places, diagonals = items[order], places[order], diagonals[order]
        for own in np.split(np.arange(len(items)), np.flatnonzero(np.diff(items)) + 1):
            yield from self._regions(text, int(items[own[0]]), diagonals[own], places[own])

    def _regions(
        self, text: str, item: int, diagonals: np.ndarray, places: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Align the passage where two neighbouring half bands hold enough different q-grams of it."""
        name, passage = self.items[item]
        edits, needed = int(self._edits[item]), self._needed[item]
        half = edits + 1
        base = int(diagonals[0])
        counts = np.bincount((diagonals - base) // half)
        done = -len(passage)
        for band in np.flatnonzero(counts + np.append(counts[1:], 0) >= needed).tolist():
            first = base + band * half
            low, high = np.searchsorted(diagonals, (first, first + 2 * half))
            if first < done or len(np.unique(places[low:high])) < needed:
                continue
            begin, end = first - edits, first + 2 * half + len(passage) + edits
            region = "\0" * -begin + text[max(begin, 0) : end]
            found = aligned(passage, region.ljust(end - begin, "\0"), edits)
            if found:
                start, stop, cost = found
                yield name, max(begin + start, 0), min(begin + stop, len(text)), cost
                done = begin + start + half


def aligned(passage: str, region: str, edits: int) -> tuple[int, int, int] | None:
    """Where ``region`` holds the passage with fewest edits: start, end, edits; None beyond the budget.

    The region is longer than the passage by the width of the band.  Cell ``k``
    of a row stands for the region's character ``k`` places further on.
    """
    exact = region.find(passage)
    if exact >= 0:
        return exact, exact + len(passage), 0
    letters, columns = code_points(passage), code_points(region)
    width = len(columns) - len(letters) + 1
    steps = np.arange(width)
    cost, origin = np.zeros(width, np.int64), steps
    for row, letter in enumerate(letters):
        best = cost + (columns[row : row + width] != letter)
        skipped = cost[1:] + 1 < best[:-1]  # a character of the passage that the region lacks
        best[:-1][skipped] = cost[1:][skipped] + 1
        came = origin.copy()
        came[:-1][skipped] = origin[1:][skipped]
        cost = np.minimum.accumulate(best - steps) + steps  # characters that only the region has
        origin = came[np.maximum.accumulate(np.where(best == cost, steps, 0))]
        if row % 16 == 0 and cost.min() > edits:
            return None
    last = int(cost.argmin())
    return (int(origin[last]), last + len(letters), int(cost[last])) if cost[last] <= edits else None


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's passages, a bounded number of characters at a time."""
    held, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        held.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= _BLOCK_CHARS:
            yield Passages(held)
            held, size = [], 0
    yield Passages(held)


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark passage in every document: doc_id, item_id, start, end, edits.

    Places count characters of the normalised text.  Null texts hold nothing;
    passages shorter than eight characters are found only unedited and not
    within longer words; a passage that stands several times in a document gives
    several rows.
    """

    def search(passages: Passages, texts: DataFrame) -> DataFrame:
        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "item_id", "start", "end", "edits"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            for batch in batches:
                pairs = zip(batch.column("doc_id").to_pylist(), strings(batch.column("text")))
                rows = [(doc, *match) for doc, text in pairs for match in passages.matches(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        return texts.mapInArrow(scan, f"doc_id long, {MATCH}")

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = None
    for passages in _blocks(benchmark):
        part = search(passages, texts)
        found = part if found is None else found.union(part)
    return found


def contaminated(benchmark: DataFrame) -> Column:
    """Whether the column ``text`` holds a benchmark passage."""

    def test(passages: Passages) -> Column:
        def holds(texts: pa.Array) -> pa.Array:
            return pa.array([next(passages.matches(text), None) is not None for text in strings(texts)], pa.bool_())

        return F.arrow_udf(holds, "boolean")("text")

    held = F.lit(False)
    for passages in _blocks(benchmark):
        held = held | test(passages)
    return held
