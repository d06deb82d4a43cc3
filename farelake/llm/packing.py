"""Packing of tokenised documents into sequences of a fixed capacity.

Only lengths matter for a plan, and there are at most as many lengths as the
capacity.  So Spark counts the pieces of each length, the plan is made from
those counts, and every piece then finds its place from its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.encoding import encoder
from farelake.llm.ranking import numbered_within
from farelake.llm.text import strings

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The documents' token sequences, cut only where longer than ``capacity``.

    ``end_id`` closes each document, so a null or empty text is one piece of
    one id.  ``start`` counts the document's ids before the piece; ``ids_crc32``
    is taken over the piece's ids as little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = encoder(tokenizer).encode, end_id.to_bytes(4, "little"), 4 * capacity
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), strings(batch.column("text"))):
                ids = encode(text) + end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start : start + step]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (piece lengths, how many such sequences) that use up ``counts``.

    The longest pieces first take one, two or three others whose lengths add up
    to exactly the gap, as often as those are available.  What finds no exact
    complement goes, again longest first, into the fullest sequence with room.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    made: list[tuple[tuple[int, ...], int]] = []
    residual: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            filling = _complement(left, length, capacity - length)
            if filling is None:
                residual[length] = int(left[length])
                left[length] = 0
                break
            used = Counter((length, *filling))
            times = int(min(left[one] // many for one, many in used.items()))
            for one, many in used.items():
                left[one] -= many * times
            made.append(((length, *filling), times))
    return made + _best_fit(residual, capacity)


def _complement(left: np.ndarray, length: int, gap: int) -> tuple[int, ...] | None:
    """At most three available lengths that sum to ``gap``, besides one piece of ``length``."""
    if gap == 0:
        return ()
    free = left.copy()
    free[length] -= 1
    if free[gap] > 0:
        return (gap,)
    pair = _pair(free, gap)
    if pair:
        return pair
    for first in np.flatnonzero(free[: gap - 1] > 0)[::-1].tolist():
        if 3 * first < gap:  # the longest of three is at least a third
            return None
        free[first] -= 1
        pair = _pair(free, gap - first)
        free[first] += 1
        if pair:
            return (first, *pair)
    return None


def _pair(free: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths of this sum, the most unequal ones."""
    small = np.arange(1, total // 2 + 1)
    fits = (free[small] > 0) & (free[total - small] > 0)
    if total % 2 == 0 and len(small):
        fits[-1] = free[total // 2] > 1
    found = np.flatnonzero(fits)
    return (int(total - small[found[0]]), int(small[found[0]])) if len(found) else None


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, over groups of equally filled sequences."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            room = min((room for room, groups in rooms.items() if room >= length and groups), default=None)
            if room is None:
                rooms[capacity].append(((), -(-count // (capacity // length))))
                continue
            held, times = rooms[room].pop()
            each = min(room // length, count)
            filled = min(times, count // each)
            rooms[room - each * length].append((held + (length,) * each, filled))
            if times > filled:
                rooms[room].append((held, times - filled))
            count -= each * filled
    return [group for groups in rooms.values() for group in groups if group[0]]


def packed(stored_pieces: DataFrame, capacity: int) -> DataFrame:
    """``stored_pieces`` with sequence_id and offset, the piece's place in its sequence.

    Sequences are filled from 0 without gaps and never beyond ``capacity``.
    The frame is read several times and must be stored.
    """
    counts = {row["length"]: row["count"] for row in stored_pieces.groupBy("length").count().collect()}
    slots = _Slots(plan(counts, capacity))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("_number").to_numpy()
            sequence, offset = slots.places(length, number)
            kept = [batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    numbered = numbered_within(stored_pieces, "length", ["doc_id", "piece", "ids_crc32"], "_number")
    return numbered.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


class _Slots:
    """Finds the place of the n-th piece of a length in the planned sequences."""

    _SHIFT = 48  # numbers of pieces of one length stay below 2**48

    def __init__(self, sequences: list[tuple[tuple[int, ...], int]]) -> None:
        used: Counter[int] = Counter()
        first, rows = 0, []
        for lengths, times in sequences:
            offset = 0
            for length in lengths:
                rows.append(((length << self._SHIFT) + used[length], first, offset))
                used[length] += times
                offset += length
            first += times
        rows.sort()
        self._keys, self._first, self._offset = np.array(rows or [(0, 0, 0)], np.int64).T

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length.astype(np.int64) << self._SHIFT) + number
        at = np.searchsorted(self._keys, key, side="right") - 1
        return self._first[at] + key - self._keys[at], self._offset[at]
