"""Vectorised words, shingles and character n-grams of one text.

Words are runs of bytes other than ASCII white space.  They are compared by
64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACES = b" \t\n\v\f\r"
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(_SPACES)] = False

_CHUNK, _MASK = 1 << 17, (1 << 64) - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(_CHUNK, _ODD))
_INVERSES = np.multiply.accumulate(np.full(_CHUNK, pow(int(_ODD), -1, 1 << 64), np.uint64))

ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def strings(column: pa.Array) -> Iterator[str | bytes | None]:
    """A text column's values one at a time, so that a batch is not held twice."""
    return (value.as_py() for value in column)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble that spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order.

    The text is read in pieces, so that working memory stays bounded; a word
    that goes on in the next piece is carried over.
    """
    found, carried, scale = [], 0, 0
    for start in range(0, len(data), _CHUNK):
        raw = np.frombuffer(data, np.uint8, min(_CHUNK, len(data) - start), start)
        edges = np.flatnonzero(np.diff(_IN_WORD[raw], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * _POWERS[: len(raw)], out=sums[1:])
        sums = (sums[ends] - sums[starts]) * _INVERSES[starts] if len(starts) else sums[:0]
        if scale and len(starts) and starts[0] == 0:
            sums[0] = (carried + scale * int(sums[0])) & _MASK
        elif scale:
            found.append(np.array([carried], np.uint64))
            scale = 0
        if len(ends) and ends[-1] == len(raw):
            before = scale if scale and len(starts) == 1 else 1
            carried, scale = int(sums[-1]), before * int(_POWERS[ends[-1] - starts[-1] - 1]) & _MASK
            sums = sums[:-1]
        else:
            scale = 0
        found.append(sums)
    if scale:
        found.append(np.array([carried], np.uint64))
    return mixed(np.concatenate(found)) if found else np.empty(0, np.uint64)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, in order."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for shift in range(size):
        total = total * _ODD + words[shift : shift + count]
    return mixed(total)


def shingle_set(data: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct ``size``-word shingles of the text with A-Z lower-cased.

    A text with fewer words has its whole word sequence as its one shingle; a
    missing text or one without words has none.
    """
    words = word_hashes((data or b"").translate(ASCII_LOWER))
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words


def code_points(text: str | None) -> np.ndarray:
    """The text's code points."""
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def slices(values: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
    """Consecutive parts that share ``overlap`` values, so that n-grams across a cut are seen once."""
    for start in range(0, max(len(values) - overlap, 1), _CHUNK):
        yield values[start : start + _CHUNK + overlap]
