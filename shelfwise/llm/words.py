"""Vectorised word and byte hashing of whole Arrow batches, for use inside tasks.

Texts are handled as slices: the UTF-8 bytes of some consecutive rows in one array, with
the offset of each row. A slice ends after ``SLICE_BYTES``, so that memory follows that
bound or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows of a string or binary column; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        have = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """64-bit hashes of any byte ranges of a slice, equal for equal content wherever it stands."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data))[:-1], out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(data))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:-length] + np.uint64(length))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than white space; no run crosses rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | border))
    ends = np.flatnonzero(before & (~inside | border))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, n_rows: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``length`` words of a row; a row with fewer words has them all as one."""
    counts = np.bincount(rows, minlength=n_rows)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    left = (first + counts)[rows] - np.arange(len(words))
    begins = (left >= length) | ((counts[rows] < length) & (left == counts[rows]))
    at = np.flatnonzero(begins)
    value = np.zeros(len(at), np.uint64)
    for k in range(length):
        there = left[at] > k
        step = np.zeros(len(at), np.uint64)
        step[there] = words[at[there] + k]
        value = mix(value * np.uint64(3) + step + np.uint64(k + 1))
    return value, rows[at]
