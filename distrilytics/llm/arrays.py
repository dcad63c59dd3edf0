"""Texts of an Arrow batch as one byte array, with 64-bit names for any part.

A part's name is a polynomial hash taken from prefix sums, so naming all
words, lines or windows of a batch costs a few array operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1024 * 1024
"""Text handled at once in a task; a longer text is handled alone."""

U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
"""The white space that separates words: blank, tab and the line breaks."""


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(29))) * U(0xA0761D6478BD642F)
    return h ^ (h >> U(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; kept up to one slice."""
    known = _tables.get(base)
    if known is None or len(known) < n:
        known = _powers(base, max(n, SLICE_BYTES + 64))
        if n <= 2 * SLICE_BYTES:
            _tables[base] = known
    return known[:n]


class Names:
    """Names of the parts [start, end) of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(_FACTOR, len(codes)), out=self._sums[1:])
        self._back = powers(_INVERSE, len(codes) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[start]) * self._back[start] + length)


def release_memory() -> None:
    """Hand memory that earlier tasks freed back to the system, so that a
    reused worker process doesn't grow with the largest task it has run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut to about ``SLICE_BYTES`` of text each."""
    release_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end
    release_memory()


class Texts:
    """The texts of a column: ``data`` holds all bytes, text i lies at
    ``offsets[i]`` to ``offsets[i + 1]``; null counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "") if column.null_count else column
        column = column.cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        size = int(self.offsets[-1])
        self.data = (np.frombuffer(data, np.uint8)[offsets[0]:offsets[0] + size] if size
                     else np.zeros(0, np.uint8))
        self.n = len(column)

    def names(self, lower: bool = False) -> Names:
        """Names of byte ranges; ``lower`` makes A-Z equal to a-z."""
        return Names((_LOWER_CODES if lower else _BYTE_CODES)[self.data])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word (a run without white space), and
        the first word of each text with the total at the end."""
        solid = ~SPACE[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(solid))]
        first[edges] = solid[edges]
        last[edges - 1] = solid[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)


def owner(firsts: np.ndarray) -> np.ndarray:
    """For items grouped by text, given each group's first item and the total
    at the end: the text of each item."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def lists(values: np.ndarray, firsts: np.ndarray) -> pa.ListArray:
    """An Arrow list column from values grouped by row."""
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(values))


def shingles(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all runs of ``n`` words within a text, given the words' names;
    a text with fewer words has one shingle, its whole sequence. Returns the
    names and the first shingle of each text with the total at the end."""
    counts = np.diff(firsts)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_firsts = np.concatenate([[0], np.cumsum(sizes)])
    row = owner(out_firsts)
    start = firsts[:-1][row] + np.arange(out_firsts[-1]) - out_firsts[:-1][row]
    end = np.minimum(start + n, firsts[1:][row])
    return Names(words).of(start, end), out_firsts
