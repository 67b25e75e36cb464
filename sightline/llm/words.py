"""Vectorised word hashing over the raw bytes of an Arrow text column.

A batch of texts is read as one byte buffer, so no Python object is made for a
word. Slices keep the temporary arrays bounded however large a batch is; only a
single text longer than a slice makes its slice larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
LOWER_CODES = CODES[LOWER]


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(1 << max(n, 1).bit_length(), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= SLICE_BYTES + 1:  # a longer text's table isn't kept
            _powers[base] = table
    return table


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of bounded total size; null texts are empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, ...]:
    """Starts and ends of all words, and the position among them of each row's first word.

    Words are maximal runs of bytes outside ``space`` and never cross a row border.
    The last array has one entry more than there are rows.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~space[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (border | ~before))
    ends = np.flatnonzero(before & (border | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and the position of each row's first word."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends, LOWER_CODES), first


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


class IdStore:
    """Token ids of text spans seen lately, by the spans' hashes.

    Holds at most ``limit`` spans beside those of the latest slice. Two different
    spans among n stored ones share a 64-bit hash with a chance of about n * n / 2**65.
    """

    def __init__(self, limit: int = 1_500_000):
        self._limit = limit
        self._keys, self._starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted distinct ``keys`` are not stored; drops others first when full."""
        if not len(self._keys):
            return np.ones(len(keys), bool)
        found = self._keys[np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)] == keys
        if len(self._keys) + len(keys) - found.sum() > self._limit:
            at = np.searchsorted(self._keys, keys[found])
            self._ids = self._ids[runs(self._starts[at], self._sizes[at])]
            self._keys, self._sizes = self._keys[at], self._sizes[at]
            self._starts = np.cumsum(self._sizes) - self._sizes
        return ~found

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Store new spans: ``ids`` holds ``sizes[i]`` ids for each key in turn."""
        keys = np.concatenate([self._keys, keys])
        order = np.argsort(keys, kind="stable")
        starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
        self._keys, self._starts = keys[order], starts[order]
        self._sizes = np.concatenate([self._sizes, sizes])[order]
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])

    def ids_of(self, keys: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the spans ``keys[inverse]`` in turn, and how many each span has."""
        at = np.searchsorted(self._keys, keys)[inverse]
        sizes = self._sizes[at]
        return self._ids[runs(self._starts[at], sizes)], sizes
