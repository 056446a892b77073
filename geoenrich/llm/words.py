"""Whole texts as numpy arrays: word positions, word hashes and hashes of word runs.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, the same words as ``[^\\x20\\x09-\\x0D]+`` finds in the decoded text.
The functions work on a slice of an Arrow text column at once, so the cost per word is a
few array operations; slices are cut at documents and hold about ``SLICE_BYTES`` of text
(or one longer document), which bounds the arrays in a task.

Hashes are 64-bit sums of a random value per byte times a power of an odd base, so the
hash of any range is the difference of two running sums; a final mix spreads the bits.
They depend on the bytes alone and are equal in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20_260_101))
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of ``base`` modulo 2**64, extended when a longer text arrives."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 1 << 16) * 5 // 4, self.base, dtype=np.uint64)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


_up, _down = _Powers(_BASE), _Powers(_INVERSE)


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running sums ``s`` of length n + 1; ``range_hash`` reads any range off them."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _up(len(values)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray, spread: bool = True) -> np.ndarray:
    """Hash of the values from ``start`` up to ``end``, whatever their position.

    Without ``spread`` the final mix is left out; then only the high bits are well spread.
    """
    hashes = (sums[end] - sums[start]) * _down(len(sums))[start]
    return mix(hashes) if spread else hashes


@dataclass
class Words:
    """The words of a slice of texts; ``first`` has each text's first word, then the total."""

    data: np.ndarray      # the slice's bytes
    offsets: np.ndarray   # where each text starts in them, then their number
    start: np.ndarray     # per word: its first byte
    end: np.ndarray       # per word: the byte after its last
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """Per word, the index of its text in the slice."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Per word, its 64-bit hash; with ``lower``, A-Z count as a-z."""
        data = _LOWER[self.data] if lower else self.data
        return range_hash(running_hash(BYTE_VALUES[data]), self.start, self.end)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offset in them; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]      # texts follow each other without a gap
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches at rows so that each piece holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.diff(text_bytes(batch.column(text))[1])
        piece = np.cumsum(lengths) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
