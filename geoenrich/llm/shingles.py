"""Sets of word shingles of whole texts, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geoenrich.llm.words import find_words, mix, range_hash, running_hash

SHINGLE_WORDS = 5


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words, A-Z as a-z.

    A text with fewer words is one run; null texts and texts without words have none.
    """
    words = find_words(column)
    sums, first, counts = running_hash(words.hashes(lower=True)), words.first, words.counts
    sets = []
    for start, count in zip(first[:-1].tolist(), counts.tolist()):
        length = min(size, count)
        at = np.arange(start, start + count - length + 1 if count else start)
        sets.append(np.unique(range_hash(sums, at, at + length)))
    return sets


class MinHash:
    """Signatures of ``bands * rows`` minima; two sets agree in one with probability J."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        random = np.random.Generator(np.random.PCG64(7))           # the same in every run
        self.factor = random.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = random.integers(0, 2**32, bands * rows, dtype=np.uint32)
        self.weights = random.integers(0, 2**63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, shingles: np.ndarray, block: int = 2_048) -> np.ndarray:
        least = np.full(len(self.factor), 2**32 - 1, dtype=np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), block):
            np.minimum(least, (short[i:i + block, None] * self.factor + self.shift).min(axis=0), out=least)
        return least

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One key per band; the band's number takes part, so keys of different bands differ."""
        parts = signature.reshape(self.bands, self.rows).astype(np.uint64) + np.uint64(1)
        return mix((parts * self.weights).sum(axis=1, dtype=np.uint64) + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` hundredths of their union."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
