"""Suffix arrays by two-stage sorting, and the windows of a text that occur in it again."""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Where the suffixes of ``text`` start, in the order of their first ``depth`` bytes.

    Only suffixes smaller than the one that starts a byte later are sorted directly.  Any
    other suffix follows its successor in the array, so one scan from left to right finds
    it there and puts it at the next free place of its first byte's bucket, in front of the
    directly sorted ones.
    """
    size = len(text)
    values = np.frombuffer(text, dtype=np.uint8)
    rises = np.zeros(size, dtype=bool)
    steps = np.diff(values.astype(np.int16))
    changes = np.flatnonzero(steps)
    if len(changes):                                    # a run of equal bytes goes where the run's end goes
        until = changes[-1] + 1
        rises[:until] = steps[changes[np.searchsorted(changes, np.arange(until))]] > 0
    direct = sorted(np.flatnonzero(rises).tolist(), key=lambda start: text[start:start + depth])

    bucket = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=256))])
    rising = np.bincount(values[rises], minlength=256)
    order = np.empty(size, dtype=np.int64)
    order[np.repeat(bucket[1:] - np.cumsum(rising), rising) + np.arange(len(direct))] = direct
    order, free, falls = order.tolist(), bucket.tolist(), (~rises).tolist()
    if size:
        order[free[text[-1]]] = size - 1                # the empty suffix comes before all
        free[text[-1]] += 1
    for place in range(size):
        start = order[place] - 1
        if start >= 0 and falls[start]:
            order[free[text[start]]] = start
            free[text[start]] += 1
    return np.array(order, dtype=np.int64)


def equal_windows(text: bytes, starts: np.ndarray, length: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The given starts in suffix order, and whether each shares ``length`` bytes with the one before."""
    wanted = np.zeros(len(text), dtype=bool)
    wanted[starts] = True
    order = suffix_array(text, depth)
    order = order[wanted[order]]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, dtype=np.uint8), length)
    again = np.zeros(len(order), dtype=bool)
    for i in range(1, len(order), 1 << 16):
        part = slice(i, i + (1 << 16))
        again[part] = (windows[order[part]] == windows[order[i - 1:i - 1 + len(order[part])]]).all(axis=1)
    return order, again
