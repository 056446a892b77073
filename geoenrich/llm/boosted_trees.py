"""Gradient-boosted decision trees for a yes-or-no target, small enough to train in numpy.

Every tree is a complete binary tree held in flat arrays: the children of node ``i`` are
``2 i + 1`` and ``2 i + 2``, so a batch of rows descends all trees with array operations.
Features can be constrained: with direction 1 a larger value never lowers the score, with
-1 it never raises it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` per tree and inner node, ``value`` per tree and leaf."""

    depth: int
    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the target for each row of features."""
        total, index = np.full(len(rows), self.prior), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(gradient: np.ndarray, weight: np.ndarray, directions: Sequence[int], low: float, high: float,
                penalty: float, least: float) -> tuple[float, int, int, float, float]:
    """Gain, feature, bin and both leaf values of the best allowed cut of one node.

    ``gradient`` and ``weight`` hold sums per feature and bin; a cut puts bins up to and
    including the returned one to the left.
    """
    g, w = np.cumsum(gradient, axis=1)[:, :-1], np.cumsum(weight, axis=1)[:, :-1]
    g_all, w_all = gradient[0].sum(), weight[0].sum()
    left = np.clip(g / (w + penalty), low, high)
    right = np.clip((g_all - g) / (w_all - w + penalty), low, high)
    whole = np.clip(g_all / (w_all + penalty), low, high)
    reached = lambda value, g, w: value * g - 0.5 * value**2 * (w + penalty)
    gain = reached(left, g, w) + reached(right, g_all - g, w_all - w) - reached(whole, g_all, w_all)
    against = np.asarray(directions)[:, None] * (right - left) < 0
    gain[against | (w < least) | (w_all - w < least)] = 0
    at = np.unravel_index(np.argmax(gain), gain.shape)
    return gain[at], int(at[0]), int(at[1]), left[at], right[at]


def train(rows: np.ndarray, target: np.ndarray, directions: Sequence[int], trees: int = 60, depth: int = 3,
          rate: float = 0.2, bins: int = 64, penalty: float = 1.0, least: float = 2.0) -> Trees:
    """Fit trees to ``target`` (0 or 1) by second-order boosting over binned features.

    ``least`` is the smallest weight of a leaf.  Without rows the result scores 0.5, with
    one kind of target only it scores that kind's smoothed share.
    """
    rows, target = np.asarray(rows, dtype=float), np.asarray(target, dtype=float)
    share = (target.sum() + 0.5) / (len(target) + 1)
    prior, inner = float(np.log(share / (1 - share))), 2**depth - 1
    features = len(directions)
    model = Trees(depth, prior, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)))
    if not len(rows):
        return model
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(features)])
    total = np.full(len(rows), prior)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = target - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        limits, values = {0: (-np.inf, np.inf)}, {0: 0.0}
        for i in range(inner):
            low, high = limits[i]
            here = np.flatnonzero(node == i)
            sums = [np.stack([np.bincount(binned[f, here], x[here], bins) for f in range(features)]) for x in (gradient, weight)]
            gain, feature, cut, left, right = _best_split(*sums, directions, low, high, penalty, least)
            if gain <= 1e-9:                       # everything goes left, with the node's own value
                limits[2 * i + 1] = limits[2 * i + 2] = (low, high)
                values[2 * i + 1] = values[2 * i + 2] = values[i]
                node[here] = 2 * i + 1
                continue
            model.feature[t, i], model.threshold[t, i] = feature, cuts[feature][cut]
            middle, direction = (left + right) / 2, directions[feature]
            limits[2 * i + 1] = (low, middle) if direction > 0 else (middle, high) if direction < 0 else (low, high)
            limits[2 * i + 2] = (middle, high) if direction > 0 else (low, middle) if direction < 0 else (low, high)
            values[2 * i + 1], values[2 * i + 2] = left, right
            node[here] = 2 * i + 1 + (binned[feature, here] > cut)
        model.value[t] = [rate * values[i] for i in range(inner, 2 * inner + 1)]
        total += model.value[t][node - inner]
    return model
