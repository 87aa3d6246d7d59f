"""Histogram gradient-boosted trees for two classes, flattened into arrays.

Features are cut into quantile bins once. Each tree grows level by level: a
histogram of gradients per node, feature and bin gives the best split of every
node at a depth at the same time. Trees are complete, so a tree is three plain
arrays and scoring a batch of rows is one array step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete trees: node i has children 2i+1 and 2i+2; a row goes right when its feature exceeds the threshold."""

    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray  # tree, inner node
    value: np.ndarray  # tree, leaf
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row of features."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Forest:
    """Fit a forest with logistic loss. Without rows of both classes it gives the share of class 1 (0.5 without rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if len(set(labels.tolist())) < 2:
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    width = rows.shape[1]
    cuts = np.quantile(rows, np.arange(1, bins) / bins, axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)], axis=1)
    total = np.full(len(rows), start)
    out: tuple[list, list, list] = ([], [], [])
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            sums = [
                np.bincount(cell.ravel(), np.repeat(x, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                for x in (gradient, curvature)
            ]
            (g, h), (all_g, all_h) = [s[..., :-1] for s in sums], [s[..., -1:] for s in sums]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            split = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            chosen, at = best // (bins - 1), best % (bins - 1)
            feature[first : first + count] = chosen
            threshold[first : first + count] = np.where(split, cuts[at, chosen], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + ridge)
        total += value[leaf]
        for store, new in zip(out, (feature, threshold, value)):
            store.append(new)
    return Forest(*map(np.array, out), start)
