"""Gradient-boosted decision trees for small, dense feature tables."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32
_RIDGE = 1.0


@dataclass
class BoostedTrees:
    """Binary classifier: level by level, each node of a tree asks whether a feature exceeds a cut.

    ``trees`` holds (features, cuts, steps) with the nodes of level d at 2**d - 1 onwards.
    """

    base: float
    depth: int
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def logits(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, steps in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += steps[node - (2 ** self.depth - 1)]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4,
                      rate: float = 0.2) -> BoostedTrees:
    """Fit logistic loss over binned features; every tree is grown to the full depth."""
    n, width = x.shape
    cuts = np.stack([np.quantile(x[:, k], np.arange(1, BINS) / BINS, method="nearest")
                     for k in range(width)])
    binned = np.stack([np.searchsorted(cuts[k], x[:, k], "left") for k in range(width)], 1)
    share = (y.sum() + 1) / (n + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), depth)
    total = np.full(n, model.base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        features, thresholds = (np.zeros(2 ** depth - 1, t) for t in (np.int64, float))
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            slot = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            g, w = (np.bincount(slot.ravel(), np.repeat(v, width), minlength=count * width * BINS)
                    .reshape(count, width, BINS).cumsum(axis=2) for v in (gradient, weight))
            gain = (g ** 2 / (w + _RIDGE) + (g[..., -1:] - g) ** 2 / (w[..., -1:] - w + _RIDGE))
            best = gain[..., :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            features[first:first + count], thresholds[first:first + count] = feature, cuts[feature, cut]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(n), feature[own]] > cut[own])
        leaf = node - (2 ** depth - 1)
        g, w = (np.bincount(leaf, v, minlength=2 ** depth) for v in (gradient, weight))
        steps = rate * g / (w + _RIDGE)
        model.trees.append((features, thresholds, steps))
        total += steps[leaf]
    return model
