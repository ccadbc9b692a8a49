"""Histogram gradient-boosted trees for yes/no labels, kept as flat arrays so
that numpy passes all rows through all trees at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of the arrays; the children of node i
    are 2i+1 (value up to the threshold) and 2i+2."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, x: np.ndarray, rows_at_once: int = 2_000) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        found = np.full(len(x), self.start)
        trees = np.arange(len(self.feature))
        for a in range(0, len(x), rows_at_once):
            part = x[a : a + rows_at_once]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(self.depth):
                seen = np.take_along_axis(part, self.feature[trees, node], axis=1)
                node = 2 * node + 1 + (seen > self.threshold[trees, node])
            found[a : a + rows_at_once] += self.value[trees, node].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(found, -30, 30)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 1.0, least_rows: float = 1.0
) -> BoostedTrees:
    """Fits trees to rows of features and their labels (0 or 1).

    Features are cut into at most BINS bins at their quantiles; every split is
    the best one over the histograms of gradients. Without rows the score is
    one half for everything, and with labels of one kind that label's share,
    drawn a little towards one half.
    """
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    shape = (trees, 2 ** (depth + 1) - 1)
    feature, threshold, value = np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    if n == 0 or y.min() == y.max():
        return BoostedTrees(start, feature[:0], threshold[:0], value[:0], depth)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for f in range(width)]
    codes = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    slots = codes + np.arange(width) * BINS
    score = np.full(n, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth + 1):
            first, count = 2**level - 1, 2**level
            place = node - first
            value[tree, first : first + count] = (
                rate * np.bincount(place, slope, count) / (np.bincount(place, bend, count) + ridge)
            )
            if level == depth:
                break
            flat = (place[:, None] * (width * BINS) + slots).ravel()
            sums = [np.bincount(flat, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS) for v in (slope, bend)]
            left_s, left_b = (s.cumsum(axis=2) for s in sums)
            all_s, all_b = left_s[:, :, -1:], left_b[:, :, -1:]
            right_s, right_b = all_s - left_s, all_b - left_b
            gain = left_s**2 / (left_b + ridge) + right_s**2 / (right_b + ridge) - all_s**2 / (all_b + ridge)
            gain[(left_b < least_rows * 0.05) | (right_b < least_rows * 0.05)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            split = gain.reshape(count, -1).max(axis=1) > 1e-9
            f, b = best // BINS, best % BINS
            feature[tree, first : first + count] = f
            threshold[tree, first : first + count] = [
                cuts[i][j] if ok and j < len(cuts[i]) else np.inf for i, j, ok in zip(f, b, split)
            ]
            # a node without a split sends all rows left
            node = 2 * node + 1 + (x[np.arange(n), f[place]] > threshold[tree, node])
        score += value[tree, node]
    return BoostedTrees(start, feature, threshold, value, depth)
