"""Gradient-boosted trees with monotonic constraints, stored as flat numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete trees of one depth: node i of a tree has the children 2i+1 and 2i+2."""

    start: float
    feature: np.ndarray  # tree x inner node
    limit: np.ndarray  # rows above it go right
    value: np.ndarray  # tree x leaf


def fit_trees(
    x: np.ndarray, y: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, least: float = 5.0
) -> Trees:
    """Fit the log-odds of ``y`` (0 or 1).

    ``monotonic`` holds 1, -1 or 0 for each feature: the result never falls
    (never rises) as that feature grows.  With rows of one kind only, or none,
    the result is that kind for all (0 for none).
    """
    inner = 2**depth - 1
    mean = float(np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3))
    start = float(np.log(mean / (1 - mean)))
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not len(y) or y.min() == y.max():
        return Trees(start, feature, limit, value)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 65)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
    score = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            best = (1e-6, None, None, None)
            for f, c in enumerate(cuts):
                g = np.bincount(bins[rows, f], slope[rows], len(c) + 1).cumsum()
                h = np.bincount(bins[rows, f], curve[rows], len(c) + 1).cumsum()
                left = np.clip(g[:-1] / (h[:-1] + 1), low[i], high[i])
                right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + 1), low[i], high[i])
                gain = _gain(g[:-1], h[:-1], left) + _gain(g[-1] - g[:-1], h[-1] - h[:-1], right)
                gain -= _gain(g[-1], h[-1], np.clip(g[-1] / (h[-1] + 1), low[i], high[i]))
                allowed = (h[:-1] >= least / 4) & (h[-1] - h[:-1] >= least / 4) & (monotonic[f] * (right - left) >= 0)
                gain = np.where(allowed, gain, 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, c[k], (left[k] + right[k]) / 2)
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            if best[1] is not None:
                _, feature[t, i], limit[t, i], middle = best
                if monotonic[best[1]]:
                    below = 2 * i + (1 if monotonic[best[1]] > 0 else 2)
                    above = 2 * i + (2 if monotonic[best[1]] > 0 else 1)
                    high[below], low[above] = middle, middle
            node[rows] = 2 * i + 1 + (x[rows, feature[t, i]] > limit[t, i])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        value[t] = rate * np.clip(g / (h + 1), low[inner:], high[inner:])
        score += value[t, leaf]
    return Trees(start, feature, limit, value)


def _gain(g: np.ndarray, h: np.ndarray, value: np.ndarray) -> np.ndarray:
    return 2 * g * value - (h + 1) * value**2


def tree_scores(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of 1 for each row, all trees walked at once, a level at a time."""
    node = np.zeros((len(x), len(trees.value)), np.int64)
    every, row = np.arange(len(trees.value)), np.arange(len(x))[:, None]
    while len(x) and node[0, 0] < trees.feature.shape[1]:
        node = 2 * node + 1 + (x[row, trees.feature[every, node]] > trees.limit[every, node])
    total = trees.start + trees.value[every, node - trees.feature.shape[1]].sum(axis=1)
    return 1 / (1 + np.exp(-total))
