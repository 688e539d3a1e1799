"""Gradient-boosted trees with monotonic constraints, stored as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """All trees of one model, node beside node.

    A node sends a row left when ``x[feature] <= threshold``. Leaves point to themselves, so every
    row can take ``depth`` steps in every tree without a test for the end.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The chance of the positive class per row of ``x``."""
        score = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                goes_left = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            score += self.value[node]
        return 1 / (1 + np.exp(-score))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    least: int = 5,
    ridge: float = 1.0,
) -> Forest:
    """Boost ``trees`` trees on the log loss.

    ``monotone`` holds +1, -1 or 0 per column: whether the chance may only rise or only fall with it.
    A split that breaks its column's sign is not taken, and the midpoint of its two leaf values bounds
    both subtrees, so the constraint holds for the whole tree. With no rows, or one class only, the
    model has no trees and returns the smoothed share of positives.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], 1)
        score = np.full(len(y), base)

        def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
            chance = 1 / (1 + np.exp(-score[rows]))
            slope, weight = y[rows] - chance, chance * (1 - chance)
            total_g, total_h = slope.sum(), weight.sum()
            at = len(nodes)
            nodes.append([0, np.inf, at, at, rate * float(np.clip(total_g / (total_h + ridge), low, high))])
            best = (1e-6, -1, -1, 0.0, 0.0)
            for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * least else ():
                size = len(cuts[f]) + 1
                g, h, n = (np.cumsum(np.bincount(binned[rows, f], w, size))[:-1] for w in (slope, weight, None))
                a = np.clip(g / (h + ridge), low, high)
                b = np.clip((total_g - g) / (total_h - h + ridge), low, high)
                gain = g * a - a * a * (h + ridge) / 2 + (total_g - g) * b - b * b * (total_h - h + ridge) / 2
                gain -= total_g**2 / (total_h + ridge) / 2
                gain[(n < least) | (len(rows) - n < least) | (monotone[f] * (b - a) < 0)] = -1
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, k, a[k], b[k])
            if best[1] >= 0:
                _, f, k, a, b = best
                middle = (a + b) / 2
                sides = [(low, high), (low, high)]
                if monotone[f] > 0:
                    sides = [(low, middle), (middle, high)]
                elif monotone[f] < 0:
                    sides = [(middle, high), (low, middle)]
                goes_left = binned[rows, f] <= k
                children = [grow(rows[m], level + 1, *s) for m, s in zip((goes_left, ~goes_left), sides, strict=True)]
                nodes[at][:4] = [f, float(cuts[f][k]), *children]
            return at

        for _ in range(trees):
            roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
            tree = _forest(nodes, roots[-1:], depth, 0.0)
            chance = tree.probability(x)
            score += np.log(chance / (1 - chance))
    return _forest(nodes, roots, depth, base)


def _forest(nodes: list[list[float]], roots: list[int], depth: int, base: float) -> Forest:
    columns = np.array(nodes, float).reshape(-1, 5).T
    f, left, right = (columns[i].astype(np.int64) for i in (0, 2, 3))
    return Forest(f, columns[1], left, right, columns[4], np.array(roots, np.int64), depth, base)
