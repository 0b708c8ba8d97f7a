"""Gradient-boosted trees for small training sets, scored in NumPy inside tasks."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: logistic loss, shallow trees, shrinkage.

    Each tree is a list of ``(feature, threshold, left, right, value)``; rows with
    a value up to the threshold go left, and a leaf has feature -1.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 16):
        self.count, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[list[tuple]] = []
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[:-1], method="lower"))
                for column in x.T]
        margin = np.full(len(y), self.start)
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-margin))
            tree: list[tuple] = []
            self._grow(tree, x, y - p, p * (1 - p), cuts, np.arange(len(y)), self.depth)
            self.trees.append(tree)
            margin += self._walk(tree, x)
        return self

    def _grow(self, tree, x, slope, weight, cuts, rows, depth) -> int:
        def gain(of):
            return slope[of].sum() ** 2 / (weight[of].sum() + 1)

        best = (1e-6, -1, 0.0)
        if depth and len(rows) > 20:
            here = gain(rows)
            for feature, values in enumerate(cuts):
                column = x[rows, feature]
                for cut in values:
                    low = column <= cut
                    if low.any() and not low.all():
                        found = gain(rows[low]) + gain(rows[~low]) - here
                        if found > best[0]:
                            best = (found, feature, float(cut))
        at = len(tree)
        value = self.rate * slope[rows].sum() / (weight[rows].sum() + 1)
        tree.append((-1, 0.0, 0, 0, float(value)))
        if best[1] >= 0:
            low = x[rows, best[1]] <= best[2]
            sides = [self._grow(tree, x, slope, weight, cuts, side, depth - 1) for side in (rows[low], rows[~low])]
            tree[at] = (best[1], best[2], *sides, 0.0)
        return at

    @staticmethod
    def _walk(tree, x) -> np.ndarray:
        out = np.empty(len(x))
        pending = [(0, np.arange(len(x)))]
        while pending:
            at, rows = pending.pop()
            feature, cut, left, right, value = tree[at]
            if feature < 0:
                out[rows] = value
            else:
                low = x[rows, feature] <= cut
                pending += [(left, rows[low]), (right, rows[~low])]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = self.start + sum(self._walk(tree, x) for tree in self.trees)
        return 1 / (1 + np.exp(-margin))
