"""Gradient-boosted trees over binned features, scored as a plain SQL expression.

Training data is a table of counts per combination of bins, so its size depends
on the number of bins and never on the number of rows counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class BoostedTrees:
    """Trees of two levels; each is (feature, cut, left, right), where a side is (feature, cut, low, high)."""

    bias: float = 0.0
    trees: list[tuple] = field(default_factory=list)
    threshold: float = 0.0

    def margins(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.bias)
        for f, cut, *sides in self.trees:
            low, high = (np.where(bins[:, g] <= c, a, b) for g, c, a, b in sides)
            out += np.where(bins[:, f] <= cut, low, high)
        return out

    def margin(self, feature: Callable[[int], Column]) -> Column:
        """The same score as a column, given each feature's column."""
        def side(g, c, a, b):
            return F.when(feature(g) <= c, F.lit(a)).otherwise(F.lit(b))

        parts = [F.when(feature(f) <= cut, side(*left)).otherwise(side(*right)) for f, cut, left, right in self.trees]
        return reduce(lambda a, b: a + b, parts, F.lit(self.bias))


def _split(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray, shrink: float) -> tuple[float, tuple]:
    """The best cut of one node and the values of its two leaves."""
    best = (-1.0, (0, 0, 0.0, 0.0))
    for f in range(bins.shape[1]):
        n = int(bins[:, f].max()) + 1 if len(bins) else 1
        g = np.cumsum(np.bincount(bins[:, f], gradient, n))
        h = np.cumsum(np.bincount(bins[:, f], weight, n))
        for cut in range(n):
            rest_g, rest_h = g[-1] - g[cut], h[-1] - h[cut]
            gain = g[cut] ** 2 / (h[cut] + 1) + rest_g ** 2 / (rest_h + 1)
            if gain > best[0] + 1e-9:
                best = (gain, (f, cut, float(shrink * g[cut] / (h[cut] + 1)), float(shrink * rest_g / (rest_h + 1))))
    return best


def fit_boosted_trees(bins: Sequence[Sequence[int]], positive: Sequence[float], negative: Sequence[float],
                      trees: int = 16, shrink: float = 0.4) -> BoostedTrees:
    """Fit to weighted counts of positive and negative cases per row of ``bins`` (small integers from 0)."""
    x = np.asarray(bins, np.int64)
    pos, neg = np.asarray(positive, float), np.asarray(negative, float)
    if not len(x) or not pos.sum():
        return BoostedTrees(bias=-10.0)
    model = BoostedTrees(bias=float(np.log((pos.sum() + 1) / (neg.sum() + 1))))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-model.margins(x)))
        gradient, weight = pos * (1 - p) - neg * p, (pos + neg) * p * (1 - p)
        root = None
        for f in range(x.shape[1]):
            for cut in range(int(x[:, f].max())):
                low = x[:, f] <= cut
                left, right = (_split(x[m], gradient[m], weight[m], shrink) for m in (low, ~low))
                if root is None or left[0] + right[0] > root[0] + 1e-9:
                    root = (left[0] + right[0], (f, cut, left[1], right[1]))
        if root is None:
            break
        model.trees.append(root[1])
    return model


def calibrate(model: BoostedTrees, bins: Sequence[Sequence[int]], positive: Sequence[float], negative: Sequence[float],
              precision: float) -> BoostedTrees:
    """Set the lowest threshold whose cases, on data not used for fitting, are positive at the wanted rate."""
    x = np.asarray(bins, np.int64)
    if not len(x) or not model.trees:
        model.threshold = float("inf")
        return model
    score = model.margins(x)
    order = np.argsort(-score, kind="stable")
    pos, neg = np.cumsum(np.asarray(positive, float)[order]), np.cumsum(np.asarray(negative, float)[order])
    last = np.r_[np.diff(score[order]) != 0, True]
    good = np.flatnonzero(last & (pos >= precision * (pos + neg)) & (pos > 0))
    model.threshold = float(score[order][good[-1]]) if len(good) else float("inf")
    return model
