"""Gradient-boosted trees of depth two for yes-or-no decisions on few features."""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    """The feature and cut that best separate the slopes."""
    best, found = 1e-9, (0, np.inf)
    whole = slope.sum() ** 2 / (bend.sum() + 1)
    for feature, values in enumerate(cuts):
        for cut in values:
            left = x[:, feature] <= cut
            a, b = slope[left].sum(), bend[left].sum()
            gain = a * a / (b + 1) + (slope.sum() - a) ** 2 / (bend.sum() - b + 1) - whole
            if gain > best:
                best, found = gain, (feature, float(cut))
    return found


@dataclass
class BoostedTrees:
    """A sum of trees; each has a root split, a split on both sides and four leaves."""

    start: float = 0.0
    trees: list[tuple[tuple[int, float], tuple[int, float], tuple[int, float], np.ndarray]] = field(default_factory=list)

    @staticmethod
    def _leaf(x: np.ndarray, root: tuple, left: tuple, right: tuple) -> np.ndarray:
        below = x[:, root[0]] <= root[1]
        return np.where(below, np.where(x[:, left[0]] <= left[1], 0, 1), np.where(x[:, right[0]] <= right[1], 2, 3))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The estimated probability of a yes for each row."""
        total = np.full(len(x), self.start)
        for root, left, right, values in self.trees:
            total += values[self._leaf(x, root, left, right)]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3, bins: int = 12) -> BoostedTrees:
        model = cls(float(np.log((y.sum() + 1) / ((~y).sum() + 1))))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
        for _ in range(rounds):
            chance = model.score(x)
            slope, bend = y - chance, chance * (1 - chance)
            root = _split(x, slope, bend, cuts)
            below = x[:, root[0]] <= root[1]
            left, right = (_split(x[side], slope[side], bend[side], cuts) for side in (below, ~below))
            leaf = cls._leaf(x, root, left, right)
            values = rate * np.bincount(leaf, slope, 4) / (np.bincount(leaf, bend, 4) + 1)
            model.trees.append((root, left, right, values))
        return model
