"""Small gradient-boosted trees for yes-or-no questions with a few whole-number features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting with trees of two levels."""

    def __init__(self, rows: np.ndarray, answers: np.ndarray, trees: int = 60, rate: float = 0.3):
        self.trees, self.rate = [], rate
        score = np.zeros(len(rows))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = answers - chance, chance * (1 - chance)
            root = self.best_split(rows, slope, curve)
            above = rows[:, root[0]] > root[1]
            tree = [root]
            for side in (~above, above):
                split = self.best_split(rows[side], slope[side], curve[side])
                high = rows[:, split[0]] > split[1]
                leaves = [slope[part].sum() / (curve[part].sum() + 1)
                          for part in (side & ~high, side & high)]
                tree.append((*split, *leaves))
            self.trees.append(tree)
            score += rate * self.leaves(tree, rows)

    @staticmethod
    def best_split(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, int]:
        """The feature and the bound that gain most."""
        best, split = -1.0, (0, 0)
        for feature in range(rows.shape[1]):
            values = rows[:, feature]
            slopes, curves = np.bincount(values, slope), np.bincount(values, curve)
            low, weight = np.cumsum(slopes)[:-1], np.cumsum(curves)[:-1]
            gain = low**2 / (weight + 1) + (slopes.sum() - low)**2 / (curves.sum() - weight + 1)
            if len(gain) and gain.max() > best:
                best, split = gain.max(), (feature, int(gain.argmax()))
        return split

    @staticmethod
    def leaves(tree: list[tuple], rows: np.ndarray) -> np.ndarray:
        (feature, bound), low, high = tree
        values = [np.where(rows[:, f] > b, more, less) for f, b, less, more in (low, high)]
        return np.where(rows[:, feature] > bound, values[1], values[0])

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """The probability of yes for each row."""
        score = sum((self.rate * self.leaves(tree, rows) for tree in self.trees), np.zeros(len(rows)))
        return 1 / (1 + np.exp(-score))
