"""Gradient-boosted decision trees for small tables of numeric features."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int, float]:
    """Gain, feature and threshold of the split with the largest gain (0 if none helps)."""
    best = (0.0, 0, 0.0)
    whole = gradient.sum() ** 2 / (weight.sum() + 1)
    for feature in range(x.shape[1]):
        values, place = np.unique(x[:, feature], return_inverse=True)
        if len(values) < 2:
            continue
        g = np.bincount(place, gradient).cumsum()
        w = np.bincount(place, weight).cumsum()
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - whole
        at = int(gain.argmax())
        if gain[at] > best[0] + 1e-9:
            best = (float(gain[at]), feature, float((values[at] + values[at + 1]) / 2))
    return best


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, rate: float) -> tuple:
    """A tree as nested ``(feature, threshold, below, above)`` with ``(value,)`` leaves."""
    gain, feature, threshold = _best_split(x, gradient, weight) if depth else (0.0, 0, 0.0)
    if gain <= 0:
        return (rate * float(gradient.sum() / (weight.sum() + 1)),)
    below = x[:, feature] <= threshold
    sides = (_grow(x[side], gradient[side], weight[side], depth - 1, rate) for side in (below, ~below))
    return (feature, threshold, *sides)


def _leaf(tree: tuple, row: np.ndarray) -> float:
    while len(tree) > 1:
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree[0]


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> list[tuple]:
    """Trees that add up to the log-odds of ``y`` (0 or 1) under logistic loss."""
    trees: list[tuple] = []
    odds = np.zeros(len(y))
    for _ in range(rounds):
        chance = _sigmoid(odds)
        tree = _grow(x, y - chance, chance * (1 - chance), depth, rate)
        trees.append(tree)
        odds += [_leaf(tree, row) for row in x]
    return trees


def probability(trees: list[tuple], x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row."""
    return _sigmoid(np.array([sum(_leaf(tree, row) for tree in trees) for row in x], float))
