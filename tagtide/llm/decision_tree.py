"""A small binary decision tree that is fitted in memory and evaluated inside tasks."""

from dataclasses import dataclass

import numpy as np

# A leaf needs this many examples, so that no split exists only to explain a single one.
_MIN_SAMPLES_LEAF = 2


@dataclass(frozen=True)
class Split:
    """Rows whose `feature` is at most `threshold` go `low`, the others `high`."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit(features: np.ndarray, labels: np.ndarray, max_depth: int) -> Tree:
    """Split greedily by Gini impurity. A leaf answers with its majority, and True on a tie."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or (labels == majority).all():
        return majority
    cuts = [
        (*_find_best_split(column, labels), index)
        for index, column in enumerate(features.T)
    ]
    impurity, threshold, feature = min(cuts, key=lambda cut: cut[0])
    if impurity == np.inf:
        return majority
    is_low = features[:, feature] <= threshold
    low = fit(features[is_low], labels[is_low], max_depth - 1)
    high = fit(features[~is_low], labels[~is_low], max_depth - 1)
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """The tree's answer for each row of `features`."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    answers = np.empty(len(features), bool)
    for side, rows in ((tree.low, is_low), (tree.high, ~is_low)):
        if rows.any():
            answers[rows] = predict(side, features[rows])
    return answers


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The lowest weighted impurity that a threshold on `values` gives, and that threshold."""
    levels, level = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return np.inf, 0.0
    below = np.bincount(level).cumsum()[:-1]
    true_below = np.bincount(level, labels).cumsum()[:-1]
    above = len(labels) - below
    true_above = labels.sum() - true_below
    impurity = true_below * (1 - true_below / below) + true_above * (
        1 - true_above / above
    )
    impurity[np.minimum(below, above) < _MIN_SAMPLES_LEAF] = np.inf
    best = impurity.argmin()
    return round(float(impurity[best]), 9), float(levels[best : best + 2].mean())
