"""A small binary decision tree classifier that kernels can apply to the blocks of a page.

MLlib trees only predict on DataFrame rows, which would require exploding pages into one row per
block and then shuffling all the text to reassemble them.
"""

from collections.abc import Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node with a feature threshold and a subtree or predicted label per branch."""

    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def decide(tree: Tree, features: Sequence[float]) -> bool:
    """Predict the label of a single example."""
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.threshold else tree.above
    return tree


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    leaf_cost: float = 0,
) -> Tree:
    """Fit a tree using greedy Gini impurity splits and cost-complexity pruning.

    Subtrees that eliminate at most `leaf_cost` errors per additional leaf are pruned. Ties between
    splits go to the first feature, and a leaf with equal class counts predicts False.
    """

    def build_subtree(indices: np.ndarray, depth: int) -> tuple[Tree, float]:
        num_positives = int(labels[indices].sum())
        num_errors = min(num_positives, len(indices) - num_positives)
        leaf = 2 * num_positives > len(indices), num_errors + leaf_cost
        if depth == max_depth or len(indices) < 2 * min_leaf or num_errors <= leaf_cost:
            return leaf
        candidates = (
            _find_best_split(column, labels[indices], min_leaf)
            for column in features[indices].T
        )
        feature, (impurity, threshold) = min(
            enumerate(candidates), key=lambda candidate: candidate[1][0]
        )
        if np.isinf(impurity):
            return leaf
        left_mask = features[indices, feature] <= threshold
        left_tree, left_cost = build_subtree(indices[left_mask], depth + 1)
        right_tree, right_cost = build_subtree(indices[~left_mask], depth + 1)
        split = Split(feature, threshold, left_tree, right_tree), left_cost + right_cost
        return min(leaf, split, key=itemgetter(1))

    return build_subtree(np.arange(len(labels)), 0)[0]


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    cumulative_pos = np.cumsum(labels[order])
    num_left = np.arange(1, len(values))
    left_pos = cumulative_pos[:-1]
    num_right = len(values) - num_left
    right_pos = cumulative_pos[-1] - left_pos
    impurity = (
        left_pos * (num_left - left_pos) / num_left
        + right_pos * (num_right - right_pos) / num_right
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(num_left, num_right) < min_leaf)
    ] = np.inf
    best_index = impurity.argmin()
    return impurity[best_index], float(values[best_index] + values[best_index + 1]) / 2
