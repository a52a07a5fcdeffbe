import math

import numpy as np
import pytest

from moundline.models.explanations import (
    Condition,
    Leaf,
    build_attribution_tables,
    explain,
)
from moundline.pitching.features import FEATURES

CONTRIBUTION_COLUMNS = [f"{name}_contribution" for name in FEATURES]

# All feature subsets, encoded as bitmasks.
SUBSET_MASKS = np.arange(2 ** len(FEATURES))


def compute_subset_expectations(nodes, node, feature_values):
    """Return the tree's expected prediction for each subset of known features."""
    if node.leftChild < 0:
        return np.full(len(SUBSET_MASKS), node.prediction)
    feature_index = node.split.featureIndex
    left = nodes[node.leftChild]
    goes_left = feature_values[feature_index] <= node.split.leftCategoriesOrThreshold[0]
    left_weight = np.where(
        SUBSET_MASKS >> feature_index & 1, goes_left, left.rawCount / node.rawCount
    )
    right_expectations = compute_subset_expectations(
        nodes, nodes[node.rightChild], feature_values
    )
    return (
        left_weight * compute_subset_expectations(nodes, left, feature_values)
        + (1 - left_weight) * right_expectations
    )


def compute_shapley_value(subset_values, feature_index):
    num_features = len(FEATURES)
    feature_bit = 1 << feature_index
    return sum(
        (subset_values[mask | feature_bit] - subset_values[mask])
        / num_features
        / math.comb(num_features - 1, mask.bit_count())
        for mask in SUBSET_MASKS.tolist()
        if not mask & feature_bit
    )


def test_attribution_table_contains_only_decision_path_features():
    low = Condition(up_to=1.0, share=0.75)
    high = Condition(above=1.0, share=0.25)
    (table,) = build_attribution_tables([Leaf(0.0, {4: low}), Leaf(8.0, {4: high})])
    assert list(table.credits) == [4]
    assert table.credits[4] == pytest.approx([-2.0, 6.0])
