"""Decompose each prediction into exact Shapley values, one per feature.

Excluded features are marginalized using the training row counts at each split (Lundberg et al.,
2020). A leaf's attributions to the features on its path then depend only on which path conditions
a pitch satisfies. Attributions are therefore precomputed in small tables for groups of adjacent
leaves, and explaining a pitch takes one lookup per table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, struct

from moundline.models.run_value import ensemble, feature_order, score
from moundline.models.store import ModelStore
from moundline.session import pickle_module_by_value

# A (feature index, threshold) pair.
Split = tuple[int, float]

# Leaves share a lookup table while their paths have at most this many distinct splits in total.
_SPLITS_PER_TABLE = 8


@dataclass(frozen=True)
class Condition:
    """A feature's interval on a leaf's path, and the fraction of training rows that pass it."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


@dataclass(frozen=True)
class Leaf:
    """A leaf's weighted value and its path conditions, keyed by feature index."""

    value: float
    conditions: dict[int, Condition]

    def splits(self) -> set[Split]:
        """Return the splits that determine whether a pitch reaches this leaf."""
        return {
            (feature, bound)
            for feature, condition in self.conditions.items()
            for bound in (condition.above, condition.up_to)
            if math.isfinite(bound)
        }

    def expected_value(self) -> float:
        """Return the leaf's contribution to the prediction when no feature is known."""
        return self.value * math.prod(
            condition.share for condition in self.conditions.values()
        )

    def credits(self, exceeds_split: dict[Split, np.ndarray]) -> np.ndarray:
        """Compute each condition's Shapley value, given which splits each case exceeds."""
        fractions = np.array(
            [[condition.share] for condition in self.conditions.values()]
        )
        satisfied = np.array(
            [
                exceeds_split.get((feature, c.above), 1)
                * (1 - exceeds_split.get((feature, c.up_to), 0))
                for feature, c in self.conditions.items()
            ]
        )
        # A Shapley value integrates a feature's marginal gain over the probability (0 to 1) that
        # each other feature is known. The gain is a polynomial, so quadrature is exact.
        nodes, weights = np.polynomial.legendre.leggauss(len(satisfied))
        gains = np.zeros(satisfied.shape)
        for probability, weight in zip((nodes + 1) / 2, weights / 2, strict=True):
            pass_probs = probability * satisfied + (1 - probability) * fractions
            gains += (
                weight * (satisfied - fractions) * pass_probs.prod(axis=0) / pass_probs
            )
        return self.value * gains


@dataclass(frozen=True)
class CreditTable:
    """Feature attributions for a group of leaves, indexed by a bitmask of exceeded splits."""

    splits: list[Split]
    credits: dict[int, np.ndarray]

    @classmethod
    def of(cls, leaves: Sequence[Leaf]) -> "CreditTable":
        """Build the combined lookup table for the given leaves."""
        splits = sorted(set().union(*(leaf.splits() for leaf in leaves)))
        bitmasks = np.arange(2 ** len(splits))
        exceeds_split = {
            split: (bitmasks >> bit) & 1 for bit, split in enumerate(reversed(splits))
        }
        attributions = {}
        for leaf in leaves:
            for feature, values in zip(
                leaf.conditions, leaf.credits(exceeds_split), strict=True
            ):
                attributions[feature] = attributions.get(feature, 0.0) + values
        return cls(splits, attributions)

    def add_to(
        self, totals: np.ndarray, exceeds_split: dict[Split, np.ndarray]
    ) -> None:
        """Look up each pitch's attributions and add them to `totals` (one row per feature)."""
        bitmask = np.zeros(
            totals.shape[1], dtype=np.min_scalar_type(2 ** len(self.splits) - 1)
        )
        for split in self.splits:
            bitmask += bitmask + exceeds_split[split]
        indices = bitmask.astype(np.intp)
        for feature, values in self.credits.items():
            totals[feature] += values.take(indices)


def build_attribution_tables(leaves: Sequence[Leaf]) -> list[CreditTable]:
    """Build lookup tables covering every leaf that has at least one condition."""
    groups, splits = [], set()
    for leaf in (leaf for leaf in leaves if leaf.conditions):
        splits |= leaf.splits()
        if not groups or len(splits) > _SPLITS_PER_TABLE:
            groups.append([])
            splits = leaf.splits()
        groups[-1].append(leaf)
    return [CreditTable.of(group) for group in groups]


def _iter_leaves(
    nodes: dict[int, Row], node: Row, weight: float, conditions: dict[int, Condition]
) -> Iterator[Leaf]:
    if node.leftChild < 0:
        yield Leaf(weight * node.prediction, conditions)
        return
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    current = conditions.get(feature, Condition())
    for child, lower, upper in (
        (nodes[node.leftChild], current.above, min(current.up_to, threshold)),
        (nodes[node.rightChild], max(current.above, threshold), current.up_to),
    ):
        narrowed = Condition(
            lower, upper, current.share * child.rawCount / node.rawCount
        )
        yield from _iter_leaves(nodes, child, weight, conditions | {feature: narrowed})


def load_leaves(store: ModelStore, tree_weights: list[float]) -> list[Leaf]:
    """Collect a saved model's leaves; their count is bounded by hyperparameters, not data size."""
    trees: list[dict[int, Row]] = [{} for _ in tree_weights]
    for tree_id, node in store.tree_nodes().select("treeID", "nodeData").collect():
        trees[tree_id][node.id] = node
    return [
        leaf
        for nodes, weight in zip(trees, tree_weights, strict=True)
        for leaf in _iter_leaves(nodes, nodes[0], weight, {})
    ]


def explain(store: ModelStore, pitches: DataFrame) -> DataFrame:
    """Decompose each pitch's `prediction` into `base_value` plus one contribution per feature.

    Pitches missing a feature are dropped. `top_feature` has the largest absolute contribution.
    """
    model = store.load()
    features = feature_order(model)
    leaves = load_leaves(store, ensemble(model).treeWeights)
    tables = build_attribution_tables(leaves)
    splits = {split for table in tables for split in table.splits}
    pickle_module_by_value(__name__)

    @arrow_udf(", ".join(f"{name} double" for name in features))
    def compute_contributions(*batch: pa.Array) -> pa.Array:
        columns = np.array(
            [values.to_numpy(zero_copy_only=False) for values in batch], float
        )
        exceeds_split = {
            split: (columns[split[0]] > split[1]).view(np.uint8) for split in splits
        }
        totals = np.zeros(columns.shape)
        for table in tables:
            table.add_to(totals, exceeds_split)
        return pa.StructArray.from_arrays(list(totals), features)

    contributions = {name: col("parts")[name] for name in features}
    magnitudes = (
        struct(F.abs(value), lit(name).alias("name"))
        for name, value in contributions.items()
    )
    return (
        score(model, pitches)
        .filter("scored")
        .withColumn("parts", compute_contributions(*features))
        .select(
            "pitch_id",
            "prediction",
            lit(sum(leaf.expected_value() for leaf in leaves)).alias("base_value"),
            *(
                value.alias(f"{name}_contribution")
                for name, value in contributions.items()
            ),
            greatest(*magnitudes)["name"].alias("top_feature"),
        )
    )
