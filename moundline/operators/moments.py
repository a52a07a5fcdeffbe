"""Means and cross products of a few columns, from which linear models are solved exactly.

The cluster reduces any number of rows to one small matrix, and only that is collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr


@dataclass(frozen=True)
class Moments:
    """The columns' means, and for each two of them the sum of their centred products."""

    row_count: int
    means: np.ndarray
    products: np.ndarray


def compute_moments(rows: DataFrame, columns: Sequence[str]) -> Moments:
    """Takes two passes, since centring first keeps the precision and makes a constant exactly 0."""
    centres = (
        f"if(min({c}) < max({c}), avg({c}), coalesce(min({c}), 0D))" for c in columns
    )
    means = rows.selectExpr(*centres).first()
    centred = rows.withColumns(
        {c: col(c) - mean for c, mean in zip(columns, means, strict=True)}
    )
    return replace(
        _moments_from_sums(*centred.agg(*_moment_aggregates(columns)).first()),
        means=np.array(means),
    )


def compute_class_moments(
    rows: DataFrame, label: str, columns: Sequence[str]
) -> dict[Any, Moments]:
    """The moments for each of a few labels, in one pass over columns that are standardized."""
    classes = rows.groupBy(label).agg(*_moment_aggregates(columns)).collect()
    return {name: _moments_from_sums(*sums) for name, *sums in sorted(classes)}


def _moment_aggregates(columns: Sequence[str]) -> list[Column]:
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(columns, 2)]
    lists = (
        ", ".join(f"coalesce(sum({t}), 0D)" for t in terms)
        for terms in (columns, products)
    )
    return [count("*"), *(expr(f"array({sums})") for sums in lists)]


def _moments_from_sums(
    row_count: int, sums: list[float], product_sums: list[float]
) -> Moments:
    products = np.zeros((len(sums), len(sums)))
    upper = np.triu_indices_from(products)
    products[upper] = products.T[upper] = product_sums
    means = np.array(sums) / max(row_count, 1)
    return Moments(row_count, means, products - row_count * np.outer(means, means))
