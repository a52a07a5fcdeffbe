"""K-means on a few standardized features, with results that are independent of partitioning.

MLlib initializes its centres from a sample that depends on the partitioning, and may leave a
cluster empty. Here the initial centres come from a coarse histogram of all points, whose size is
bounded by the grid. They are close enough to the final centres that Lloyd's algorithm converges on
the full dataset within a few iterations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    rint,
    sqrt,
    struct,
)

from moundline.operators.scaling import clip

type Centre = Sequence[float]

# Histogram cells are a third of a standard deviation wide, clipped to +/-4 standard deviations.
_CELLS_PER_UNIT = 3
_GRID_CLIP_LIMIT = 4.0

_NUM_INIT_RUNS = 6
_INIT_ITERATIONS = 25
_MAX_ITERATIONS = 200
_REASSIGNMENT_TOLERANCE = 0.005

# Centres are rounded to this many decimals to mask floating-point noise from summation order.
_DECIMALS = 9


class Cluster(NamedTuple):
    """A cluster's point count and centroid."""

    size: int
    centre: Centre


def fit_k_means(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> tuple[DataFrame, list[Cluster]]:
    """Return the points with `cluster_id` and `distance` to their centroid, and the clusters.

    No cluster is empty, so there are fewer than `k` only if there are fewer distinct points.
    """
    centres = _init_centres(points, feature_cols, k, seed)
    if not centres:
        return points.withColumns({"cluster_id": lit(0), "distance": lit(0.0)}), []
    prev_centres, clusters = None, []
    for _ in range(_MAX_ITERATIONS):
        new_clusters, num_reassigned = _assign_clusters(
            points, feature_cols, centres, prev_centres or centres
        )
        if prev_centres and num_reassigned <= _REASSIGNMENT_TOLERANCE * sum(
            cluster.size for cluster in new_clusters
        ):
            assigned_df = points.withColumn(
                "cluster_id", _nearest_centre_index(feature_cols, prev_centres)
            )
            distance = sqrt(
                _squared_distances(feature_cols, centres)[col("cluster_id")]
            )
            return assigned_df.withColumn("distance", distance), clusters
        prev_centres = centres if len(new_clusters) == len(centres) else None
        clusters = new_clusters
        centres = [cluster.centre for cluster in new_clusters]
        if len(centres) < k and (
            outlier := _find_farthest_point(points, feature_cols, centres)
        ):
            prev_centres, centres = None, [*centres, outlier]
    raise ArithmeticError(
        f"the clusters did not settle within {_MAX_ITERATIONS} passes"
    )


def _squared_distances(
    feature_cols: Sequence[str], centres: Sequence[Centre]
) -> Column:
    def squared_distance_sql(centre: Centre) -> str:
        diffs = (
            f"(`{name}` - ({value}D))"
            for name, value in zip(feature_cols, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(squared_distance_sql, centres))})")


def _nearest_centre_index(
    feature_cols: Sequence[str], centres: Sequence[Centre]
) -> Column:
    distances = _squared_distances(feature_cols, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _assign_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    centres: list[Centre],
    prev_centres: list[Centre],
) -> tuple[list[Cluster], int]:
    """Return the clusters for `centres` and the count of points reassigned since `prev_centres`."""
    assigned_df = points.withColumns(
        {
            "_now": _nearest_centre_index(feature_cols, centres),
            "_before": _nearest_centre_index(feature_cols, prev_centres),
        }
    )
    summary_df = assigned_df.groupBy("_now").agg(
        count("*").alias("size"),
        array(*(F.round(avg(name), _DECIMALS) for name in feature_cols)).alias(
            "centre"
        ),
        count_if(col("_now") != col("_before")).alias("moved"),
    )
    rows = sorted(summary_df.collect())
    return [Cluster(row.size, row.centre) for row in rows], sum(
        row.moved for row in rows
    )


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centres: list[Centre]
) -> Centre | None:
    """Return the point farthest from its nearest centre, or None if all points lie on a centre."""
    min_distance = sqrt(array_min(_squared_distances(feature_cols, centres)))
    farthest = F.max(struct(min_distance, array(*feature_cols).alias("point")))["point"]
    return (
        points.filter(min_distance > 10.0 ** (1 - _DECIMALS)).agg(farthest).first()[0]
    )


def _init_centres(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> list[Centre]:
    """Return the centres from the best of several k-means++ runs on weighted histogram cells."""
    cell_exprs = (
        rint(clip(col(name), _GRID_CLIP_LIMIT) * _CELLS_PER_UNIT)
        for name in feature_cols
    )
    histogram = np.array(sorted(points.groupBy(*cell_exprs).count().collect()))
    if not len(histogram):
        return []
    cells = histogram[:, :-1] / _CELLS_PER_UNIT
    weights = histogram[:, -1]
    rng = np.random.default_rng(seed)
    runs = [
        _fit_weighted_k_means(cells, weights, min(k, len(cells)), rng)
        for _ in range(_NUM_INIT_RUNS)
    ]
    return sorted(min(runs)[1])


def _fit_weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[Centre]]:
    def squared_distances_to(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    centre_indices, sampling_weights = [], weights
    for _ in range(k):
        centre_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances_to(cells[centre_indices]).min(
            axis=1
        )
    centres = cells[centre_indices]
    for _ in range(_INIT_ITERATIONS):
        labels = squared_distances_to(centres).argmin(axis=1)
        cluster_masks = (labels == label for label in np.unique(labels))
        centres = np.array(
            [np.average(cells[mask], 0, weights[mask]) for mask in cluster_masks]
        )
    return weights @ squared_distances_to(centres).min(axis=1), centres.tolist()
