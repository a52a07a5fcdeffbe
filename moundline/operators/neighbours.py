"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

Sorting along a Z-order curve keeps most nearby points adjacent, which gives each point an upper
bound on the distance to its neighbours. That radius is then searched in a grid with cells of about
the same width. Dense regions therefore use fine grids and sparse regions coarse ones, so the number
of query points per cell stays small regardless of the distribution.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
)

from moundline.operators.materialize import Materialized, materialize
from moundline.operators.skew import attach

_CURVE_BITS = 60
_MIN_CELL_SIZE = 2.0**-30
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class NeighbourSearch:
    """A search for each point's `count` nearest neighbours, excluding points with the same owner.

    A point is identified by `owner` and `item`; no owner has more than `most_per_owner` points.
    """

    owner: str
    item: str
    coordinates: Sequence[str]
    count: int
    most_per_owner: int

    def run(self, points: Materialized) -> DataFrame:
        """Return one row per point and rank (`place`), with a `neighbour` struct and `distance`.

        Ties in distance are broken by owner and item.
        """
        id_cols = [self.owner, self.item]
        candidates = self._without_crowds(points.frame)
        pairs_df = self._pairs_within_radius(candidates)
        if candidates.row_count < points.row_count:
            pairs_df = pairs_df.unionByName(
                self._pairs_in_crowds(points.frame, candidates)
            )
        # Spark applies the top-k limit within each task before the shuffle.
        rank_window = Window.partitionBy(*id_cols).orderBy(
            "distance", *(f"neighbour.{name}" for name in id_cols)
        )
        return (
            pairs_df.filter(col(self.owner) != col(f"neighbour.{self.owner}"))
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= self.count)
        )

    @property
    def _enough(self) -> int:
        """The number of candidates needed so that `count` remain after excluding any one owner."""
        return self.count + self.most_per_owner

    def _point(self) -> Column:
        return struct(self.owner, self.item, *self.coordinates)

    def _distance_to(self, other: Column) -> Column:
        diffs = [col(name) - other[name] for name in self.coordinates]
        return sqrt(sum(diff * diff for diff in diffs))

    def _without_crowds(self, points: DataFrame) -> Materialized:
        """Cap points with identical coordinates, since only the first few can be neighbours."""
        location_window = Window.partitionBy(*self.coordinates).orderBy(
            self.owner, self.item
        )
        ranked_df = points.withColumn("_nth", row_number().over(location_window))
        spans = [F.max(name) - F.min(name) for name in self.coordinates]
        return materialize(
            ranked_df.filter(col("_nth") <= self._enough).drop("_nth"),
            diameter=coalesce(sum(spans), lit(0.0)),
            **{
                name: percentile_approx(name, [0.001, 0.999])
                for name in self.coordinates
            },
        )

    def _pairs_in_crowds(
        self, points: DataFrame, candidates: Materialized
    ) -> DataFrame:
        """Pair each point dropped by the cap with the candidates at the same coordinates.

        Those candidates are guaranteed to include all of its nearest neighbours.
        """
        dropped_df = points.join(candidates.frame, [self.owner, self.item], "left_anti")
        neighbours_df = candidates.frame.select(
            *self.coordinates, self._point().alias("neighbour")
        )
        pairs_df = attach(
            dropped_df, materialize(neighbours_df), self.coordinates, "inner"
        )
        return pairs_df.select(
            self.owner, self.item, "neighbour", lit(0.0).alias("distance")
        )

    def _with_curve_position(self, candidates: Materialized) -> DataFrame:
        """Add the Z-order value as `_curve`, clipping outliers to preserve grid resolution."""
        num_dims = len(self.coordinates)
        bits_per_dim = _CURVE_BITS // num_dims
        quantized_cols = {}
        for axis, name in enumerate(self.coordinates):
            low, high = candidates.figures[name] or (0.0, 0.0)
            normalized = (least(greatest(name, lit(low)), lit(high)) - low) / (
                high - low or 1
            )
            quantized_cols[f"_step_{axis}"] = floor(normalized * (2**bits_per_dim - 1))
        interleaved = " | ".join(
            f"shiftleft(bigint(getbit({col_name}, {bit})), {bit * num_dims + axis})"
            for axis, col_name in enumerate(quantized_cols)
            for bit in range(bits_per_dim)
        )
        return (
            candidates.frame.withColumns(quantized_cols)
            .withColumn("_curve", expr(interleaved))
            .drop(*quantized_cols)
        )

    def _with_radius(self, candidates: Materialized) -> Materialized:
        """Add a search `_radius` containing the point's neighbours, and its grid cell `_width`."""
        order_cols = ["_curve", *self.coordinates]
        partitioned_df = (
            self._with_curve_position(candidates)
            .repartitionByRange(*order_cols)
            .withColumn("_stretch", spark_partition_id())
        )
        sliding_window = (
            Window.partitionBy("_stretch")
            .orderBy(*order_cols)
            .rowsBetween(-self._enough, self._enough)
        )
        other_owner_points = F.filter(
            "_alongside", lambda other: other[self.owner] != col(self.owner)
        )
        distances = sort_array(
            transform(other_owner_points, lambda other: self._distance_to(other))
        )
        radius = coalesce(
            get(distances, self.count - 1), lit(candidates.figures["diameter"])
        )
        width = F.pow(2.0, ceil(log2(greatest("_radius", lit(_MIN_CELL_SIZE)))))
        queries_df = (
            partitioned_df.withColumn(
                "_alongside", collect_list(self._point()).over(sliding_window)
            )
            .select(
                *candidates.frame.columns, (radius * _ROUNDING_MARGIN).alias("_radius")
            )
            .withColumn("_width", width)
        )
        return materialize(queries_df, widths=collect_set("_width"))

    def _pairs_within_radius(self, candidates: Materialized) -> DataFrame:
        queries = self._with_radius(candidates)
        radius, width = col("_radius"), col("_width")
        cell_cols = {name: f"_cell_{name}" for name in self.coordinates}

        query_cells_df = queries.frame
        for name, cell_col in cell_cols.items():
            first, last = (
                floor((col(name) + sign * radius) / width) for sign in (-1, 1)
            )
            query_cells_df = query_cells_df.withColumn(
                cell_col, explode(sequence(first, last))
            )
        # The radius is at most one cell width, so a search overlaps at most three cells per axis.
        max_size_bytes = 2 * queries.size_bytes * 3 ** len(cell_cols)

        widths = lit(queries.figures["widths"]).cast("array<double>")
        candidate_cells_df = candidates.frame.withColumn(
            "_width", explode(widths)
        ).select(
            width,
            *(
                floor(col(name) / width).alias(cell_col)
                for name, cell_col in cell_cols.items()
            ),
            self._point().alias("neighbour"),
        )
        exploded_queries = replace(
            queries, frame=query_cells_df, size_bytes=max_size_bytes
        )
        return (
            attach(
                candidate_cells_df,
                exploded_queries,
                ["_width", *cell_cols.values()],
                "inner",
            )
            .withColumn("distance", self._distance_to(col("neighbour")))
            .filter(col("distance") <= radius)
            .select(self.owner, self.item, "neighbour", "distance")
        )
