"""Skew-tolerant window functions over ordered groups of any size.

A standard window processes each group in a single task, so it is used only for non-skewed groups.
Skewed groups are range-partitioned into slices. Each slice is windowed independently and then
combined with a summary of the group's other slices, which gives exactly the same result as one
window over the whole group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.skew import attach, split_heavy
from moundline.session import get_skew_threshold

_SLICE_COLUMN = "_slice"
_GLOBAL_KEY_COLUMN = "_everything"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice and then merged.

    `over` evaluates it over the rows of a slice, and also over the per-slice summaries;
    `summarize` aggregates a slice, given its values and their sort key; `combine` merges the result
    within a row's slice with the result carried over from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_struct(*columns: str) -> SlicedWindowFunction:
    """Return a struct of `columns` from the previous row, or null for a group's first row."""
    return SlicedWindowFunction(
        struct(*columns), lambda v, window: lag(v).over(window), max_by, coalesce
    )


def preceding_sum(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the group's preceding rows, defaulting to 0."""
    return SlicedWindowFunction(
        value,
        lambda v, window: coalesce(
            F.sum(v).over(_preceding_rows_window(window)), lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda local, carry: local + carry,
    )


def preceding_count() -> SlicedWindowFunction:
    """Return the row's zero-based index within its group."""
    return preceding_sum(lit(1))


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum `value` over the group's preceding rows, or null if there is none."""
    return SlicedWindowFunction(
        value,
        lambda v, window: F.max(v).over(_preceding_rows_window(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the row's entire group."""
    frame_bounds = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        value,
        lambda v, window: F.sum(v).over(window.rowsBetween(*frame_bounds)),
        lambda v, _: F.sum(v),
        lambda _, carry: carry,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    unsliced: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def mostly_small(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
    ) -> "OrderedGroups":
        """Count rows per key and slice only skewed groups. If `distinct`, deduplicate the rows."""
        non_skewed_df, skewed_df = split_heavy(rows, keys, distinct)
        return cls(
            keys,
            order,
            non_skewed_df,
            None if skewed_df is None else _slice(skewed_df, keys, order),
        )

    @classmethod
    def mostly_large(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Slice all groups. Use for keys known to have low cardinality."""
        return cls(keys, order, None, _slice(rows, keys, order))

    @classmethod
    def by_sequence(
        cls, rows: DataFrame, keys: Sequence[str], number: str
    ) -> "OrderedGroups":
        """Slice all groups by the per-group sequence `number`, without sampling or sorting."""
        slice_id = expr(f"`{number}` div {get_skew_threshold(rows.sparkSession)}")
        return cls(keys, [number], None, rows.withColumn(_SLICE_COLUMN, slice_id))

    def with_columns(self, **window_fns: SlicedWindowFunction) -> "OrderedGroups":
        """Add a column per window function. Later calls can reuse the columns and their shuffle."""
        unsliced, sliced = self.unsliced, self.sliced
        if unsliced is not None:
            unsliced = self._windowed(unsliced, self.keys, window_fns)
        if sliced is not None:
            sliced = self._windowed_in_slices(sliced, window_fns)
        return replace(self, unsliced=unsliced, sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return _union_optional(
            self.unsliced,
            None if self.sliced is None else self.sliced.drop(_SLICE_COLUMN),
        )

    def aggregate(
        self, partial: Sequence[Column], merge: Sequence[Column]
    ) -> DataFrame:
        """Return one row per group: `partial` aggregates each slice and `merge` combines slices.

        Both must produce the same columns. This suits aggregates that collect rows in order, which
        Spark could not otherwise reduce before shuffling the whole group to one task.
        """
        unsliced, sliced = self.unsliced, self.sliced
        if unsliced is not None:
            unsliced = unsliced.groupBy(*self.keys).agg(*partial)
        if sliced is not None:
            partials_df = sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(*partial)
            sliced = partials_df.groupBy(*self.keys).agg(*merge)
        return _union_optional(unsliced, sliced)

    def _windowed(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        window_fns: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return rows.withColumns(
            {name: f.over(f.value, window) for name, f in window_fns.items()}
        )

    def _windowed_in_slices(
        self, rows: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        carry_cols = {name: f"_carried_{name}" for name in window_fns}
        summaries_df = rows.groupBy(*slice_keys).agg(
            *(
                f.summarize(f.value, struct(*self.order)).alias(name)
                for name, f in window_fns.items()
            )
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_df = summaries_df.select(
            *slice_keys,
            *(
                f.over(col(name), cross_slice_window).alias(carry_cols[name])
                for name, f in window_fns.items()
            ),
        )
        windowed_df = self._windowed(
            attach(rows, materialize(carry_df), slice_keys), slice_keys, window_fns
        )
        return windowed_df.withColumns(
            {
                name: f.combine(col(name), col(carry_cols[name]))
                for name, f in window_fns.items()
            }
        ).drop(*carry_cols.values())


def with_global_window(
    rows: DataFrame, order: Sequence[str], **window_fns: SlicedWindowFunction
) -> DataFrame:
    """Apply window functions over all rows as one group, without moving them to one partition."""
    keyed_df = rows.withColumn(_GLOBAL_KEY_COLUMN, lit(True))
    groups = OrderedGroups.mostly_large(keyed_df, [_GLOBAL_KEY_COLUMN], order)
    return groups.with_columns(**window_fns).rows().drop(_GLOBAL_KEY_COLUMN)


def with_run_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: Sequence[str],
    name: str,
) -> DataFrame:
    """Add `name`, a 1-based number for each group's runs of consecutive rows with equal `state`."""
    is_run_start = (~col("_before").eqNullSafe(struct(*state))).cast("int")
    return (
        OrderedGroups.mostly_small(checkpoint_df(rows), keys, order)
        .with_columns(_before=lag_struct(*state))
        .with_columns(_earlier_runs=preceding_sum(is_run_start))
        .rows()
        .select(
            *rows.columns, (col("_earlier_runs") + is_run_start).cast("int").alias(name)
        )
    )


def _slice(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    # Range boundaries come from a random sample. Checkpoint the result so that the summaries and
    # the windows see the same slices even after an executor is lost.
    partitioned_df = rows.repartitionByRange(*keys, *order)
    return checkpoint_df(partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()))


def _union_optional(first: DataFrame | None, second: DataFrame | None) -> DataFrame:
    if first is None:
        return second
    return first if second is None else first.unionByName(second)
