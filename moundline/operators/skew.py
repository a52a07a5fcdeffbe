"""Joins and partitioning for skewed data, where a few keys account for a large share of rows."""

import math
import operator
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from moundline.operators.materialize import Materialized, checkpoint_where
from moundline.session import (
    get_broadcast_threshold,
    get_skew_threshold,
    get_shuffle_partitions,
)

# Optional column holding precomputed row counts in a DataFrame that has one row per key.
GROUP_ROWS_COLUMN = "_group_rows"

_SALT_COUNT_COLUMN = "_ways"
_SALT_COLUMN = "_salt"
_BUCKET_COLUMN = "_bucket"

_SINGLE_TASK_ROWS = 15_000
_MAX_ROWS_PER_TASK = 2_000_000
_SORTED_ROWS_PER_TASK = 250_000
_NUM_KEY_BUCKETS = 1 << 15

# With up to a million input partitions, no task merges more than a thousand sketches per key.
_NUM_MERGE_GROUPS = 1000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    non_null_cols: Collection[str] = (),
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from `left`.

    Keys in `non_null_cols` have no nulls on one side, so they use plain equality, which is
    equivalent and cheaper.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        (
            col(key) == col(right_key)
            if key in non_null_cols
            else col(key).eqNullSafe(col(right_key))
        )
        for key, right_key in right_keys.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*right_keys.values())


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys with their salt counts (`_ways`), or None if there are none.

    A key is skewed if its group exceeds the skew threshold and holds at least one task's share of
    the rows in all such groups. There are therefore no more skewed keys than shuffle partitions,
    which makes them safe to broadcast.
    """
    return _find_skewed_keys_and_row_count(rows, keys)[0]


def _find_skewed_keys_and_row_count(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, int]:
    spark = rows.sparkSession
    group_size = col(GROUP_ROWS_COLUMN)
    if GROUP_ROWS_COLUMN not in rows.columns:
        rows = rows.groupBy(*keys).agg(count("*").alias(GROUP_ROWS_COLUMN))
    is_large = group_size > get_skew_threshold(spark)
    large_groups_df, metrics = checkpoint_where(
        rows,
        is_large,
        rows=F.sum(group_size),
        total=F.sum(when(is_large, group_size)),
        largest=F.max(group_size),
    )
    row_count = metrics["rows"] or 0
    rows_per_task = (metrics["total"] or 0) / get_shuffle_partitions(spark)
    if not rows_per_task or metrics["largest"] < rows_per_task:
        return None, row_count
    skewed_keys_df = large_groups_df.filter(group_size >= rows_per_task).select(
        *keys, ceil(group_size / rows_per_task).alias(_SALT_COUNT_COLUMN)
    )
    return broadcast(skewed_keys_df), row_count


def _find_skewed_keys_high_cardinality(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the skewed keys and total row count, for data with nearly as many keys as rows.

    Counting every key would exhaust task memory. Instead, count a fixed number of hash buckets,
    then count keys only in the buckets large enough to contain a skewed key.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_KEY_BUCKETS))
    bucket_size = col("count")
    is_large = bucket_size > get_skew_threshold(rows.sparkSession)
    bucket_counts_df = rows.groupBy(bucket.alias(_BUCKET_COLUMN)).count()
    large_buckets_df, metrics = checkpoint_where(
        bucket_counts_df, is_large, rows=F.sum(bucket_size), crowded=count_if(is_large)
    )
    if not metrics["crowded"]:
        return None, metrics["rows"] or 0
    candidates_df = rows.join(
        broadcast(large_buckets_df), bucket == col(_BUCKET_COLUMN), "left_semi"
    )
    return find_skewed_keys(candidates_df, keys), metrics["rows"]


def split_heavy(
    rows: DataFrame, keys: Sequence[str], distinct: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and skewed groups; the latter is None if no key is skewed.

    If `distinct`, rows are also deduplicated. Skewed groups are deduplicated map-side first.
    Non-skewed groups are deduplicated within a shuffle by `keys` that a subsequent window reuses.
    That shuffle's partition count scales with the row count to bound how much each task sorts.
    """
    non_skewed_df, skewed_df = rows, None
    detect_skew = (
        _find_skewed_keys_high_cardinality
        if distinct
        else _find_skewed_keys_and_row_count
    )
    skewed_keys_df, row_count = detect_skew(rows, keys)
    if skewed_keys_df is not None:
        non_skewed_df = null_safe_join(rows, skewed_keys_df, keys, "left_anti")
        skewed_df = null_safe_join(rows, skewed_keys_df, keys, "left_semi")
    if not distinct:
        return non_skewed_df, skewed_df
    num_partitions = math.ceil(row_count / _SORTED_ROWS_PER_TASK)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    partitioned_df = non_skewed_df.repartition(*keys)
    if num_partitions > 1:
        partitioned_df = non_skewed_df.repartition(
            max(num_partitions, parallelism), *keys
        )
    return partitioned_df.distinct(), (
        None if skewed_df is None else skewed_df.distinct()
    )


def repartition_evenly(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition rows into evenly sized partitions for iterative workloads.

    Each iteration waits for its slowest task and pays scheduling overhead per task, so partition
    count and size grow together until partitions would be too large to cache. Rows that share a
    `key` must be exact duplicates; the result then depends only on the data, not on the input
    partitioning or the cluster.
    """
    balanced_partitions = math.sqrt(row_count / _SINGLE_TASK_ROWS)
    num_partitions = math.ceil(
        max(1, balanced_partitions, row_count / _MAX_ROWS_PER_TASK)
    )
    non_skewed_df, skewed_df = rows, None
    if _may_be_skewed(rows, key, row_count):
        non_skewed_df, skewed_df = split_heavy(rows, [key])
    partitioned_df = non_skewed_df.repartition(
        num_partitions, key
    ).sortWithinPartitions(key)
    return (
        partitioned_df
        if skewed_df is None
        else partitioned_df.unionByName(skewed_df.repartition(num_partitions))
    )


def _may_be_skewed(rows: DataFrame, key: str, row_count: int) -> bool:
    """Check whether any hash bucket exceeds the skew threshold; far cheaper than counting keys."""
    threshold = get_skew_threshold(rows.sparkSession)
    bucket = pmod(xxhash64(key), lit(2 * row_count // max(threshold, 1) + 1))
    (max_bucket_size,) = rows.groupBy(bucket).count().agg(F.max("count")).first()
    return (max_bucket_size or 0) > threshold


def with_join_hint(lookup: Materialized) -> DataFrame:
    """Return the lookup DataFrame with a hint for the cheapest join its measured size allows.

    If it fits the session's broadcast threshold, broadcast it to avoid shuffling the other side.
    If only each partition fits, use a shuffle hash join to avoid sorting.
    """
    spark = lookup.frame.sparkSession
    if _can_broadcast(lookup):
        return broadcast(lookup.frame)
    if lookup.size_bytes <= get_broadcast_threshold(spark) * get_shuffle_partitions(
        spark
    ):
        return lookup.frame.hint("shuffle_hash")
    return lookup.frame.hint("merge")


def _can_broadcast(lookup: Materialized) -> bool:
    return lookup.size_bytes <= get_broadcast_threshold(lookup.frame.sparkSession)


def attach(
    facts_df: DataFrame, lookup: Materialized, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `facts_df` to a lookup with few rows per key, using a size-based join hint.

    Unless the lookup is broadcast, skewed fact keys are salted across several tasks. Detecting them
    takes an extra scan of the facts, unless the lookup provides counts in `GROUP_ROWS_COLUMN`.
    """
    key_counts_df = lookup.frame if GROUP_ROWS_COLUMN in lookup.frame.columns else None
    return (
        FactJoiner(facts_df, keys, key_counts_df)
        .attach(lookup, how)
        .drop(GROUP_ROWS_COLUMN)
    )


class FactJoiner:
    """Joins a fact table to any number of lookups on the same keys, detecting skew only once.

    With `cache`, the facts are also shuffled only once and stay cached until `close` is called.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        key_counts_df: DataFrame | None = None,
        cache: bool = False,
    ) -> None:
        self._rows = rows
        self._keys = keys
        self._counted = rows if key_counts_df is None else key_counts_df
        self._cache = cache
        self._cached: DataFrame | None = None

    def attach(self, lookup: Materialized, how: str) -> DataFrame:
        """Join the facts to `lookup`. Streams are not salted, as their keys cannot be counted."""
        if _can_broadcast(lookup) or self._rows.isStreaming:
            return null_safe_join(
                self._rows, with_join_hint(lookup), self._keys, how, lookup.never_null
            )
        facts_df, keys = self._rows, self._keys
        if self._heavy is not None:
            # Hash the first non-key column to spread distinct rows, and the partition ID to spread
            # duplicates. Unlike a random salt, both are stable across task retries.
            salt_hash = F.hash(spark_partition_id(), *facts_df.drop(*keys).columns[:1])
            salt_count = coalesce(col(_SALT_COUNT_COLUMN), lit(1))
            all_salts = explode(sequence(lit(0), salt_count - 1))
            facts_df = self._salted(facts_df, pmod(salt_hash, salt_count))
            keys = [*keys, _SALT_COLUMN]
            lookup = replace(lookup, frame=self._salted(lookup.frame, all_salts))
        if self._cache:
            if self._cached is None:
                self._cached = facts_df.repartition(*keys).cache()
            facts_df = self._cached
        return null_safe_join(
            facts_df,
            with_join_hint(lookup),
            keys,
            how,
            lookup.never_null | {_SALT_COLUMN},
        ).drop(_SALT_COLUMN)

    def close(self) -> None:
        """Unpersist the cached facts, if any."""
        if self._cached is not None:
            self._cached.unpersist()

    @cached_property
    def _heavy(self) -> DataFrame | None:
        return find_skewed_keys(self._counted, self._keys)

    def _salted(self, frame: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(frame, self._heavy, self._keys, "left")
            .withColumn(_SALT_COLUMN, salt)
            .drop(_SALT_COUNT_COLUMN)
        )


def group_for_partial_merge(rows: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by `keys` and a bucket of input partitions, for a partial merge of large sketches.

    Each input partition emits a sketch per key. Without bucketing, one task would merge them all.
    """
    return rows.withColumn("_lane", spark_partition_id() % _NUM_MERGE_GROUPS).groupBy(
        *keys, "_lane"
    )
