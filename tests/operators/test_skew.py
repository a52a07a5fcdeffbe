from contextlib import closing

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, when, xxhash64

from moundline.operators.materialize import materialize
from moundline.operators.skew import (
    FactJoiner,
    attach,
    repartition_evenly,
    find_skewed_keys,
    split_heavy,
)
from moundline.session import HEAVY_GROUP_ROWS_KEY
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.spark import (
    get_max_partition_fraction,
    get_physical_plan,
    settings,
    measure_shuffle_bytes,
)

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def facts(spark):
    """Skewed facts where a third of the rows have key 0, a third a null key, and the rest unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 2400, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def side(spark):
    return materialize(
        spark.range(1000).selectExpr("nullif(id, 999) AS key", "-id AS value")
    )


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [("1m", "BroadcastHashJoin"), ("10k", "ShuffledHashJoin"), ("-1", "SortMergeJoin")],
)
def test_measured_size_selects_join_strategy_without_changing_result(
    spark, facts, side, limit, strategy
):
    values_by_key = dict(side.frame.collect())
    expected = [
        (row_id, key, values_by_key.get(key)) for row_id, key in facts.collect()
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = attach(facts, side, ["key"])
        top_join = next(
            line for line in get_physical_plan(joined_df).splitlines() if "Join" in line
        )
        assert strategy in top_join
        assert_same_rows(joined_df, expected)


def test_join_distributes_skewed_keys_across_partitions(facts, side):
    assert get_max_partition_fraction(attach(facts, side, ["key"])) < 1 / 3


def test_salted_semi_join_does_not_duplicate_rows(facts, side):
    expected_df = facts.filter("key IS NULL OR key < 999")
    assert_same_rows(attach(facts, side, ["key"], "left_semi"), expected_df)


def test_cached_facts_are_not_shuffled_again(facts, side):
    with closing(FactJoiner(facts, ["key"], cache=True)) as joiner:
        non_null_lookup = materialize(side.frame.dropna())
        joiner.attach(non_null_lookup, "left").count()
        rejoined_df = joiner.attach(non_null_lookup, "left")
        plan_above_cache, _ = get_physical_plan(rejoined_df).split(
            "InMemoryTableScan", maxsplit=1
        )
        assert "Exchange" not in plan_above_cache
        assert_same_rows(
            rejoined_df,
            facts.join(non_null_lookup.frame, "key", "left").select(
                rejoined_df.columns
            ),
        )


def test_uniformly_distributed_keys_are_not_skewed(spark):
    assert (
        find_skewed_keys(spark.range(10_000).selectExpr("id % 100 AS key"), ["key"])
        is None
    )


def test_skew_split_keeps_each_distinct_row_once(facts):
    non_skewed_df, skewed_df = split_heavy(facts.union(facts), ["key"], distinct=True)
    assert collect_sorted_rows(skewed_df.select("key").distinct()) == [(0,), (None,)]
    assert_same_rows(non_skewed_df.union(skewed_df), facts)


def test_repartition_balances_skewed_keys(facts):
    repartitioned_df = repartition_evenly(facts, "key", row_count=16_000_000)
    assert repartitioned_df.count() == facts.count()
    assert get_max_partition_fraction(repartitioned_df) < 1 / 8


def test_repartition_is_independent_of_input_partitioning(spark):
    df = spark.range(500)
    first_df, second_df = (
        repartition_evenly(input_df, "id", row_count=10**6).select(
            "id", monotonically_increasing_id()
        )
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize(
    ("row_count", "tasks"), [(0, 1), (200_000, 4), (6_000_000, 20)]
)
def test_partition_count_depends_only_on_row_count(spark, row_count, tasks):
    assert (
        repartition_evenly(spark.range(500), "id", row_count).rdd.getNumPartitions()
        == tasks
    )


def test_repartition_skips_per_key_counts_without_skew(spark):
    df = spark.range(200_000).select(xxhash64("id").alias("key"))
    with settings(spark, {HEAVY_GROUP_ROWS_KEY: "50000"}):
        assert (
            measure_shuffle_bytes(spark, lambda: repartition_evenly(df, "key", 200_000))
            < 200_000
        )


@pytest.mark.parametrize("heavy_rows", [0, 60_000])
def test_skew_split_skips_per_key_counts_for_small_groups(spark, heavy_rows):
    key_expr = when(col("id") >= heavy_rows, xxhash64("id"))
    df = spark.range(500_000, numPartitions=2).withColumn("key", key_expr)
    with settings(spark, {HEAVY_GROUP_ROWS_KEY: "50000"}):
        assert (
            measure_shuffle_bytes(spark, lambda: split_heavy(df, ["key"], True))
            < 1_000_000
        )
        _, skewed_df = split_heavy(df, ["key"], distinct=True)
    assert (0 if skewed_df is None else skewed_df.count()) == heavy_rows
