import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, row_number

from moundline.operators.frames import create_literal_df
from moundline.operators.ordered import (
    OrderedGroups,
    group_sum,
    with_global_window,
    preceding_max,
    with_run_numbers,
    lag_struct,
    preceding_count,
    preceding_sum,
)
from tests.support.compare import assert_same_rows, collect_column
from tests.support.spark import get_max_partition_fraction

pytestmark = pytest.mark.usefixtures("at_scale")

GROUPINGS = {
    "mostly_small": lambda df: OrderedGroups.mostly_small(df, ["key"], ["id"]),
    "mostly_large": lambda df: OrderedGroups.mostly_large(df, ["key"], ["id"]),
    "by_sequence": lambda df: OrderedGroups.by_sequence(df, ["key"], "id"),
}


@pytest.fixture
def rows(spark):
    """Skewed data where the null key has two thirds of the rows and a long run of null values."""
    return spark.range(-300, 900).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN id div 12 END AS key",
        "CASE WHEN id NOT BETWEEN 0 AND 400 THEN hash(id) % 50 END AS value",
    )


@pytest.mark.parametrize("grouping", GROUPINGS)
def test_ordered_groups_match_native_window_functions(rows, grouping):
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "id",
        lag(value).over(window),
        row_number().over(window) - 1,
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.max(value).over(preceding_window),
        F.sum(value).over(Window.partitionBy("key")),
    )
    aggregates = {
        "position": preceding_count(),
        "sum": preceding_sum(value),
        "highest": preceding_max(value),
        "total": group_sum(value),
    }
    result_df = (
        GROUPINGS[grouping](rows)
        .with_columns(before=lag_struct("value"), **aggregates)
        .rows()
    )
    assert_same_rows(result_df.select("id", "before.value", *aggregates), expected_df)
    assert get_max_partition_fraction(result_df.filter("position >= 0")) < 1 / 2


def test_global_window_numbers_rows_in_sort_order(rows):
    numbered_df = with_global_window(rows, ["id"], position=preceding_count())
    assert collect_column(numbered_df, "position", "id") == list(range(rows.count()))


def test_returning_to_previous_state_starts_new_run(spark):
    states = [*"aaaaab", None, None, *"aaaaaa"]
    df = create_literal_df(spark, enumerate(states), "id int, state string")
    numbered_df = with_run_numbers(
        df.withColumn("key", lit(1)), ["key"], ["id"], ["state"], "run"
    )
    assert collect_column(numbered_df, "run", "id") == [1] * 5 + [2] + [3] * 2 + [4] * 6
