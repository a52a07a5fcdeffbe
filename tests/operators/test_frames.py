from moundline.operators.frames import (
    create_literal_df,
    get_latest_per_key,
    number_rows,
)
from tests.support.compare import collect_column, collect_sorted_rows


def test_row_numbers_are_contiguous_across_skewed_partitions(spark):
    df = spark.range(0, 100, numPartitions=7).filter("id < 20 OR id % 9 = 0")
    numbered_df = number_rows(df, "number", first=5)
    assert collect_column(numbered_df, "number", "number") == list(
        range(5, 5 + df.count())
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_literal_df(
        spark,
        [(1, 1, 9, "old"), (1, 2, 1, "tied"), (1, 2, 2, None), (2, 1, 1, "only")],
        "key int, time int, position int, label string",
    )
    latest_df = get_latest_per_key(df, ["key"], ["time", "position"])
    assert collect_sorted_rows(latest_df) == [(1, 2, 2, None), (2, 1, 1, "only")]
