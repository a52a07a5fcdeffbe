from datetime import date

import pytest
from pyspark.errors import PySparkException

from moundline.operators.frames import create_literal_df
from moundline.sources.dated_folders import DatePartitionedTable
from tests.support.compare import collect_sorted_rows

FIRST, SECOND = date(2024, 7, 1), date(2024, 7, 8)


@pytest.fixture
def rows(spark):
    return create_literal_df(
        spark, [(1, FIRST), (2, SECOND)], "id bigint, execution_date date"
    )


@pytest.fixture
def folders(spark, tmp_path, rows):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace_dates(rows)
    return table


def test_partition_overwrite_leaves_other_partitions_unchanged(
    spark, folders, rows, tmp_path
):
    other_files = set(tmp_path.glob("execution_date=2024-07-01/*"))
    folders.replace_date(SECOND, spark.range(7, 8))
    assert collect_sorted_rows(folders.read(rows.schema)) == [(1, FIRST), (7, SECOND)]
    assert set(tmp_path.glob("execution_date=2024-07-01/*")) == other_files


def test_overwrite_with_empty_df_clears_partition(spark, folders, rows):
    folders.replace_date(SECOND, spark.range(0))
    assert collect_sorted_rows(folders.read(rows.schema)) == [(1, FIRST)]
    assert folders.read_date(SECOND).isEmpty()


def test_failed_overwrite_preserves_existing_data(spark, folders):
    failing_df = spark.range(0, 4, numPartitions=1).selectExpr("1 div (3 - id) AS id")
    with pytest.raises(PySparkException):
        folders.replace_date(SECOND, failing_df)
    assert collect_sorted_rows(folders.read_date(SECOND)) == [(2, SECOND)]
