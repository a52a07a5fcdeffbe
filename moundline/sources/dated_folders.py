"""Parquet output with one `execution_date=<date>` partition per weekly run."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from moundline.operators.frames import create_empty_df
from moundline.sources.files import Folder

EXECUTION_DATE = "execution_date"


def overwrite_partitions(
    df: DataFrame, base_path: str, *partition_columns: str
) -> None:
    """Dynamically overwrite the partitions present in `df`, leaving all others intact.

    Spark stages the files and replaces the partitions only after all tasks have succeeded.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(base_path)


def read_partitions(
    spark: SparkSession, base_path: str, schema: StructType
) -> DataFrame:
    """Read all partitions under `base_path`, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, base_path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(base_path).select(*schema.names)


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by `column` to avoid small files; large partitions are still split across tasks."""
    return df.hint("rebalance", column)


class DatePartitionedTable:
    """A Parquet table whose date partitions can be written and overwritten independently."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._root = base_path

    def replace_dates(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the partition for each date in `df`, and clear any other partitions in `dates`."""
        overwrite_partitions(
            rebalance_by(df, EXECUTION_DATE), self._root, EXECUTION_DATE
        )
        if dates:
            (written_dates,) = df.agg(collect_set(EXECUTION_DATE)).first()
            for execution_date in sorted(set(dates) - set(written_dates)):
                self._empty(execution_date, df.schema)

    def replace_date(self, execution_date: date, df: DataFrame) -> None:
        """Overwrite one date's partition with `df`, even if `df` is empty."""
        if df.isEmpty():
            self._empty(execution_date, df.schema)
        else:
            overwrite_partitions(
                df.withColumn(EXECUTION_DATE, lit(execution_date)),
                self._root,
                EXECUTION_DATE,
            )

    def append(self, df: DataFrame) -> None:
        """Append rows to their `execution_date` partitions."""
        writer = rebalance_by(df, EXECUTION_DATE).write.mode("append")
        writer.partitionBy(EXECUTION_DATE).parquet(self._root)

    def read(self, schema: StructType) -> DataFrame:
        """Read all partitions; `schema` should include `execution_date`."""
        return read_partitions(self._spark, self._root, schema)

    def read_date(self, execution_date: date) -> DataFrame:
        """Read one partition, including its `execution_date` column, without listing the others."""
        return self._spark.read.option("basePath", self._root).parquet(
            self._folder(execution_date)
        )

    def _empty(self, execution_date: date, schema: StructType) -> None:
        empty_df = create_empty_df(self._spark, schema).drop(EXECUTION_DATE)
        empty_df.write.mode("overwrite").parquet(self._folder(execution_date))

    def _folder(self, execution_date: date) -> str:
        return f"{self._root}/{EXECUTION_DATE}={execution_date}"
