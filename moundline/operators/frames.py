"""Helpers for creating DataFrames, deduplicating records and assigning row IDs."""

from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moundline.operators.materialize import checkpoint_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as job metrics, without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).filter(lit(False))


def latest_struct(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Aggregate to a struct of `columns` from the row with the highest `order_by` values."""
    return max_by(struct(*columns), struct(*order_by))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, partially aggregating before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        latest_struct(order_by, value_columns).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*rows.columns)


def stamp_rows(rows: DataFrame, name: str, first: int = 0) -> DataFrame:
    """Assign unique row IDs from `first` upward; this is cheap, but the IDs may have gaps."""
    return rows.withColumn(name, monotonically_increasing_id() + first)


def number_rows(rows: DataFrame, name: str, first: int = 0) -> DataFrame:
    """Assign consecutive row IDs from `first`, in no particular order and without a shuffle.

    Rows are checkpointed with their position in their partition, so a retried task cannot assign
    different IDs. One offset per partition is computed on the driver and broadcast.
    """
    with_ids_df = checkpoint_df(
        stamp_rows(rows, name).withColumn("_part", spark_partition_id())
    )
    partition_stats = (
        with_ids_df.groupBy("_part").agg(F.min(name), count("*")).collect()
    )
    partition_stats.sort()
    start_ids = accumulate((size for _, _, size in partition_stats), initial=first)
    offsets_df = create_literal_df(
        rows.sparkSession,
        [
            (partition_id, start_id - min_id)
            for (partition_id, min_id, _), start_id in zip(
                partition_stats, start_ids, strict=False
            )
        ],
        "_part int, _shift bigint",
    )
    joined_df = with_ids_df.join(broadcast(offsets_df), "_part")
    return joined_df.select(*rows.columns, (col(name) + col("_shift")).alias(name))
