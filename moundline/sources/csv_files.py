"""Write CSV files, and read them either as typed rows or as numbered lines for validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.skew import attach

_ROWS_PER_FILE = 200_000


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, matching columns by name and casting them to `schema` types.

    Only the header is read eagerly. Columns not in `schema` remain strings, and invalid or
    non-finite values become null. The read fails if headers differ between files or a record has
    the wrong number of fields. A quoted line break triggers the latter error unless `multi_line`
    is set, which makes the files non-splittable.
    """
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    raw_df = spark.read.options(**strict_options).csv(
        path, header=True, escape='"', multiLine=multi_line
    )
    return raw_df.withColumns(
        {f.name: _cast_field(f) for f in schema if f.name in raw_df.columns}
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory; strings round-trip through `read_csv`.

    Files are kept small because each one is read by a single task when `multi_line` is set.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.csv(path, header=True, escape='"', **whitespace_options)


def _cast_field(field: StructField) -> Column:
    value = col(field.name).try_cast(field.dataType)
    return (
        when(F.abs(value) < float("inf"), value)
        if field.dataType == DoubleType()
        else value
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, with `line_id`, `file_name` and a 1-based `line_no`.

    Large files are read in multiple splits. Lines are numbered within each split and offset by the
    line counts of the preceding splits, so no single task has to process a whole file.
    """
    split_keys = ["file_name", "split_start"]
    indexed_lines = checkpoint_df(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("stamp"),
            col("value").alias("line_text"),
        )
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = indexed_lines.groupBy(*split_keys).agg(
        (cumulative_count - F.max("stamp")).alias("shift")
    )
    line_no = (col("stamp") + col("shift")).cast("int")
    return attach(indexed_lines, materialize(split_offsets), split_keys).select(
        xxhash64("file_name", line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )
