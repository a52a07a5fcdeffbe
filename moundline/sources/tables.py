"""Batch and streaming readers for the input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moundline import schemas

_SCHEMAS = {
    "pitches": schemas.PITCH_SCHEMA,
    "pitch_revisions": schemas.PITCH_REVISION_SCHEMA,
    "pitch_lines": schemas.TEXT_LINE_SCHEMA,
    "run_values": schemas.RUN_VALUE_SCHEMA,
    "run_value_lines": schemas.TEXT_LINE_SCHEMA,
    "schedule_responses": schemas.SCHEDULE_RESPONSE_SCHEMA,
    "game_messages": schemas.MESSAGE_SCHEMA,
}

# Cap the micro-batch size so that a restart during a backlog reprocesses little data.
_BYTES_PER_BATCH = 256 * 1024**3


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or folder in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return spark.read.schema(_SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pitches table from `data_dir`."""
    return read_table(spark, data_dir, "pitches")


def read_pitches_and_run_values(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the pitches and the run value lookup table from `data_dir`."""
    return read_pitches(spark, data_dir), read_table(spark, data_dir, "run_values")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` as a stream."""
    return stream_parquet(spark, get_table_path(data_dir, name), _SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files landing in a folder, as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can stream from a single file only if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
