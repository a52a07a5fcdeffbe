"""Load job inputs by location from Parquet, CSV files with a header, or a stored table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from moundline import schemas
from moundline.sources.csv_files import read_csv
from moundline.sources.files import Folder
from moundline.sources.stored_table import StoredTable

_CSV_PATH_PATTERN = re.compile(r"\.csv(\.\w+)?/?$", re.IGNORECASE)

# Pitch inputs may omit these columns, as they are not needed to derive targets or features.
_OPTIONAL_PITCH_COLUMNS = frozenset(
    {
        "game_pk",
        "inning_half",
        "at_bat",
        "pitch_number",
        "batter_id",
        "batter_hand",
        "spin_rate",
        "extension",
        "loaded_at",
    }
)


def pitches_at(
    spark: SparkSession, location: str, multi_line: bool = False
) -> DataFrame:
    """Load non-withdrawn pitches. If there is no `pitch_id` column, derive it by hashing each row.

    `multi_line` allows line breaks inside the quoted fields of CSV files.
    """
    df = _load_rows(spark, location, schemas.PITCH_SCHEMA, multi_line)
    if "pitch_id" not in df.columns:
        df = df.withColumn("pitch_id", xxhash64(to_json(struct("*"))))
    if "withdrawn" in df.columns:
        df = df.filter(~col("withdrawn").cast("boolean"))
    return _conform_to_schema(df, schemas.PITCH_SCHEMA, _OPTIONAL_PITCH_COLUMNS)


def run_values_at(
    spark: SparkSession, location: str, multi_line: bool = False
) -> DataFrame:
    """Load the run-value lookup from `location`."""
    return _conform_to_schema(
        _load_rows(spark, location, schemas.RUN_VALUE_SCHEMA, multi_line),
        schemas.RUN_VALUE_SCHEMA,
    )


def load_responses(spark: SparkSession, location: str) -> DataFrame:
    """Load the landed schedule responses, which are always stored as Parquet."""
    return spark.read.schema(schemas.SCHEDULE_RESPONSE_SCHEMA).parquet(location)


def load_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Load the provider's pitch revisions, which are always stored as Parquet."""
    return spark.read.schema(schemas.PITCH_REVISION_SCHEMA).parquet(location)


def _load_rows(
    spark: SparkSession, location: str, schema: StructType, multi_line: bool
) -> DataFrame:
    if _CSV_PATH_PATTERN.search(location) or Folder(spark, location).holds("*.csv*"):
        return read_csv(spark, location, schema, multi_line)
    table = StoredTable(spark, location)
    return (
        table.read() if table.exists() else spark.read.schema(schema).parquet(location)
    )


def _conform_to_schema(
    df: DataFrame, schema: StructType, optional_columns: frozenset[str] = frozenset()
) -> DataFrame:
    """Select exactly the columns in `schema`, filling missing optional columns with nulls."""
    missing_columns = set(schema.names) - set(df.columns)
    if missing_required := sorted(missing_columns - optional_columns):
        raise ValueError(f"the input lacks {', '.join(missing_required)}")
    null_columns = {
        name: lit(None).cast(schema[name].dataType) for name in missing_columns
    }
    return df.withColumns(null_columns).select(*schema.names)
