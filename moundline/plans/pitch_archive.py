"""Archive pitches in one partition per weekly run, so each week can be rerun independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import DateType, StructField, StructType

from moundline.functions.weeks import Week, get_execution_date, to_utc_date
from moundline.schemas import PITCH_SCHEMA
from moundline.sources.dated_folders import EXECUTION_DATE, DatePartitionedTable

_ARCHIVED_PITCH_SCHEMA = StructType(
    [*PITCH_SCHEMA, StructField(EXECUTION_DATE, DateType())]
)


def archive_on_time_pitches(pitches: DataFrame, archive: DatePartitionedTable) -> None:
    """Archive each week's pitches that arrived before its execution date (UTC)."""
    dated_pitches = pitches.withColumn(EXECUTION_DATE, get_execution_date("game_date"))
    archive.replace_dates(
        dated_pitches.filter(to_utc_date("loaded_at") < col(EXECUTION_DATE))
    )


def rerun_week(
    pitches: DataFrame, archive: DatePartitionedTable, execution_date: str
) -> None:
    """Overwrite one run's partition with all pitches for its week, including late arrivals."""
    week = Week.before(execution_date)
    week_pitches = pitches.filter(col("game_date").between(week.start, week.end))
    archive.replace_date(week.execution_date, week_pitches)


def summarize_archive(archive: DatePartitionedTable) -> DataFrame:
    """Return the row count, distinct pitch count and latest load time for each archived run."""
    return (
        archive.read(_ARCHIVED_PITCH_SCHEMA)
        .groupBy(EXECUTION_DATE)
        .agg(
            count("*").alias("row_count"),
            count_distinct("pitch_id").alias("pitch_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
