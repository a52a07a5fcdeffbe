"""Ingest one week of games from a single batch read of the whole topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from moundline.functions.weeks import Week, to_utc_date
from moundline.games.messages import (
    GAME_COLUMNS,
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    is_valid_message,
    parse_messages,
)
from moundline.operators.materialize import materialize
from moundline.sources.dated_folders import DatePartitionedTable, overwrite_partitions
from moundline.sources.message_log import MessageLog

logger = logging.getLogger(__name__)

STORED_COLUMNS = (*POSITION_COLUMNS, *GAME_COLUMNS)


@dataclass(frozen=True)
class IngestReport:
    """Counts of stored messages, distinct games and quarantined messages for a weekly ingest."""

    messages_kept: int
    games: int
    messages_set_aside: int


def get_game_folders(spark: SparkSession, output_path: str) -> DatePartitionedTable:
    """Return the date-partitioned table of weekly games under `output_path`."""
    return DatePartitionedTable(spark, f"{output_path}/games")


def get_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return the log position, status and raw value of each message whose status is not `ok`."""
    return parsed.filter(~is_valid_message()).select(
        *MESSAGE_ORDER, "status", "msg_value"
    )


def ingest_week(
    log: MessageLog, topic: str, execution_date: str, output_path: str
) -> IngestReport:
    """Overwrite the date's partition with the games played in the previous seven days (UTC).

    A game may be sent at any time before or after it is played, so the whole topic is read.
    Invalid messages overwrite the topic's partition under `quarantine`, so each is stored once.
    """
    week = Week.before(execution_date)
    in_week = to_utc_date("game_time").between(week.start, week.end)
    messages = materialize(
        parse_messages(log.read(topic), topic).filter(~is_valid_message() | in_week),
        kept=count_if(is_valid_message()),
    )
    spark = messages.frame.sparkSession
    valid_count = messages.figures["kept"]
    games = messages.frame.filter(is_valid_message()).select(*STORED_COLUMNS)
    invalid_messages = get_invalid_messages(messages.frame).withColumn(
        "topic", lit(topic)
    )
    overwrite_partitions(invalid_messages, f"{output_path}/quarantine", "topic")
    get_game_folders(spark, output_path).replace_date(week.execution_date, games)

    report = IngestReport(
        valid_count,
        games.select("game_pk").distinct().count(),
        messages.row_count - valid_count,
    )
    logger.info("Ingested %s from %s: %s", week, topic, report)
    return report
