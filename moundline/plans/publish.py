"""Publish games from landed schedule responses to the message log, one message per game."""

import logging
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, explode, lit, regexp_extract

from moundline.functions.weeks import Week
from moundline.games.schedule import (
    extract_game_json,
    filter_responses_by_weeks,
    with_document,
)
from moundline.operators.materialize import Materialized, materialize
from moundline.sources.message_log import BATCH_COLUMN, ORIGIN_COLUMN, MessageLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of published games and of failed or unreadable responses for one week."""

    games_sent: int
    failed_responses: int
    unreadable_responses: int


def run_batch_column(topic: str) -> Column:
    """Return the batch name as a column; there is one batch per topic and `execution_date`."""
    return concat(lit(f"{topic}.run-"), col("execution_date").cast("string"))


def run_batch_name(topic: str, week: Week) -> str:
    """Return the batch name for one week, matching `run_batch_column`."""
    return f"{topic}.run-{week.execution_date}"


def sender_execution_date() -> Column:
    """Return the execution date of the run that sent a message, or null if no run sent it."""
    return regexp_extract(BATCH_COLUMN, r"\.run-([0-9-]{10})$", 1).try_cast("date")


class Published(NamedTuple):
    """Parsed responses (with `problem` or `games` instead of `body`) and each batch's size."""

    responses: Materialized
    batch_sizes: dict[str, int]


def to_messages(games: DataFrame, batch: Column) -> DataFrame:
    """Convert each `game` JSON string to a message timestamped with its response's fetch time."""
    return games.select(
        col("game").cast("binary").alias("msg_value"),
        col("fetched_at").alias("msg_timestamp"),
        batch.alias(BATCH_COLUMN),
        col("response_id").alias(ORIGIN_COLUMN),
    )


def publish(
    responses: DataFrame, log: MessageLog, topic: str, batch: Column
) -> Published:
    """Publish the full JSON object of every game in `responses`."""
    metadata_columns = [name for name in responses.columns if name != "body"]
    parsed_responses = materialize(
        with_document(responses).select(
            *metadata_columns, "problem", extract_game_json().alias("games")
        ),
        failed_responses=count_if(col("problem") == "failed"),
        unreadable_responses=count_if(col("problem") == "unreadable"),
    )
    messages = to_messages(
        parsed_responses.frame.withColumn("game", explode("games")), batch
    )
    return Published(parsed_responses, log.send(topic, messages))


def publish_week(
    responses: DataFrame,
    log: MessageLog,
    topic: str,
    execution_date: str,
    resend: bool = False,
) -> PublishReport:
    """Append games from the week before `execution_date` to the log.

    A file-based log accepts each response once per date: retries are idempotent, reruns add games
    from late-arriving responses, and the report counts everything in the log for that date.
    `resend` appends all of the week's games again.
    """
    week = Week.before(execution_date)
    batch = (
        lit(f"{topic}.resend-{uuid.uuid4().hex}") if resend else run_batch_column(topic)
    )
    published = publish(filter_responses_by_weeks(responses, [week]), log, topic, batch)
    report = PublishReport(
        sum(published.batch_sizes.values()), **published.responses.figures
    )
    logger.info("Published %s to %s: %s", week, topic, report)
    return report
