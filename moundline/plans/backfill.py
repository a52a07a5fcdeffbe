"""Backfill missed weekly runs.

Running each week separately would parse the log once per week. Instead, a quarter is published in
one write and ingested in one pass, with the same result for each of its weeks. Games for later
weeks are carried over between steps, so every message is parsed only once.
"""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from moundline.functions.weeks import (
    Week,
    get_execution_date,
    get_scheduled_weeks,
    to_utc_date,
)
from moundline.games.messages import is_valid_message, parse_messages
from moundline.games.schedule import filter_responses_by_weeks
from moundline.operators.frames import create_literal_df
from moundline.operators.materialize import checkpoint_df
from moundline.plans.ingest import STORED_COLUMNS, get_game_folders
from moundline.plans.publish import (
    publish,
    run_batch_column,
    run_batch_name,
    sender_execution_date,
)
from moundline.sources.dated_folders import EXECUTION_DATE, rebalance_by
from moundline.sources.message_log import BATCH_COLUMN, MessageLog
from moundline.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

DEFAULT_WEEKS_PER_STEP = 13

_RUN_SCHEMA = (
    "execution_date date, window_start date, window_end date, "
    "messages_sent bigint, messages_kept bigint, game_count bigint"
)


def catch_up(
    responses: DataFrame,
    log: MessageLog,
    topic: str,
    first_date: str,
    last_date: str,
    output_path: str,
    weeks_per_step: int = DEFAULT_WEEKS_PER_STEP,
) -> DataFrame:
    """Publish and ingest for every Monday between the dates; return one row of counts per run.

    Completed runs are recorded under `backfill` after each step and are skipped on restart.
    """
    spark = responses.sparkSession
    run_date = col(EXECUTION_DATE)
    weeks = get_scheduled_weeks(first_date, last_date)
    if not weeks:
        raise ValueError(f"no run is due from {first_date} through {last_date}")
    completed_runs = StoredTable(spark, f"{output_path}/backfill")
    completed_weeks = set()
    if completed_runs.exists():
        completed_weeks = {
            Week(day) for (day,) in completed_runs.read().select(run_date).collect()
        }
    batches = {
        week: run_batch_name(topic, week)
        for week in weeks
        if week not in completed_weeks
    }

    is_other_batch = ~coalesce(col(BATCH_COLUMN).isin(*batches.values()), lit(False))
    pending_games = _assign_games_to_runs(log.read(topic).filter(is_other_batch), topic)
    for step_weeks in batched(batches, weeks_per_step):
        step_dates = [week.execution_date for week in step_weeks]
        published = publish(
            filter_responses_by_weeks(responses, step_weeks),
            log,
            topic,
            run_batch_column(topic),
        )
        step_messages = log.read(topic).filter(
            col(BATCH_COLUMN).isin([batches[week] for week in step_weeks])
        )
        pending_games = pending_games.union(
            _assign_games_to_runs(step_messages, topic)
        ).filter(run_date >= step_dates[0])
        pending_games = checkpoint_df(rebalance_by(pending_games, EXECUTION_DATE))
        games = pending_games.filter(run_date.isin(step_dates))
        get_game_folders(spark, output_path).replace_dates(games, step_dates)
        completed_runs.append(
            _summarize_runs(
                step_weeks,
                [published.batch_sizes.get(batches[w], 0) for w in step_weeks],
                games,
            )
        )
        logger.info("Caught up on %d runs, through %s", len(step_weeks), step_dates[-1])
    return completed_runs.read().filter(
        run_date.between(weeks[0].execution_date, weeks[-1].execution_date)
    )


def _assign_games_to_runs(messages: DataFrame, topic: str) -> DataFrame:
    """Tag valid games with their run's execution date, excluding messages sent by later runs."""
    sent_on_time = coalesce(sender_execution_date() <= col(EXECUTION_DATE), lit(True))
    return (
        parse_messages(messages, topic)
        .withColumn(EXECUTION_DATE, get_execution_date(to_utc_date("game_time")))
        .filter(is_valid_message() & sent_on_time)
        .select(*STORED_COLUMNS, EXECUTION_DATE)
    )


def _summarize_runs(
    weeks: Sequence[Week], sent_counts: Sequence[int], games: DataFrame
) -> DataFrame:
    run_counts = games.groupBy(EXECUTION_DATE).agg(
        count("*"), count_distinct("game_pk")
    )
    counts_by_week = {Week(day): counts for day, *counts in run_counts.collect()}
    runs = (
        (
            week.execution_date,
            week.start,
            week.end,
            sent_count,
            *counts_by_week.get(week, (0, 0)),
        )
        for week, sent_count in zip(weeks, sent_counts, strict=True)
    )
    return create_literal_df(games.sparkSession, runs, _RUN_SCHEMA).coalesce(1)
