"""CLI commands for the batch jobs. All inputs and outputs are specified by location."""

import os

from pyspark.sql import SparkSession

from moundline.functions.weeks import FIRST_SCHEDULED_DAY, parse_date
from moundline.games.messages import GAME_TOPIC, get_valid_messages
from moundline.games.pitch_links import build_scouting_report
from moundline.models.dataset import build_model_dataset
from moundline.models.registry import ModelRegistry
from moundline.models.run_value import DEFAULT_BOOSTING, Boosting
from moundline.plans import csv_ingest, pitch_archive
from moundline.plans.backfill import DEFAULT_WEEKS_PER_STEP, catch_up
from moundline.plans.cleanup import clean_pitches
from moundline.plans.ingest import ingest_week
from moundline.plans.lookup_edition import write_recalibrated_lookup
from moundline.plans.merges import GamesTable, apply_revisions
from moundline.plans.model_job import train_and_store
from moundline.plans.pitching_data import ExistingPitchingData, PitchingData
from moundline.plans.promotion import run_champion_challenger
from moundline.plans.publish import publish_week
from moundline.plans.replay import replay_lost_games
from moundline.plans.scoring import score_new_pitches, score_pitches, store_baselines
from moundline.plans.weekly_run import RETRY_DELAY_SECONDS, WeeklyRun, run_week
from moundline.sources.csv_files import read_lines
from moundline.sources.database import JdbcConfig
from moundline.sources.dated_folders import DatePartitionedTable
from moundline.sources.inputs import (
    pitches_at,
    load_responses,
    load_revisions,
    run_values_at,
)
from moundline.sources.message_log import open_log

# Database credentials are read from environment variables to keep them off the command line.
_CREDENTIAL_ENV_VARS = {
    "user": "MOUNDLINE_DB_USER",
    "password": "MOUNDLINE_DB_PASSWORD",
}


def run(
    spark: SparkSession,
    responses: str,
    pitches: str,
    run_values: str,
    log: str,
    execution_date: str,
    output: str,
    topic: str = GAME_TOPIC,
    retry_delay: float = RETRY_DELAY_SECONDS,
    trees: int = DEFAULT_BOOSTING.trees,
    max_depth: int = DEFAULT_BOOSTING.max_depth,
) -> None:
    """Run one week from end to end: publish, ingest and train, with one retry each."""
    config = WeeklyRun(
        execution_date,
        responses_path=responses,
        pitches_path=pitches,
        run_values_path=run_values,
        log_location=log,
        output_path=output,
        topic=topic,
        retry_delay_seconds=retry_delay,
        boosting=Boosting(trees, max_depth),
    )
    run_week(spark, config).show(vertical=True)


def publish(
    spark: SparkSession,
    responses: str,
    log: str,
    execution_date: str,
    topic: str = GAME_TOPIC,
    resend: bool = False,
) -> None:
    """Publish games from the week before the execution date to the message log."""
    responses_df = load_responses(spark, responses)
    publish_week(responses_df, open_log(spark, log), topic, execution_date, resend)


def ingest(
    spark: SparkSession,
    log: str,
    execution_date: str,
    output: str,
    topic: str = GAME_TOPIC,
) -> None:
    """Ingest games from the message log for the week before the execution date."""
    ingest_week(open_log(spark, log), topic, execution_date, output)


def train(
    spark: SparkSession,
    pitches: str,
    run_values: str,
    execution_date: str,
    output: str,
    trees: int = DEFAULT_BOOSTING.trees,
    max_depth: int = DEFAULT_BOOSTING.max_depth,
    multi_line: bool = False,
) -> None:
    """Train and evaluate the run-value model, and store it and its predictions by date."""
    lookup = run_values_at(spark, run_values, multi_line)
    dataset = build_model_dataset(pitches_at(spark, pitches, multi_line), lookup)
    train_and_store(dataset, execution_date, output, Boosting(trees, max_depth))


def backfill(
    spark: SparkSession,
    responses: str,
    log: str,
    last_date: str,
    output: str,
    first_date: str = FIRST_SCHEDULED_DAY,
    topic: str = GAME_TOPIC,
    weeks_per_step: int = DEFAULT_WEEKS_PER_STEP,
) -> None:
    """Publish and ingest for every Monday between two dates, skipping completed runs."""
    responses_df = load_responses(spark, responses)
    catch_up(
        responses_df,
        open_log(spark, log),
        topic,
        first_date,
        last_date,
        output,
        weeks_per_step,
    )


def score(
    spark: SparkSession, pitches: str, run_values: str, model: str, output: str
) -> None:
    """Score every pitch with a saved model, without training."""
    score_pitches(
        pitches_at(spark, pitches), run_values_at(spark, run_values), model, output
    )


def baselines(spark: SparkSession, pitches: str, output: str) -> None:
    """Store the fastball baselines used to score streamed pitches."""
    store_baselines(pitches_at(spark, pitches), output)


def load_pitches(spark: SparkSession, files: str, output: str) -> None:
    """Load pitches from CSV files and quarantine invalid lines."""
    csv_ingest.load_pitch_lines(read_lines(spark, files), output)


def load_run_values(spark: SparkSession, files: str, output: str) -> None:
    """Load editions of the run-value lookup from CSV, keeping only valid, unique keys."""
    csv_ingest.load_run_value_editions(read_lines(spark, files), output)


def pitching_data(
    spark: SparkSession,
    pitches: str,
    run_values: str,
    output: str,
    load_no: int | None = None,
    jdbc_url: str | None = None,
) -> None:
    """Run a full load or an upsert of the relational table pitching_data.

    Database credentials are read from MOUNDLINE_DB_USER and MOUNDLINE_DB_PASSWORD.
    """
    table = PitchingData(spark, output, _database(jdbc_url))
    inputs = (pitches_at(spark, pitches), run_values_at(spark, run_values))
    if load_no is None:
        table.load(*inputs)
    else:
        table.upsert(*inputs, load_no)


def merge_games(
    spark: SparkSession, log: str, output: str, topic: str = GAME_TOPIC
) -> None:
    """Merge a log's messages into the table of current games."""
    GamesTable(spark, output).merge(open_log(spark, log).read(topic), topic)


def revise(spark: SparkSession, pitches: str, revisions: str, output: str) -> None:
    """Merge new pitches and revisions into the pitch table and refresh their features."""
    apply_revisions(
        pitches_at(spark, pitches), load_revisions(spark, revisions), output
    )


def archive(
    spark: SparkSession, pitches: str, output: str, execution_date: str | None = None
) -> None:
    """Archive on-time pitches by run date; given a date, rerun that week with late arrivals."""
    pitches_df = pitches_at(spark, pitches)
    archive_table = DatePartitionedTable(spark, output)
    if execution_date is None:
        pitch_archive.archive_on_time_pitches(pitches_df, archive_table)
    else:
        pitch_archive.rerun_week(pitches_df, archive_table, execution_date)


def append_pitching_data(
    spark: SparkSession,
    pitches: str,
    run_values: str,
    since: str,
    output: str,
    jdbc_url: str | None = None,
) -> None:
    """Append new pitches to an existing pitching_data that assigns its own ids.

    A database login is read from MOUNDLINE_DB_USER and MOUNDLINE_DB_PASSWORD.
    """
    table = ExistingPitchingData(spark, output, _database(jdbc_url))
    table.append(
        pitches_at(spark, pitches), run_values_at(spark, run_values), parse_date(since)
    )


def replay(
    spark: SparkSession, responses: str, log: str, topic: str = GAME_TOPIC
) -> None:
    """Resend games whose latest listing has no valid message in the log."""
    replay_lost_games(load_responses(spark, responses), open_log(spark, log), topic)


def clean(
    spark: SparkSession, pitches: str, revisions: str, files: str, output: str
) -> None:
    """Build one cleaned pitch table from the feed, its revisions and CSV files."""
    feed = pitches_at(spark, pitches), load_revisions(spark, revisions)
    clean_pitches(*feed, read_lines(spark, files), output)


def recalibrate(
    spark: SparkSession, pitches: str, run_values: str, output: str
) -> None:
    """Re-estimate the run-value lookup and write it as CSV to a new directory."""
    write_recalibrated_lookup(
        pitches_at(spark, pitches), run_values_at(spark, run_values), output
    )


def scout(
    spark: SparkSession,
    log: str,
    pitches: str,
    run_values: str,
    execution_date: str,
    output: str,
    topic: str = GAME_TOPIC,
) -> None:
    """Store both teams' active pitchers for each game of the coming week."""
    run_date = parse_date(execution_date)
    games = get_valid_messages(open_log(spark, log).read(topic), topic)
    inputs = pitches_at(spark, pitches), run_values_at(spark, run_values)
    DatePartitionedTable(spark, output).replace_date(
        run_date, build_scouting_report(games, *inputs, run_date)
    )


def score_new(
    spark: SparkSession, pitches: str, model: str, baselines: str, output: str
) -> None:
    """Score new pitches with a saved model and stored baselines, without reading pitch history."""
    score_new_pitches(pitches_at(spark, pitches), model, baselines, output)


def promote(
    spark: SparkSession,
    pitches: str,
    run_values: str,
    first_until: str,
    test_from: str,
    registry: str,
    trees: int = DEFAULT_BOOSTING.trees,
    max_depth: int = DEFAULT_BOOSTING.max_depth,
) -> None:
    """Retrain the model and promote it if it outperforms the active model on later pitches."""
    inputs = pitches_at(spark, pitches), run_values_at(spark, run_values)
    cutoff_dates = parse_date(first_until), parse_date(test_from)
    run_champion_challenger(
        *inputs, registry, *cutoff_dates, Boosting(trees, max_depth)
    ).show()


def roll_back(spark: SparkSession, registry: str) -> None:
    """Roll back to the previously active model."""
    ModelRegistry(spark, registry).roll_back()


def _database(jdbc_url: str | None) -> JdbcConfig | None:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return JdbcConfig(jdbc_url, credentials) if jdbc_url else None
