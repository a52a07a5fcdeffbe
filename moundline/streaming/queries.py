"""Streaming jobs as queries: each processes the available data in `data_dir` and returns its result.

Output goes to a new folder under `spark.checkpoint.dir`; use the CLI to run the same jobs with
custom paths.
"""

from pyspark.sql import DataFrame, SparkSession

from moundline.games.messages import GAME_TOPIC
from moundline.models.dataset import build_model_dataset
from moundline.plans.scoring import store_baselines
from moundline.session import new_workspace_path
from moundline.sources.message_log import open_log
from moundline.sources.tables import (
    read_pitches_and_run_values,
    read_table,
    stream_table,
)
from moundline.streaming import games, pitches
from moundline.streaming.pitch_game_join import pitch_game_matches


def stream_schedule_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish games as schedule responses arrive, and return the log's messages."""
    output_path = new_workspace_path(spark, "schedule-stream")
    responses = stream_table(spark, data_dir, "schedule_responses")
    job = games.build_schedule_publish_job(
        responses, open_log(spark, f"{output_path}/log"), GAME_TOPIC, output_path
    )
    return job.catch_up().drop("topic")


def stream_game_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated game messages into weekly partitions, and return the listings."""
    messages = stream_table(spark, data_dir, "game_messages")
    return games.build_listing_ingest_job(
        messages, GAME_TOPIC, new_workspace_path(spark, "listings")
    ).catch_up()


def stream_games_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the message stream into the current games table, and return the table."""
    messages = stream_table(spark, data_dir, "game_messages")
    return games.build_current_games_job(
        messages, GAME_TOPIC, new_workspace_path(spark, "games")
    ).catch_up()


def stream_publish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream into bursts that distinguish runs, retries and reruns."""
    messages = stream_table(spark, data_dir, "game_messages")
    return games.build_message_bursts_job(
        messages, new_workspace_path(spark, "bursts")
    ).catch_up()


def stream_weekly_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each pitcher's weekly run value from the pitch stream, and return the totals."""
    return pitches.build_weekly_run_values_job(
        stream_table(spark, data_dir, "pitches"),
        read_table(spark, data_dir, "run_values"),
        new_workspace_path(spark, "weekly-run-values"),
    ).catch_up()


def stream_fastball_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each pitcher's main fastball from the pitch stream, and return the baselines."""
    pitch_stream = stream_table(spark, data_dir, "pitches")
    return pitches.build_running_baselines_job(
        pitch_stream, new_workspace_path(spark, "baselines")
    ).catch_up()


def stream_pitch_game_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join game time and teams to the pitch stream, and return the matches."""
    return pitch_game_matches(
        stream_table(spark, data_dir, "pitches"),
        stream_table(spark, data_dir, "game_messages"),
        GAME_TOPIC,
        new_workspace_path(spark, "pitch-game-matches"),
    ).catch_up()
