"""CLI commands for the streaming jobs. Each resumes from the checkpoint in its output folder."""

from pyspark.sql import SparkSession

from moundline.games.messages import GAME_TOPIC
from moundline.schemas import PITCH_SCHEMA, SCHEDULE_RESPONSE_SCHEMA
from moundline.sources.inputs import run_values_at
from moundline.sources.message_log import open_log
from moundline.sources.tables import stream_parquet
from moundline.streaming import games
from moundline.streaming.pitch_game_join import pitch_game_matches
from moundline.streaming.pitches import (
    build_pitch_scoring_job,
    build_running_baselines_job,
    build_weekly_run_values_job,
)


def stream_publish(
    spark: SparkSession,
    responses: str,
    log: str,
    output: str,
    topic: str = GAME_TOPIC,
    every: str | None = None,
) -> None:
    """Publish games as schedule responses arrive."""
    response_stream = stream_parquet(spark, responses, SCHEDULE_RESPONSE_SCHEMA)
    games.build_schedule_publish_job(
        response_stream, open_log(spark, log), topic, output
    ).run(every)


def stream_ingest(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str = GAME_TOPIC,
    every: str | None = None,
) -> None:
    """Ingest game messages into weekly partitions, dropping duplicates."""
    games.build_listing_ingest_job(
        open_log(spark, log).read_stream(topic), topic, output
    ).run(every)


def stream_games(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str = GAME_TOPIC,
    every: str | None = None,
) -> None:
    """Keep the table of current games up to date."""
    games.build_current_games_job(
        open_log(spark, log).read_stream(topic), topic, output
    ).run(every)


def stream_bursts(
    spark: SparkSession,
    log: str,
    output: str,
    topic: str = GAME_TOPIC,
    every: str | None = None,
) -> None:
    """Track a topic's message bursts, and show the latest ones once caught up."""
    job = games.build_message_bursts_job(
        open_log(spark, log).read_stream(topic), output
    )
    job.run(every)
    job.result().orderBy("burst_start", ascending=False).show()


def stream_run_values(
    spark: SparkSession,
    pitches: str,
    run_values: str,
    output: str,
    every: str | None = None,
) -> None:
    """Keep each pitcher's weekly run value up to date."""
    pitch_stream = stream_parquet(spark, pitches, PITCH_SCHEMA)
    build_weekly_run_values_job(
        pitch_stream, run_values_at(spark, run_values), output
    ).run(every)


def stream_baselines(
    spark: SparkSession, pitches: str, output: str, every: str | None = None
) -> None:
    """Keep each pitcher's main fastball baseline up to date."""
    build_running_baselines_job(
        stream_parquet(spark, pitches, PITCH_SCHEMA), output
    ).run(every)


def stream_matches(
    spark: SparkSession,
    pitches: str,
    log: str,
    output: str,
    topic: str = GAME_TOPIC,
    every: str | None = None,
) -> None:
    """Join game time and teams to pitches, regardless of which side arrives first."""
    messages = open_log(spark, log).read_stream(topic)
    pitch_game_matches(
        stream_parquet(spark, pitches, PITCH_SCHEMA), messages, topic, output
    ).run(every)


def stream_score(
    spark: SparkSession,
    pitches: str,
    model: str,
    baselines: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score pitches as they arrive, with a saved model and stored baselines."""
    build_pitch_scoring_job(
        stream_parquet(spark, pitches, PITCH_SCHEMA), model, baselines, output
    ).run(every)
