"""Game report queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moundline.functions.weeks import (
    FIRST_SCHEDULED_DAY,
    LAST_SCHEDULED_DAY,
    get_scheduled_weeks,
)
from moundline.games import audits, history, pitch_links, standings
from moundline.games.messages import (
    GAME_COLUMNS,
    POSITION_COLUMNS,
    parse_messages,
    get_valid_messages,
)
from moundline.games.schedule import parse_listed_games
from moundline.sources.tables import (
    read_pitches,
    read_pitches_and_run_values,
    read_table,
)


def _read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_messages(read_table(spark, data_dir, "game_messages"))


def schedule_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten schedule responses into one typed row per listed game."""
    return parse_listed_games(read_table(spark, data_dir, "schedule_responses"))


def parse_game_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message in the game topic into typed columns with a validation status."""
    parsed_df = parse_messages(read_table(spark, data_dir, "game_messages"))
    return parsed_df.select(*POSITION_COLUMNS, "msg_timestamp", *GAME_COLUMNS, "status")


def game_schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each game's time and teams, with validity intervals."""
    return history.build_game_history(_read_games(spark, data_dir))


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams in the current games with their names and game counts."""
    return history.summarize_teams(_read_games(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins, losses, runs and expected win share per team and season."""
    return standings.compute_season_records(
        read_table(spark, data_dir, "game_messages")
    )


def schedule_fetch_audit(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_SCHEDULED_DAY,
    last_date: str = LAST_SCHEDULED_DAY,
) -> DataFrame:
    """Report which weeks need a refetch due to failed, empty or miscounted schedule responses."""
    responses_df = read_table(spark, data_dir, "schedule_responses")
    return audits.summarize_fetch_results(
        responses_df, get_scheduled_weeks(first_date, last_date)
    )


def schedule_message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile schedule listings with messages per game to find missing or unexpected messages."""
    responses_df = read_table(spark, data_dir, "schedule_responses")
    return audits.reconcile_schedule_messages(
        responses_df, read_table(spark, data_dir, "game_messages")
    )


def message_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each message log partition for gaps, late messages and malformed values."""
    return audits.audit_partitions(read_table(spark, data_dir, "game_messages"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields observed in game messages with the declared schema."""
    return audits.profile_message_fields(read_table(spark, data_dir, "game_messages"))


def team_weekly_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pitch count, fastball speed and run value per team and weekly batch."""
    pitches_df, run_values_df = read_pitches_and_run_values(spark, data_dir)
    return pitch_links.aggregate_weekly_team_pitching(
        _read_games(spark, data_dir), pitches_df, run_values_df
    )


def pitcher_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's team stints with their start and end dates."""
    return pitch_links.build_team_stints(
        _read_games(spark, data_dir), read_pitches(spark, data_dir)
    )


def game_pitch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games without pitches, orphaned pitches and date mismatches between the sources."""
    return pitch_links.compute_pitch_coverage(
        _read_games(spark, data_dir), read_pitches(spark, data_dir)
    )


def park_speed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speed bias of each ballpark's pitch tracker per season."""
    return pitch_links.estimate_tracker_bias(
        _read_games(spark, data_dir), read_pitches(spark, data_dir)
    )
