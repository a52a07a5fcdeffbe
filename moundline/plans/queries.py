"""Query wrappers for the batch jobs: each runs on a data directory and returns the stored output.

Output is written to a new directory under `spark.checkpoint.dir`. Use the CLI to run the same jobs
with custom locations.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moundline.functions.weeks import (
    DEFAULT_EXECUTION_DATE,
    FIRST_SCHEDULED_DAY,
    LAST_SCHEDULED_DAY,
    parse_date,
)
from moundline.games.messages import (
    GAME_TOPIC,
    extract_message_payloads,
    get_valid_messages,
)
from moundline.games.pitch_links import build_scouting_report
from moundline.models.dataset import build_model_dataset
from moundline.models.evaluation import compute_calibration
from moundline.pitching.features import DIFF_FEATURES, materialize_baselines
from moundline.pitching.pitches import arrived_before
from moundline.plans import csv_ingest, pitch_archive
from moundline.plans.backfill import catch_up
from moundline.plans.ingest import STORED_COLUMNS, get_game_folders, ingest_week
from moundline.plans.lookup_edition import write_recalibrated_lookup
from moundline.plans.merges import GamesTable, PitchTable, apply_revisions
from moundline.plans.model_job import get_prediction_folders, train_and_store
from moundline.plans.pitching_data import PitchingData
from moundline.plans.promotion import run_champion_challenger
from moundline.plans.publish import publish_week
from moundline.plans.scoring import score_new_pitches, score_pitches, store_baselines
from moundline.plans.weekly_run import WeeklyRun, run_week
from moundline.schemas import DELIVERED_PITCH_SCHEMA, RUN_VALUE_SCHEMA
from moundline.session import new_workspace_path
from moundline.sources.dated_folders import EXECUTION_DATE, DatePartitionedTable
from moundline.sources.message_log import open_log
from moundline.sources.tables import (
    read_pitches,
    read_pitches_and_run_values,
    read_table,
    get_table_path,
)


def weekly_schedule_publish(
    spark: SparkSession, data_dir: str, execution_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    """Publish one week's games to an empty log, and return the log's messages."""
    log = open_log(spark, new_workspace_path(spark, "message-log"))
    publish_week(
        read_table(spark, data_dir, "schedule_responses"),
        log,
        GAME_TOPIC,
        execution_date,
    )
    return extract_message_payloads(log.read(GAME_TOPIC))


def weekly_game_ingest(
    spark: SparkSession, data_dir: str, execution_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    """Ingest one week's games from the game topic, and return that date's partition."""
    output_path = new_workspace_path(spark, "weekly-games")
    log = open_log(spark, get_table_path(data_dir, "game_messages"))
    ingest_week(log, GAME_TOPIC, execution_date, output_path)
    games = get_game_folders(spark, output_path).read_date(parse_date(execution_date))
    return games.select(EXECUTION_DATE, *STORED_COLUMNS)


def weekly_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_SCHEDULED_DAY,
    last_date: str = LAST_SCHEDULED_DAY,
) -> DataFrame:
    """Publish and ingest for every Monday between two dates, and return each run's counts."""
    output_path = new_workspace_path(spark, "backfill")
    responses = read_table(spark, data_dir, "schedule_responses")
    log = open_log(spark, f"{output_path}/log")
    return catch_up(responses, log, GAME_TOPIC, first_date, last_date, output_path)


def pitch_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw pitch deliveries, and return the accepted lines as typed rows."""
    lines = read_table(spark, data_dir, "pitch_lines")
    delivery = csv_ingest.load_pitch_lines(
        lines, new_workspace_path(spark, "pitch-deliveries")
    )
    return delivery.accepted.read().select("line_id", *DELIVERED_PITCH_SCHEMA.names)


def run_value_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all versions of the run-value lookup, and return every line with its status."""
    lines = read_table(spark, data_dir, "run_value_lines")
    delivery = csv_ingest.load_run_value_editions(
        lines, new_workspace_path(spark, "lookup-editions")
    )
    columns = ("line_id", "file_name", *RUN_VALUE_SCHEMA.names)
    accepted = delivery.accepted.read().select(*columns, lit("ok").alias("status"))
    return accepted.unionByName(delivery.quarantine.read().select(*columns, "status"))


def dated_partition_overwrite(
    spark: SparkSession, data_dir: str, execution_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    """Archive pitches by week, rerun one week with its late-arriving rows, and return a summary."""
    pitches = read_pitches(spark, data_dir)
    archive = DatePartitionedTable(spark, new_workspace_path(spark, "pitch-archive"))
    pitch_archive.archive_on_time_pitches(pitches, archive)
    pitch_archive.rerun_week(pitches, archive, execution_date)
    return pitch_archive.summarize_archive(archive)


def pitching_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pitches with all required measurements into `pitching_data`, and return the table."""
    pitching_data = PitchingData(spark, new_workspace_path(spark, "pitching-data"))
    pitching_data.load(*read_pitches_and_run_values(spark, data_dir))
    return pitching_data.table.read()


def pitching_data_upsert(
    spark: SparkSession, data_dir: str, first_load_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    """Load `pitching_data` as of one date, upsert all pitches into it, and return the table."""
    pitches, run_values = read_pitches_and_run_values(spark, data_dir)
    initial_pitches = pitches.filter(arrived_before(parse_date(first_load_date)))
    pitching_data = PitchingData(spark, new_workspace_path(spark, "pitching-data"))
    pitching_data.upsert(initial_pitches, run_values, load_no=1)
    pitching_data.upsert(pitches, run_values, load_no=2)
    return pitching_data.table.read()


def games_upsert(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2024, 7, 8, 9, 3, tzinfo=UTC),
) -> DataFrame:
    """Merge the game messages into a stored table in two loads, and return the current games."""
    messages = read_table(spark, data_dir, "game_messages")
    games_table = GamesTable(spark, new_workspace_path(spark, "games"))
    games_table.merge(
        messages.filter(col("msg_timestamp") < second_load_from), GAME_TOPIC
    )
    games_table.merge(
        messages.filter(col("msg_timestamp") >= second_load_from), GAME_TOPIC
    )
    return games_table.read()


def pitch_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pitches, merge in the provider's revisions, and return the current pitches."""
    pitch_table = PitchTable(spark, new_workspace_path(spark, "pitches"))
    pitch_table.add(read_pitches(spark, data_dir))
    pitch_table.merge(read_table(spark, data_dir, "pitch_revisions"))
    return pitch_table.read()


def pitch_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pitch features, refresh them for pitchers with revisions, and return the features."""
    feature_table = apply_revisions(
        read_pitches(spark, data_dir),
        read_table(spark, data_dir, "pitch_revisions"),
        new_workspace_path(spark, "features"),
    )
    return feature_table.read().select(
        "pitch_id", "pitcher_id", "year", "avg_fastball_speed", *DIFF_FEATURES
    )


def run_value_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup recalibrated from plate appearance outcomes, and return old and new values."""
    output_path = new_workspace_path(spark, "lookup-edition")
    return write_recalibrated_lookup(
        *read_pitches_and_run_values(spark, data_dir), output_path
    )


def weekly_scouting_report(
    spark: SparkSession, data_dir: str, execution_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    """Store and return a report of both teams' active pitchers for each game in the coming week."""
    run_date = parse_date(execution_date)
    report_table = DatePartitionedTable(spark, new_workspace_path(spark, "scouting"))
    games = get_valid_messages(read_table(spark, data_dir, "game_messages"))
    report = build_scouting_report(
        games, *read_pitches_and_run_values(spark, data_dir), run_date
    )
    report_table.replace_date(run_date, report)
    return report_table.read_date(run_date).drop(EXECUTION_DATE)
