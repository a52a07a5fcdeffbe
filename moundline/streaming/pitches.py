"""Streaming jobs for pitches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from moundline.functions.weeks import get_execution_date
from moundline.models.registry import model_at
from moundline.models.run_value import score
from moundline.operators.materialize import materialize
from moundline.operators.skew import with_join_hint
from moundline.pitching.baselines import get_main_fastballs
from moundline.pitching.features import DIFF_FEATURES, with_stored_features
from moundline.pitching.pitches import PITCHER_SEASON_KEY, all_not_null
from moundline.pitching.targets import with_target
from moundline.sources.stored_table import KeyedTable, StoredTable
from moundline.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    get_load_name,
    build_upsert_job,
)


def build_weekly_run_values_job(
    pitches: DataFrame, run_values: DataFrame, output_path: str
) -> StreamJob:
    """Build a job that maintains each pitcher's weekly run value from deduplicated pitches."""
    keys = ["pitcher_id", "execution_date"]
    metric_columns = ("pitch_count", "valued_count", "run_value")
    partition_expr = "unix_date(execution_date)"
    table = KeyedTable(
        pitches.sparkSession, f"{output_path}/totals", keys, partition_expr
    )
    pitches_with_target = with_target(
        pitches.filter(all_not_null("pitcher_id", "game_date")), run_values
    ).select(
        "pitch_id",
        "pitcher_id",
        get_execution_date("game_date").alias("execution_date"),
        "target",
    )

    def write_batch(new_pitches: DataFrame, batch_id: int) -> None:
        increments = materialize(
            new_pitches.groupBy(*keys)
            .agg(count("*"), count("target"), F.sum("target"))
            .toDF(*keys, *metric_columns)
        )
        weekly_totals = increments.frame
        if table.exists():
            combined = (
                table.read_around(weekly_totals)
                .join(with_join_hint(increments), keys, "left_semi")
                .unionByName(weekly_totals)
            )
            weekly_totals = combined.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in metric_columns)
            )
        table.merge(weekly_totals, get_load_name(batch_id))

    return StreamJob(
        deduplicate_stream(pitches_with_target),
        write_batch,
        table.read,
        output_path,
        "update",
    )


def build_running_baselines_job(pitches: DataFrame, output_path: str) -> StreamJob:
    """Build a job that upserts the main fastball per pitcher-season; state is a few sums per key."""
    table = KeyedTable(
        pitches.sparkSession, f"{output_path}/baselines", PITCHER_SEASON_KEY, "year"
    )
    return build_upsert_job(get_main_fastballs(pitches), table, output_path)


def build_pitch_scoring_job(
    pitches: DataFrame, model_path: str, baselines_path: str, output_path: str
) -> StreamJob:
    """Build a job that scores pitches with the model and career baselines loaded at startup."""
    spark = pitches.sparkSession
    model = model_at(spark, model_path).load()
    baselines = materialize(StoredTable(spark, baselines_path).read())
    table = StoredTable(spark, f"{output_path}/scored")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = score(model, with_stored_features(batch_df, baselines))
        table.append(
            scored.select("pitch_id", *DIFF_FEATURES, "scored", "prediction"),
            get_load_name(batch_id),
        )

    return StreamJob(pitches, write_batch, table.read, output_path)
