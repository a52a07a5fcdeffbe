"""Score pitches with a saved model, without retraining."""

from pyspark.sql import DataFrame

from moundline.models.registry import model_at
from moundline.models.run_value import score
from moundline.operators.materialize import Materialized, materialize
from moundline.pitching.baselines import compute_career_baselines
from moundline.pitching.features import (
    DIFF_FEATURES,
    with_features_and_target,
    with_stored_features,
)
from moundline.pitching.pitches import deduplicate_pitches
from moundline.sources.stored_table import StoredTable


def score_pitches(
    pitches: DataFrame,
    run_values: DataFrame,
    model_path: str,
    output_path: str,
    baselines: Materialized | None = None,
) -> StoredTable:
    """Score every pitch and store the prediction with its actual run value, which may be null.

    Pass `baselines` from `materialize_baselines`, if available, to avoid an extra scan of `pitches`.
    """
    spark = pitches.sparkSession
    model = model_at(spark, model_path).load()
    scored_df = score(model, with_features_and_target(pitches, run_values, baselines))
    table = StoredTable(spark, output_path)
    table.replace(scored_df.select("pitch_id", "target", "scored", "prediction"))
    return table


def store_baselines(pitches: DataFrame, output_path: str) -> None:
    """Store the season baselines and maxima used to compute features for later pitches."""
    StoredTable(pitches.sparkSession, output_path).replace(
        compute_career_baselines(pitches)
    )


def score_new_pitches(
    pitches: DataFrame, model_path: str, baselines_path: str, output_path: str
) -> StoredTable:
    """Score pitches using only a saved model and stored baselines, and store the predictions."""
    spark = pitches.sparkSession
    career_baselines = materialize(StoredTable(spark, baselines_path).read())
    scored_df = score(
        model_at(spark, model_path).load(),
        with_stored_features(pitches, career_baselines),
    )
    table = StoredTable(spark, output_path)
    table.replace(
        deduplicate_pitches(
            scored_df, "baseline_source", *DIFF_FEATURES, "scored", "prediction"
        )
    )
    return table
