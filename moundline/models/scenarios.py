"""What-if analysis of changes to a pitcher's pitches using the run-value model."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, when

from moundline.models.run_value import score
from moundline.pitching.pitches import PITCHER_SEASON_KEY, is_fastball

_FEET_PER_SECOND_PER_MPH = 1.467


def with_faster_fastballs(pitches: DataFrame, mph: float = 1.0) -> DataFrame:
    """Increase the speed of every fastball by `mph`, preserving nulls."""
    speed_gain = when(is_fastball(), mph).otherwise(0.0)
    adjusted_vy0 = col("vy0") - speed_gain * _FEET_PER_SECOND_PER_MPH
    return pitches.withColumns(
        {"start_speed": col("start_speed") + speed_gain, "vy0": adjusted_vy0}
    )


def estimate_runs_saved(
    model: PipelineModel, actual_df: DataFrame, scenario_df: DataFrame
) -> DataFrame:
    """Compare actual and scenario predictions to estimate runs saved per pitcher, season and type.

    The scenario's features must be recomputed, because a faster fastball also shifts the baseline
    for the pitcher's other types. The two inputs are unioned and aggregated, avoiding a join.
    """
    keys = [*PITCHER_SEASON_KEY, "pitch_type"]

    def score_and_tag(df: DataFrame, is_scenario: bool) -> DataFrame:
        flag = lit(is_scenario).alias("imagined")
        return score(model, df).select(*keys, "speed_diff", "prediction", flag)

    def conditional_mean(column: str, is_scenario: bool) -> Column:
        return avg(when(col("imagined") == is_scenario, col(column)))

    runs_saved_per_pitch = col("mean_prediction") - col("scenario_prediction")
    return (
        score_and_tag(actual_df, False)
        .union(score_and_tag(scenario_df, True))
        .groupBy(*keys)
        .agg(
            count_if(~col("imagined")).alias("pitch_count"),
            conditional_mean("speed_diff", False).alias("mean_speed_diff"),
            conditional_mean("speed_diff", True).alias("scenario_speed_diff"),
            conditional_mean("prediction", False).alias("mean_prediction"),
            conditional_mean("prediction", True).alias("scenario_prediction"),
        )
        .withColumn("runs_saved", col("pitch_count") * runs_saved_per_pitch)
    )
