"""Run-value model evaluation: baseline error, calibration, feature importance and grades."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from moundline.models.dataset import SEED, seeded_hash
from moundline.models.run_value import rmse, score
from moundline.operators.frames import create_literal_df
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.medians import value_counts
from moundline.operators.ordered import (
    group_sum,
    with_global_window,
    preceding_count,
    preceding_sum,
)
from moundline.operators.skew import attach
from moundline.pitching.features import FEATURES
from moundline.pitching.pitches import PITCHER_SEASON_KEY, all_not_null, season
from moundline.pitching.targets import with_target

_NUM_BINS = 4096


def compute_naive_forecast_errors(
    pitches: DataFrame, run_values: DataFrame
) -> DataFrame:
    """Compute the error of forecasting run value as the pitch type's previous-season mean.

    Targets come from a lookup table, so one pass reduces each season and type to a small histogram.
    """
    labelled_df = with_target(pitches, run_values).withColumn("year", season())
    histogram_df = value_counts(
        labelled_df.filter(all_not_null("game_date", "pitch_type", "target")),
        ["year", "pitch_type"],
        "target",
    )
    value, weight = col("value"), col("weight")
    previous_season = (
        Window.partitionBy("pitch_type").orderBy("year").rangeBetween(-1, -1)
    )
    forecast = F.sum(weight * value).over(previous_season) / F.sum(weight).over(
        previous_season
    )
    error = col("forecast") - value
    pitch_count = F.sum(weight)
    return (
        histogram_df.withColumn("forecast", forecast)
        .filter(all_not_null("forecast"))
        .groupBy("year", "pitch_type")
        .agg(
            pitch_count.alias("pitch_count"),
            F.max("forecast").alias("forecast"),
            sqrt(F.sum(weight * error * error) / pitch_count).alias("rmse"),
            (F.sum(weight * F.abs(error)) / pitch_count).alias("mae"),
            (F.sum(weight * error) / pitch_count).alias("bias"),
        )
    )


def compute_calibration(predictions: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Compare predictions with targets in exact quantiles, ordered by ascending prediction.

    Only pitches near a quantile boundary are ranked individually. A histogram bin that falls
    entirely within one quantile is pre-aggregated and ranked as a single row.
    """
    prediction = col("prediction")
    target = col("target")
    order_by = ["lowest", "pitch_id"]
    bin_id, is_boundary_bin = _bin_predictions(predictions, num_quantiles)
    boundary_keys = (
        when(is_boundary_bin, col(c)).alias(c)
        for c in ("prediction", "pitch_id", "target")
    )
    aggregated_df = predictions.groupBy(bin_id.alias("band"), *boundary_keys).agg(
        F.count("*").alias("copies"),
        F.min(prediction).alias("lowest"),
        F.max(prediction).alias("highest"),
        F.sum(prediction).alias("predicted"),
        F.sum(target).alias("actual"),
        F.sum((prediction - target) ** 2).alias("squares"),
    )
    ranked_df = with_global_window(
        aggregated_df,
        order_by,
        below=preceding_sum(col("copies")),
        total=group_sum(col("copies")),
    )
    # A pitch's duplicates take consecutive positions from `below` and may span several quantiles.
    quantile_range_sql = f"sequence(below * {num_quantiles} div total, (below + copies - 1) * {num_quantiles} div total)"
    overlap_sql = (
        f"least(below + copies, ((part + 1) * total + {num_quantiles - 1}) div {num_quantiles})"
        f" - greatest(below, (part * total + {num_quantiles - 1}) div {num_quantiles})"
    )
    weight = col("weight")

    def weighted_mean(sum_column: str) -> Column:
        return F.sum(weight / col("copies") * col(sum_column)) / F.sum(weight)

    return (
        ranked_df.withColumn("part", explode(expr(quantile_range_sql)))
        .withColumn("weight", expr(overlap_sql))
        .filter(weight > 0)
        .groupBy((col("part") + 1).cast("int").alias("decile"))
        .agg(
            F.sum(weight).alias("row_count"),
            F.min("lowest").alias("min_prediction"),
            F.max("highest").alias("max_prediction"),
            weighted_mean("predicted").alias("mean_prediction"),
            weighted_mean("actual").alias("mean_target"),
            sqrt(weighted_mean("squares")).alias("rmse"),
        )
    )


def _bin_predictions(
    predictions: DataFrame, num_quantiles: int
) -> tuple[Column, Column]:
    """Return each prediction's equal-width bin and whether it spans a quantile boundary."""
    min_prediction, max_prediction = predictions.agg(
        F.min("prediction"), F.max("prediction")
    ).first()
    if min_prediction is None or not 0 < max_prediction - min_prediction < math.inf:
        return lit(False), lit(True)
    normalized = (col("prediction") - min_prediction) / (
        max_prediction - min_prediction
    )
    bin_id = coalesce(floor(normalized * _NUM_BINS), lit(-1))
    bin_counts = sorted(predictions.groupBy(bin_id).count().collect())
    total = sum(count for _, count in bin_counts)
    cumulative_count = 0
    boundary_bins = []
    for bin_index, count in bin_counts:
        if (
            cumulative_count * num_quantiles // total
            < (cumulative_count + count - 1) * num_quantiles // total
        ):
            boundary_bins.append(bin_index)
        cumulative_count += count
    return bin_id, bin_id.isin(boundary_bins)


def with_permuted_features(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a `donor` struct with the features of a random row, sampled without replacement.

    Rows are numbered by pitch ID and joined on row number to a seeded permutation of themselves.
    """
    # Duplicates of a pitch are identical, so ties between them can be broken arbitrarily.
    with_ids_df = checkpoint_df(df.withColumn("stamp", monotonically_increasing_id()))
    numbered_df = checkpoint_df(
        with_global_window(
            with_ids_df, ["pitch_id", "stamp"], position=preceding_count()
        ).drop("stamp")
    )
    hashed_df = numbered_df.select(
        seeded_hash(seed, "position").alias("draw"),
        col("position").alias("origin"),
        struct(*FEATURES).alias("donor"),
    )
    permuted_df = with_global_window(
        hashed_df, ["draw", "origin"], position=preceding_count()
    )
    return numbered_df.join(permuted_df.select("position", "donor"), "position").drop(
        "position"
    )


def permutation_importance(model: PipelineModel, test_df: DataFrame) -> DataFrame:
    """Compute the increase in RMSE on `test_df` when each feature is permuted in turn."""
    paired_df = with_permuted_features(test_df.select("pitch_id", *FEATURES, "target"))
    # Score each row once unchanged (position 0) and once per permuted feature.
    variants_df = paired_df.withColumn(
        "feature_pos", explode(lit(list(range(len(FEATURES) + 1))))
    )
    permuted_df = variants_df.withColumns(
        {
            name: when(col("feature_pos") == pos, col(f"donor.{name}")).otherwise(
                col(name)
            )
            for pos, name in enumerate(FEATURES, start=1)
        }
    )
    rmse_by_pos = dict(
        score(model, permuted_df).groupBy("feature_pos").agg(rmse()).collect()
    )
    base_rmse = rmse_by_pos.pop(0, None)
    ranking = sorted(rmse_by_pos, key=lambda pos: (base_rmse - rmse_by_pos[pos], pos))
    return create_literal_df(
        test_df.sparkSession,
        [
            (
                FEATURES[pos - 1],
                pos,
                base_rmse,
                rmse_by_pos[pos],
                rmse_by_pos[pos] - base_rmse,
                rank,
            )
            for rank, pos in enumerate(ranking, start=1)
        ],
        "feature string, feature_pos int, base_rmse double, shuffled_rmse double, "
        "importance double, place int",
    )


def grades(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Grade each pitcher, season and type: 100 is average, 110 is one standard deviation better.

    Grades are linear in the prediction, so per-group moments suffice and pitches are scored once.
    """
    group_stats_df = checkpoint_df(
        score(model, df.filter(all_not_null("year")))
        .groupBy(*PITCHER_SEASON_KEY, "pitch_type")
        .agg(
            F.count("*").alias("pitch_count"),
            avg("target").alias("mean_target"),
            avg("prediction").alias("mean_prediction"),
            var_pop("prediction").alias("variance"),
            F.min("prediction").alias("lowest"),
            F.max("prediction").alias("highest"),
        )
    )
    count = col("pitch_count")
    mean = col("mean_prediction")
    year_mean = F.sum(count * mean) / F.sum(count)
    year_variance = (
        F.sum(count * (col("variance") + mean * mean)) / F.sum(count) - year_mean**2
    )
    has_variance = (F.min("lowest") < F.max("highest")) & (year_variance > 0)
    year_stats_df = group_stats_df.groupBy("year").agg(
        year_mean.alias("year_mean"),
        when(has_variance, sqrt(year_variance)).otherwise(0.0).alias("year_stddev"),
    )
    z_score = try_divide(mean - col("year_mean"), col("year_stddev"))
    return attach(group_stats_df, materialize(year_stats_df), ["year"]).select(
        *PITCHER_SEASON_KEY,
        "pitch_type",
        "pitch_count",
        "mean_target",
        "mean_prediction",
        (100 - 10 * coalesce(z_score, lit(0.0))).alias("grade"),
        "year_stddev",
    )
