"""Tests for the whiff, pitch type and pitch shape models."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import avg, col, regexp_replace, when, year

from moundline.models.pitch_types import predict_pitch_types
from moundline.models.shapes import SHAPE_FEATURES, cluster_pitch_shapes
from moundline.models.whiffs import predict_latest_season_whiffs
from moundline.sources.stored_table import StoredTable
from moundline.sources.tables import read_pitches, read_pitches_and_run_values
from tests.support import builders
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_named_sql


def replace_in_holdout_season(pitches, column, value):
    """Set `column` to `value` for pitches in the holdout season."""
    replacement = when(year("game_date") == 2024, value).otherwise(col(column))
    return pitches.withColumn(column, replacement)


def test_whiff_probabilities_rank_holdout_swings_without_leakage(spark, small_dir):
    pitches, run_values = read_pitches_and_run_values(spark, small_dir)
    predictions_df = predict_latest_season_whiffs(pitches, run_values)
    labelled_df = predictions_df.withColumn("label", col("whiff").cast("double"))
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled_df
        )
        > 0.65
    )
    assert abs(labelled_df.agg(avg("probability") - avg("label")).first()[0]) < 0.03

    fouls_as_whiffs = regexp_replace("play_description", "^Foul$", "Swinging Strike")
    relabelled_df = replace_in_holdout_season(
        pitches, "play_description", fouls_as_whiffs
    )
    rerun_df = predict_latest_season_whiffs(relabelled_df, run_values).join(
        predictions_df, "pitch_id", "left_semi"
    )
    assert_same_rows(rerun_df.drop("whiff"), predictions_df.drop("whiff"))


def test_predicts_holdout_pitch_types_without_leakage(spark, small_dir):
    pitches = read_pitches(spark, small_dir)
    predictions_df = predict_pitch_types(pitches)
    is_correct = (col("predicted_type") == col("pitch_type")).cast("int")
    assert predictions_df.filter("side = 'test'").agg(avg(is_correct)).first()[0] > 0.93

    rerun_df = predict_pitch_types(
        replace_in_holdout_season(pitches, "pitch_type", "CU")
    )
    columns = ("pitch_id", "predicted_type")
    assert_same_rows(rerun_df.select(*columns), predictions_df.select(*columns))


@pytest.mark.parametrize("measure", ["z0", "extension", "vx0"])
def test_distinguishes_pitch_types_by_single_feature(spark, measure):
    holdout_rows = [
        {"pitch_type": "FF", measure: 6.0},
        {"pitch_type": "SI", measure: 5.0},
    ]
    train_rows = [row | {"game_date": date(2023, 7, 3)} for row in holdout_rows * 5]
    holdout_df = predict_pitch_types(
        builders.make_pitches(spark, *holdout_rows, *train_rows)
    ).filter("side = 'test'")
    assert collect_sorted_rows(holdout_df.select("pitch_type", "predicted_type")) == [
        ("FF", "FF"),
        ("SI", "SI"),
    ]


def test_predicts_only_types_seen_in_training(spark):
    holdout_rows = [
        {},
        {"pitch_type": "ff", "spin_rate": None, "pitcher_id": None},
        {"az": None},
    ]
    untrained_df = predict_pitch_types(builders.make_pitches(spark, *holdout_rows))
    assert collect_sorted_rows(untrained_df) == [
        (1, "FF", "test", None),
        (2, "ff", "unlabelled", None),
    ]
    undated_curveball = {"game_date": None, "pitch_type": "CU"}
    trained_df = predict_pitch_types(
        builders.make_pitches(spark, *holdout_rows, undated_curveball)
    )
    assert collect_sorted_rows(trained_df.select("predicted_type")) == [("CU",)] * 3


def test_shape_clusters_are_compact_and_converged_with_centroids_stored_unscaled(
    spark, small_dir, tmp_path
):
    centroid_table = StoredTable(spark, str(tmp_path))
    assignments = (
        cluster_pitch_shapes(read_pitches(spark, small_dir), centroid_table)
        .toArrow()
        .sort_by("pitch_id")
    )
    distinct_pitches = run_named_sql(
        "pitches_with_features", small_dir, "SELECT DISTINCT * FROM {}"
    )
    complete_pitches = (
        distinct_pitches.select(["pitch_id", *SHAPE_FEATURES])
        .drop_null()
        .sort_by("pitch_id")
    )
    assert assignments["pitch_id"].equals(complete_pitches["pitch_id"])

    features = np.column_stack([complete_pitches[name] for name in SHAPE_FEATURES])
    scaled_features = features / features.std(axis=0)
    cluster_ids = assignments["cluster_id"].to_numpy()
    centroids = np.array(
        [scaled_features[cluster_ids == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(cluster_ids)), cluster_ids]
    assert abs(assignments["distance"].to_numpy() - assigned_distances).max() < 1e-6
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.99
    assert np.mean(assigned_distances**2) <= 1
    expected = [
        (n, int((cluster_ids == n).sum()), *features[cluster_ids == n].mean(axis=0))
        for n in range(8)
    ]
    assert_same_rows(centroid_table.read(), expected, 1e-6)
