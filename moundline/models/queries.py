"""Queries for model inputs, evaluations and auxiliary models over a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from moundline.models import evaluation, feature_stats, scenarios
from moundline.models.dataset import (
    build_feature_vectors,
    build_model_dataset,
    assign_pitch_splits,
)
from moundline.models.explanations import explain
from moundline.models.pitch_types import predict_pitch_types
from moundline.models.shapes import cluster_pitch_shapes
from moundline.models.whiffs import predict_latest_season_whiffs
from moundline.pitching.features import get_usable_pitches, with_features
from moundline.session import new_workspace_path
from moundline.sources.stored_table import StoredTable
from moundline.sources.tables import read_pitches, read_pitches_and_run_values


def _load_usable_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_usable_pitches(*read_pitches_and_run_values(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: each usable pitch's eleven ordered features and its target."""
    return build_feature_vectors(*read_pitches_and_run_values(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable pitch's row count and its assignment in the 80/20 train/test split."""
    return assign_pitch_splits(*read_pitches_and_run_values(spark, data_dir))


def naive_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline error of forecasting with each pitch type's previous-season mean."""
    return evaluation.compute_naive_forecast_errors(
        *read_pitches_and_run_values(spark, data_dir)
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 32 equal-frequency bins for each feature."""
    return feature_stats.compute_quantile_boundaries(
        _load_usable_pitches(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure season-over-season feature drift to indicate when retraining is due."""
    return feature_stats.compute_yearly_drift(_load_usable_pitches(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and target to identify redundant inputs."""
    return feature_stats.compute_correlations(_load_usable_pitches(spark, data_dir))


def linear_run_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of run value as an interpretable alternative to the tree model."""
    return feature_stats.fit_ridge_regression(_load_usable_pitches(spark, data_dir))


def whiff_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict whiff probability for each latest-season swing."""
    return predict_latest_season_whiffs(*read_pitches_and_run_values(spark, data_dir))


def pitch_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every measured pitch to impute missing and unknown labels."""
    return predict_pitch_types(read_pitches(spark, data_dir))


def pitch_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster measured pitches into eight shapes by speed and movement, ignoring their labels."""
    centroids_table = StoredTable(spark, new_workspace_path(spark, "shape-centres"))
    return cluster_pitch_shapes(read_pitches(spark, data_dir), centroids_table)
