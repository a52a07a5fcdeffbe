"""Model commands that take all inputs and outputs as storage locations."""

from pyspark.sql import SparkSession

from moundline.models import explanations, selection
from moundline.models.dataset import build_model_dataset
from moundline.models.registry import model_at
from moundline.models.run_value import DEFAULT_BOOSTING, Boosting
from moundline.models.shapes import cluster_pitch_shapes
from moundline.models.store import ModelStore
from moundline.pitching.features import with_features
from moundline.sources.inputs import pitches_at, run_values_at
from moundline.sources.stored_table import StoredTable


def backtest(
    spark: SparkSession,
    pitches: str,
    run_values: str,
    output: str,
    trees: int = DEFAULT_BOOSTING.trees,
    max_depth: int = DEFAULT_BOOSTING.max_depth,
) -> None:
    """Run a walk-forward backtest by season, write the predictions and show error metrics."""
    dataset = build_model_dataset(
        pitches_at(spark, pitches), run_values_at(spark, run_values)
    )
    selection.backtest(
        dataset.frame, StoredTable(spark, output), Boosting(trees, max_depth)
    ).show()


def tune(spark: SparkSession, pitches: str, run_values: str, output: str) -> None:
    """Tune tree depth and tree count on held-out pitchers, and save the best model."""
    dataset = build_model_dataset(
        pitches_at(spark, pitches), run_values_at(spark, run_values)
    )
    selection.tune(dataset.frame, ModelStore(spark, output)).show()


def explain(spark: SparkSession, pitches: str, model: str, output: str) -> None:
    """Write each feature's contribution to a saved model's prediction for every pitch."""
    features_df = with_features(pitches_at(spark, pitches))
    StoredTable(spark, output).replace(
        explanations.explain(model_at(spark, model), features_df)
    )


def shapes(spark: SparkSession, pitches: str, output: str) -> None:
    """Cluster pitches by shape; write centroids to `centres` and assignments to `members`."""
    assignments_df = cluster_pitch_shapes(
        pitches_at(spark, pitches), StoredTable(spark, f"{output}/centres")
    )
    StoredTable(spark, f"{output}/members").replace(assignments_df)
