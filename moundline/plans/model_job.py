"""The weekly model job: targets, features, training, evaluation, and storing the results."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from moundline.functions.weeks import Week
from moundline.models.dataset import ModelDataset
from moundline.models.run_value import DEFAULT_BOOSTING, Boosting, fit, rmse, score
from moundline.models.store import ModelStore
from moundline.sources.dated_folders import EXECUTION_DATE, DatePartitionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelReport:
    """Row counts and test-set RMSE for a training run."""

    pitches_read: int
    pitches_rejected: int
    train_rows: int
    test_rows: int
    rmse: float | None


def get_prediction_folders(
    spark: SparkSession, output_path: str
) -> DatePartitionedTable:
    """Return the date-partitioned table of test-set predictions under `output_path`."""
    return DatePartitionedTable(spark, f"{output_path}/predictions")


def get_model_path(output_path: str, execution_date: str) -> str:
    """Return a date's model path, kept separate so prediction reads never pick up model files."""
    return f"{output_path}/models/{EXECUTION_DATE}={execution_date}"


def train_and_store(
    dataset: ModelDataset,
    execution_date: str,
    output_path: str,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> ModelReport:
    """Fit on the training set, then overwrite the date's predictions and model.

    The date only determines the output location; the model is trained on all seasons.
    """
    week = Week.before(execution_date)
    spark = dataset.frame.sparkSession
    model = fit(dataset.train, boosting)

    predictions_table = get_prediction_folders(spark, output_path)
    predictions_table.replace_date(
        week.execution_date, score(model, dataset.test).drop("side", "scored")
    )
    ModelStore(spark, get_model_path(output_path, execution_date)).save(model)

    (test_rmse,) = predictions_table.read_date(week.execution_date).agg(rmse()).first()
    report = ModelReport(
        dataset.pitches_read,
        dataset.rejected,
        dataset.train_rows,
        dataset.test_rows,
        test_rmse,
    )
    logger.info("Trained the model for %s: %s", week, report)
    return report
