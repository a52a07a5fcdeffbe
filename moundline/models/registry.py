"""Model registry that tracks the active run-value model and its decision log."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from moundline.operators.frames import create_literal_df
from moundline.sources.stored_table import StoredTable

_ROLLBACK = "rollback"
_DECISION_LOG_SCHEMA = (
    "decision_no int, decision string, model_role string, model string, train_rows bigint, "
    "mean_target double, test_rows bigint, baseline_rmse double, rmse double, in_force boolean"
)


class ModelEvaluation(NamedTuple):
    """A saved model's role, metrics and status at the time of a registry decision."""

    model_role: str
    model: str
    train_rows: int
    mean_target: float
    test_rows: int | None = None
    baseline_rmse: float | None = None
    rmse: float | None = None
    in_force: bool = False
