"""Shared dataset and feature matrix fixtures for the model tests."""

import numpy as np
import pytest

from moundline.models.dataset import build_model_dataset
from moundline.sources.tables import read_pitches_and_run_values
from tests.support.compare import run_named_sql


@pytest.fixture(scope="package")
def rows(spark, small_dir):
    return build_model_dataset(*read_pitches_and_run_values(spark, small_dir))


@pytest.fixture(scope="package")
def matrix(small_dir):
    """Return year, feature and target arrays for usable pitches from the reference SQL query."""
    table = run_named_sql("feature_matrix", small_dir)
    return tuple(
        np.array(table[name].to_pylist()) for name in ("year", "features", "target")
    )
