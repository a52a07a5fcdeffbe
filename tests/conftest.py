"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from moundline.session import build_session
from tests.support import hostile_tables
from tests.support.spark import LARGE_SCALE_SETTINGS, settings

# The tests run many tiny jobs, for which the JVM's optimizing compiler does not pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone far from UTC to expose time zone bugs."""
    session = build_session(
        "moundline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def skewed_dir(tiny_dir, tmp_path_factory):
    return hostile_tables.write_skewed_tables(
        tiny_dir, tmp_path_factory.mktemp("skewed")
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return hostile_tables.write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def single_dir(tiny_dir, tmp_path_factory):
    return hostile_tables.write_single_row_tables(
        tiny_dir, tmp_path_factory.mktemp("single")
    )
