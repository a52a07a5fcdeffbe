from unittest.mock import Mock

import pytest

from moundline.session import (
    CHECKPOINT_DIR_KEY,
    get_broadcast_threshold,
    new_workspace_path,
    ensure_checkpoint_dir,
)
from tests.support.spark import settings


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_workspace_path(spark, "job")
    second = new_workspace_path(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("100b", 100), ("10MB", 10 * 2**20)]
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit
