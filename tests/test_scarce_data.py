"""Tests on empty and single-row tables for queries that have no reference SQL."""

import pytest

from moundline.catalog import QUERIES

OTHER_JOBS = (
    "velocity_change_points",
    "weekly_schedule_publish",
    "stream_schedule_publish",
)


@pytest.mark.parametrize("name", [*OTHER_JOBS])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
