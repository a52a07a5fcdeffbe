"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from moundline.catalog import QUERIES
from moundline.functions.weeks import Week
from moundline.games.schedule import filter_responses_by_weeks
from moundline.operators import ordered, skew
from moundline.pitching.features import with_features
from moundline.sources.tables import read_table
from tests.support.builders import make_pitches
from tests.support.faults import fail_on_calls
from tests.support.spark import get_max_partition_fraction, get_physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture
def plan_of(spark, tiny_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize("name", ["pitch_features", "run_value_target"])
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(r"\bExchange|Python", plan_of(name))


@pytest.mark.parametrize("name", ["parse_game_messages", "schedule_flatten"])
def test_parsing_avoids_shuffles_and_uses_python_udf_only_as_fallback(plan_of, name):
    plan_nodes = re.findall(r"\bExchange|\w*Python \S+ \w+", plan_of(name))
    assert plan_nodes == ["ArrowEvalPython [applied(CASE WHEN"]


@pytest.mark.parametrize(
    "name", ["count_sequence_audit", "plate_appearances", "tracking_outliers"]
)
def test_deduplication_and_windowing_share_one_shuffle(plan_of, name):
    assert len(re.findall(r"\bExchange", plan_of(name))) == 1


@pytest.mark.usefixtures("at_scale")
def test_hot_pitcher_key_is_spread_across_partitions(spark):
    pitches_df = make_pitches(spark, *({"pitcher_id": max(i, 600)} for i in range(900)))
    assert (
        get_max_partition_fraction(with_features(pitches_df).filter("speed_diff = 0"))
        < 1 / 2
    )


def test_baselines_push_down_fastball_filter_and_prune_columns(plan_of):
    plan = plan_of("fastball_baselines")
    assert "In(pitch_type, [FC,FF,SI])" in plan
    assert "play_description" not in plan


def test_week_filter_is_pushed_down_to_scan(spark, tiny_dir):
    responses_df = read_table(spark, tiny_dir, "schedule_responses")
    plan = get_physical_plan(
        filter_responses_by_weeks(responses_df, [Week.before("2024-07-08")])
    )
    assert "EqualTo(start_date,2024-07-01)" in plan


def test_filter_on_parsed_fields_does_not_reparse_json(plan_of):
    plan = plan_of("team_directory")
    assert plan.count("parseJson(concat") == plan.count("ArrowEvalPython") == 1


def test_leaders_apply_partial_window_group_limit(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("run_value_leaders"))


@pytest.mark.parametrize(
    "name",
    [
        "pitch_sequence_values",
        "count_sequence_audit",
        "plate_appearances",
        "outing_fatigue",
    ],
)
def test_sort_partition_count_scales_with_row_count(plan_of, monkeypatch, name):
    monkeypatch.setattr(skew, "_SORTED_ROWS_PER_TASK", 10)
    (num_partitions,) = re.findall(r"(\d+)\), REPARTITION_BY", plan_of(name))
    assert 250 < int(num_partitions) < 300


@pytest.mark.parametrize(
    ("name", "width"), [("count_sequence_audit", 6), ("outing_fatigue", 8)]
)
def test_sort_input_has_narrow_numeric_schema(plan_of, monkeypatch, name, width):
    split_calls = fail_on_calls(monkeypatch, ordered, "split_heavy")
    plan_of(name)
    dtypes = [dtype for _, dtype in split_calls[0][0].dtypes]
    assert len(dtypes) == width
    assert set(dtypes) <= {"int", "bigint", "double"}


def test_plate_appearances_aggregate_without_window_or_sort(plan_of):
    assert not re.search(r"\b(Window|Sort) ", plan_of("plate_appearances"))
