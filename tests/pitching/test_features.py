from datetime import date

import pytest

from moundline.pitching.baselines import get_main_fastballs
from moundline.pitching.features import with_features, with_point_in_time_features
from moundline.pitching.targets import DuplicateKeyError, with_target
from tests.support.builders import make_pitches, run_values
from tests.support.compare import collect_column, collect_sorted_rows


def collect_by_pitch_id(df, column):
    return collect_column(df, column, "pitch_id")


def test_only_uppercase_l_is_left_handed(spark):
    pitches_df = make_pitches(
        spark, *({"pitcher_hand": hand} for hand in ("L", "R", "l", None))
    )
    features_df = with_features(pitches_df)
    assert collect_by_pitch_id(features_df, "ax") == [10.0, -10.0, -10.0, -10.0]
    assert collect_by_pitch_id(features_df, "x0") == [-2.0, 2.0, 2.0, 2.0]


def test_differences_are_signed_except_ax_diff(spark):
    slider = {"pitch_type": "SL", "start_speed": 85.0, "az": -30.0, "ax": -14.0}
    features_df = with_features(make_pitches(spark, slider, {}, {"start_speed": 97.0}))
    differences_df = features_df.filter("pitch_id = 1").select(
        "speed_diff", "az_diff", "ax_diff"
    )
    assert collect_sorted_rows(differences_df) == [(-11.0, -15.0, 4.0)]


def test_main_fastball_is_ranked_by_count_then_speed_then_name(spark):
    arsenals = [
        [("SI", None), ("SI", None), ("FF", 99.0)],
        [("FC", 90.0), ("FF", 91.0)],
        [("FC", None), ("SI", 80.0)],
        [("FC", 90.0), ("SI", 90.0 + 1e-12)],
    ]
    rows = (
        {"pitcher_id": pitcher, "pitch_type": pitch_type, "start_speed": speed}
        for pitcher, arsenal in enumerate(arsenals)
        for pitch_type, speed in arsenal
    )
    main_fastballs_df = get_main_fastballs(make_pitches(spark, *rows))
    assert collect_column(main_fastballs_df, "pitch_type", "pitcher_id") == [
        "SI",
        "FF",
        "SI",
        "FC",
    ]


def test_missing_fastball_baseline_falls_back_to_career_max(spark):
    pitches_df = make_pitches(
        spark,
        {"pitch_type": "CU", "start_speed": 78.0},
        {"game_date": date(2021, 5, 1), "start_speed": 92.0},
        {"game_date": date(2021, 5, 1), "start_speed": 94.0},
        {"game_date": None, "start_speed": 90.0},
        {"pitcher_id": None, "start_speed": 70.0},
        {"pitcher_id": None, "start_speed": 72.0},
    )
    baselines = collect_by_pitch_id(with_features(pitches_df), "avg_fastball_speed")
    assert baselines == [94.0, 93.0, 93.0, 94.0, 72.0, 72.0]


def test_point_in_time_features_use_only_prior_days_in_season(spark):
    days = [date(2023, 9, 1), date(2024, 4, 1), date(2024, 4, 1), date(2024, 4, 6)]
    rows = ({"game_date": day, "start_speed": 90.0 + n} for n, day in enumerate(days))
    features_df = with_point_in_time_features(make_pitches(spark, *rows))
    assert collect_by_pitch_id(features_df, "baseline_count") == [0, 0, 0, 2]
    assert collect_by_pitch_id(features_df, "speed_diff") == [None, None, None, 1.5]


def test_target_prefers_event_run_value_over_outcome(spark):
    lookup_df = run_values(spark, ball=0.03, walk=0.3, balk=None)
    pitches_df = make_pitches(
        spark, {"event_type": "walk"}, {"event_type": "balk"}, {}, {"balls": None}
    )
    assert collect_by_pitch_id(with_target(pitches_df, lookup_df), "target") == [
        0.3,
        0.03,
        0.03,
        None,
    ]


def test_duplicate_lookup_key_raises(spark):
    lookup_df = run_values(spark, ball=0.03)
    with pytest.raises(DuplicateKeyError, match="ball, 0, 0"):
        with_target(make_pitches(spark, {}), lookup_df.union(lookup_df))
