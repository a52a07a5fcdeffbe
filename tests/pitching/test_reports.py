"""Test reports on small sets of pitches with hand-computed expected results."""

from datetime import date, timedelta
from moundline.pitching.quality import find_outliers
from moundline.pitching.reports import compute_mix_predictability
from moundline.pitching.scouting import compute_percentiles, project_run_values
from moundline.pitching.sequences import (
    summarize_appearances,
    find_count_inconsistencies,
    compute_tunnels,
)
from moundline.pitching.trends import detect_speed_drops, compute_workload
from tests.support.builders import make_pitches, make_revisions, run_values
from tests.support.compare import assert_same_rows, collect_column, collect_sorted_rows


def make_pitch_sequence(spark, *rows):
    return make_pitches(
        spark, *({"pitch_number": n} | row for n, row in enumerate(rows, start=1))
    )


def date_from_offset(offset):
    return date(2023, 12, 30) + timedelta(days=offset)


def test_two_strike_foul_leaves_count_unchanged(spark):
    fouls = (
        {"strikes": strikes, "play_description": "Foul"}
        for strikes in (0, 1, 2, 2, 1, 3)
    )
    problems_df = find_count_inconsistencies(
        make_pitch_sequence(spark, *fouls, {"balls": 3}, {"pitch_number": 9})
    )
    assert collect_sorted_rows(
        problems_df.select("pitch_number", "problem", "expected_strikes")
    ) == [
        (5, "wrong_count", 2),
        (6, "bad_count", None),
        (9, "sequence_break", None),
    ]


def test_appearance_is_attributed_to_last_pitcher(spark):
    pitches_df = make_pitch_sequence(
        spark, {}, {"pitch_type": None}, {"pitcher_id": 2, "event_type": "walk"}
    )
    summary_df = summarize_appearances(
        pitches_df.union(pitches_df), run_values(spark, ball=0.125, walk=0.5)
    )
    assert collect_sorted_rows(summary_df) == [
        (1, 1, 2, 1, "walk", 3, "FF-?-FF", 0.75, True)
    ]


def test_tunnel_separation_grows_quadratically_when_only_az_differs(spark):
    pitches_df = make_pitch_sequence(
        spark, {"vy0": -100.0}, {"vy0": -100.0, "az": -35.0, "pitch_type": "CU"}
    )
    assert_same_rows(
        compute_tunnels(pitches_df),
        [(1, "FF", "CU", 1, 0.0, 10 * 0.262**2, 10 * 0.486**2)],
    )


def test_workload_spans_year_boundary(spark):
    daily_df = compute_workload(
        make_pitches(
            spark, *({"game_date": date_from_offset(n)} for n in (0, 1, 1, 2, 9))
        )
    )
    assert collect_column(daily_df, "rest_days", "game_date") == [None, 0, 0, 6]
    assert collect_column(daily_df, "streak_days", "game_date") == [1, 2, 3, 1]
    assert collect_column(daily_df, "pitches_prior_7", "game_date") == [0, 1, 3, 1]


def test_speed_drop_equal_to_threshold_triggers_alert(spark):
    outings = [
        {"game_date": date_from_offset(n), "start_speed": v}
        for n, v in enumerate((94.1, 90.3, 90.7))
    ]
    alerts_df = detect_speed_drops(make_pitches(spark, *outings * 3))
    assert_same_rows(
        alerts_df.select("game_date", "speed_drop"), [(date_from_offset(2), 1.5)]
    )


def test_wrong_unit_speed_is_flagged_given_at_least_twenty_samples(spark):
    readings = [{"start_speed": 94.0 + n % 3} for n in range(19)]
    outliers_df = find_outliers(make_pitches(spark, {"start_speed": 153.0}, *readings))
    assert_same_rows(outliers_df, [(1, "start_speed", 153.0, 95.0, 1.0, 58 / 1.4826)])
    assert find_outliers(
        make_pitches(spark, {"start_speed": 153.0}, *readings[1:])
    ).isEmpty()


def test_mix_determined_by_count_has_zero_conditional_entropy(spark):
    pitches_df = make_pitches(spark, {}, {"pitch_type": "SL", "strikes": 2})
    assert_same_rows(
        compute_mix_predictability(pitches_df), [(1, 2024, 2, 1.0, 0.0, 1.0)]
    )


def test_tied_values_share_percentile(spark):
    speeds = enumerate([90.0, 93.0, 93.0, 99.0])
    pitches_df = make_pitches(
        spark, *({"pitcher_id": n, "start_speed": speed} for n, speed in speeds)
    )
    percentiles_df = compute_percentiles(pitches_df, run_values(spark), least_pitches=1)
    speed_percentiles_df = percentiles_df.filter("statistic = 'fastball_speed'")
    assert collect_column(speed_percentiles_df, "percentile", "pitcher_id") == [
        12.5,
        50.0,
        50.0,
        87.5,
    ]


def test_projection_regresses_toward_league_mean(spark):
    pitches_df = make_pitches(spark, {}, {"pitcher_id": 2, "play_description": "Foul"})
    lookup_df = run_values(spark, ball=0.03, foul=-0.01)
    projections_df = project_run_values(
        pitches_df, lookup_df, weights=[1.0], average_pitches=3.0
    )
    assert_same_rows(
        projections_df, [(1, 2025, 1, 0.5, None), (2, 2025, 1, -0.5, None)]
    )
