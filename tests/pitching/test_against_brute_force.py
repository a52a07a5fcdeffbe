"""Compare reports that cannot be expressed in SQL with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pytest

from moundline.functions.outcomes import OUTCOME_LABELS
from moundline.pitching import queries
from moundline.pitching.count_chain import compute_outcome_probabilities
from moundline.pitching.intervals import bootstrap_quantiles
from moundline.pitching.matchups import estimate_range_counts, build_weekly_sketches
from moundline.pitching.trends import segment_speed_phases
from moundline.sources.tables import read_pitches
from tests.support.builders import make_pitches
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_named_sql

TERMINAL_STATES = ("strikeout", "walk", "in_play")


def read_distinct_pitches(data_dir, *columns):
    """Return the given columns of the deduplicated pitches, dropping rows where any is null."""
    table = run_named_sql("pitches_with_target", data_dir, "SELECT DISTINCT * FROM {}")
    return collect_sorted_rows(table.select(columns).drop_null())


def get_next_state(balls, strikes, outcome):
    if outcome == "ball":
        return "walk" if balls == 3 else (balls + 1, strikes)
    if outcome == "foul":
        return balls, min(strikes + 1, 2)
    if outcome.endswith("_strike"):
        return "strikeout" if strikes == 2 else (balls, strikes + 1)
    return "walk" if outcome == "hit_by_pitch" else "in_play"


def test_outcome_probabilities_match_markov_chain_limit(spark, skewed_dir):
    states = [*product(range(4), range(3)), *TERMINAL_STATES]
    transitions = defaultdict(
        lambda: np.diag([float(state in TERMINAL_STATES) for state in states])
    )
    columns = ("pitcher_id", "outcome", "balls", "strikes")
    for pitcher, outcome, *count in read_distinct_pitches(skewed_dir, *columns):
        if tuple(count) in states and outcome in OUTCOME_LABELS:
            transitions[pitcher][
                states.index(tuple(count)),
                states.index(get_next_state(*count, outcome)),
            ] += 1
    expected = []
    for pitcher, counts in transitions.items():
        totals = counts.sum(axis=1)
        limit = np.linalg.matrix_power(counts / np.maximum(totals, 1)[:, None], 4096)
        observed_states = np.flatnonzero(totals[: -len(TERMINAL_STATES)])
        expected += [
            (pitcher, *states[n], int(totals[n]), *limit[n, -3:].tolist())
            for n in observed_states
        ]
    assert_same_rows(queries.count_outcome_chances(spark, skewed_dir), expected)


def test_two_strike_foul_loop_never_reaches_terminal_state(spark):
    probabilities_df = compute_outcome_probabilities(
        make_pitches(spark, {"strikes": 2, "play_description": "Foul"})
    )
    assert collect_sorted_rows(probabilities_df) == [(1, 0, 2, 1, 0.0, 0.0, 0.0)]


@pytest.mark.usefixtures("at_scale")
def test_adjusted_effects_match_ridge_regression(spark, skewed_dir):
    seasons = defaultdict(list)
    for year, *pitch in read_distinct_pitches(
        skewed_dir, "year", "pitcher_id", "batter_id", "target"
    ):
        seasons[year].append(pitch)
    expected = []
    for year, pitches in seasons.items():
        matchups = [
            (("pitcher", pitcher), ("batter", batter)) for pitcher, batter, _ in pitches
        ]
        players = Counter(player for matchup in matchups for player in matchup)
        design = np.array(
            [[player in matchup for player in players] for matchup in matchups], float
        )
        targets = np.array([target for *_, target in pitches])
        centered_sums = design.T @ (targets - targets.mean())
        effects = np.linalg.solve(
            design.T @ design + 100 * np.eye(len(players)), centered_sums
        )
        expected += [
            (year, *player, count, centered_sums[n] / count, effects[n])
            for n, (player, count) in enumerate(players.items())
        ]
    assert_same_rows(
        queries.opponent_adjusted_run_values(spark, skewed_dir), expected, 1e-7
    )


def enumerate_segmentations(end):
    yield [0, end]
    for start in range(3, end - 2):
        yield from ([*prefix, end] for prefix in enumerate_segmentations(start))


def find_optimal_segmentation(speeds):
    def cost(boundaries):
        phases = (speeds[start:end] for start, end in pairwise(boundaries))
        return round(sum(4 + len(phase) * np.var(phase) for phase in phases), 9)

    return min(
        enumerate_segmentations(len(speeds)),
        key=lambda boundaries: (cost(boundaries), boundaries[::-1]),
    )


def test_speed_phases_match_optimal_segmentation(spark):
    rng = random.Random(6)
    career_speeds = [rng.choices([90.0, 92.0, 94.0], k=1 + n % 16) for n in range(96)]
    days = [date(2023, 9, 1) + timedelta(days=30 * n) for n in range(16)]
    valid_rows = (
        {"pitcher_id": pitcher, "game_date": days[n], "start_speed": speed}
        for pitcher, speeds in enumerate(career_speeds)
        for n, speed in enumerate(speeds)
    )
    invalid_rows = [{"start_speed": None}, {"game_date": None}, {"pitch_type": "FF "}]
    expected = [
        (
            pitcher,
            "FF",
            phase,
            days[start],
            days[end - 1],
            end - start,
            fmean(speeds[start:end]),
        )
        for pitcher, speeds in enumerate(career_speeds)
        for phase, (start, end) in enumerate(
            pairwise(find_optimal_segmentation(speeds)), start=1
        )
    ]
    assert_same_rows(
        segment_speed_phases(make_pitches(spark, *valid_rows, *invalid_rows)), expected
    )


def test_confidence_intervals_match_bootstrap_resampling(spark, small_dir):
    seasons = defaultdict(list)
    for pitcher, year, target in read_distinct_pitches(
        small_dir, "pitcher_id", "year", "target"
    ):
        seasons[pitcher, year].append(target)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.run_value_intervals(spark, small_dir))
    }
    assert actual.keys() == {
        key for key, targets in seasons.items() if len(targets) >= 50
    }
    rng = np.random.default_rng(1)
    for key, (count, mean, std_error, *bounds) in actual.items():
        targets = seasons[key]
        expected = (len(targets), fmean(targets), np.std(targets) / math.sqrt(count))
        assert (count, mean, std_error) == pytest.approx(expected, abs=1e-9)
        bootstrap_means = rng.choice(targets, (8000, count)).mean(axis=1)
        assert bounds == pytest.approx(
            np.quantile(bootstrap_means, [0.025, 0.975]), abs=0.2 * std_error
        )


@pytest.mark.parametrize(
    ("values", "weights", "expected"),
    [
        pytest.param([0.3], [50], [0, 0], id="constant"),
        pytest.param([0.0, 1.0], [49, 1], [-1.01, 2.02], id="one rare value"),
        pytest.param([-0.1, 1.4], [10**12, 10**10], [-1.96, 1.96], id="endless season"),
    ],
)
def test_bootstrap_quantiles_handle_edge_cases(values, weights, expected):
    quantiles = bootstrap_quantiles(np.array(values), np.array(weights))
    assert quantiles == pytest.approx(expected, abs=0.2)


def test_similar_fastballs_match_brute_force_nearest_neighbours(spark, small_dir):
    main_sql = "SELECT pitcher_id, year, COLUMNS('avg_.*') FROM {} WHERE is_main"
    seasons = collect_sorted_rows(
        run_named_sql("fastball_baselines", small_dir, main_sql).drop_null()
    )
    means = np.array([season[2:] for season in seasons])
    vectors = dict(
        zip((season[:2] for season in seasons), means / means.std(axis=0), strict=True)
    )
    expected = []
    for query_key, vector in vectors.items():
        candidates = sorted(
            (math.dist(vector, other), key)
            for key, other in vectors.items()
            if key[0] != query_key[0]
        )
        expected += [
            (*query_key, rank, *key, distance)
            for rank, (distance, key) in enumerate(candidates[:5], start=1)
        ]
    assert_same_rows(queries.similar_fastballs(spark, small_dir), expected, 1e-7)


def compute_distinct_counts(matchups):
    return [len({p for p, _ in matchups}), len({b for _, b in matchups}), len(matchups)]


def test_matchup_estimates_are_within_five_percent(spark, small_dir):
    weeks = defaultdict(set)
    for day, *matchup in read_distinct_pitches(
        small_dir, "game_date", "pitcher_id", "batter_id"
    ):
        weeks[day + timedelta(days=7 - day.weekday())].add(tuple(matchup))
    actual = collect_sorted_rows(queries.approx_distinct_matchups(spark, small_dir))
    assert {run_date for run_date, *_ in actual} == weeks.keys()
    for run_date, _, *estimates in actual:
        season_to_date = set().union(
            *(weeks[w] for w in weeks if w.year == run_date.year and w <= run_date)
        )
        exact_counts = compute_distinct_counts(
            weeks[run_date]
        ) + compute_distinct_counts(season_to_date)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)

    sketches_df = build_weekly_sketches(read_pitches(spark, small_dir))
    overall_df = estimate_range_counts(sketches_df, min(weeks), max(weeks))
    exact_counts = compute_distinct_counts(set().union(*weeks.values()))
    assert list(overall_df.first()) == pytest.approx(exact_counts, rel=0.05)
