"""Plate appearance outcome probabilities, modeling a pitcher's counts as an absorbing Markov chain.

Balls and strikes never decrease, and the only self-transition is a two-strike foul. The
probabilities can therefore be solved exactly in one backward pass from the full count to 0-0,
without iterating to convergence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from moundline.functions.outcomes import (
    MAX_BALLS,
    MAX_STRIKES,
    OUTCOMES,
    is_legal_count,
    standardize_outcome,
)
from moundline.pitching.pitches import all_not_null, deduplicate_pitches

_PROBABILITY_COLUMNS = ("strikeout_chance", "walk_chance", "in_play_chance")
_SOLVED_COUNTS_TYPE = (
    "array<struct<balls: int, strikes: int, pitch_count: bigint, "
    "strikeout_chance: double, walk_chance: double, in_play_chance: double>>"
)


def compute_outcome_probabilities(pitches: DataFrame) -> DataFrame:
    """Compute strikeout, walk and ball-in-play probabilities per pitcher and observed count.

    Paths through counts not observed for the pitcher contribute nothing, so the three
    probabilities may sum to less than 1.
    """
    outcome = standardize_outcome()
    valid_pitches = pitches.filter(
        all_not_null("pitcher_id") & is_legal_count() & outcome.isin(*OUTCOMES)
    )
    outcome_counts = (
        deduplicate_pitches(
            valid_pitches, "pitcher_id", "balls", "strikes", outcome.alias("outcome")
        )
        .groupBy("pitcher_id", "balls", "strikes")
        .agg(
            count("*").alias("pitch_count"),
            *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )
    # The collected list is bounded: a pitcher has at most twelve ball-strike counts.
    states = collect_list(struct("balls", "strikes", "pitch_count", *OUTCOMES))
    chains = outcome_counts.groupBy("pitcher_id").agg(
        sort_array(states, asc=False).alias("counts")
    )
    solved_states = aggregate(
        "counts",
        array().cast(_SOLVED_COUNTS_TYPE),
        lambda acc, state: array_append(acc, _solve_count(state, acc)),
    )
    return chains.select("pitcher_id", inline(solved_states))


def _solve_count(state: Column, solved_states: Column) -> Column:
    """Compute the outcome probabilities for one count from those of all later counts."""
    balls, strikes = state["balls"], state["strikes"]
    two_strike_fouls = when(strikes == MAX_STRIKES, state["foul"]).otherwise(0)
    added_strikes = (
        state["called_strike"]
        + state["swinging_strike"]
        + state["foul"]
        - two_strike_fouls
    )
    terminal_counts = {
        "walk_chance": state["hit_by_pitch"],
        "in_play_chance": state["hit_into_play"],
    }

    def lookup_probability(
        next_balls: Column, next_strikes: Column, name: str
    ) -> Column:
        matches = F.filter(
            solved_states,
            lambda s: (s.balls == next_balls) & (s.strikes == next_strikes),
        )
        return coalesce(get(matches, 0)[name], lit(0.0))

    def compute_probability(name: str) -> Column:
        after_ball = when(balls == MAX_BALLS, float(name == "walk_chance")).otherwise(
            lookup_probability(balls + 1, strikes, name)
        )
        after_strike = when(
            strikes == MAX_STRIKES, float(name == "strikeout_chance")
        ).otherwise(lookup_probability(balls, strikes + 1, name))
        weighted_sum = (
            state["ball"] * after_ball
            + added_strikes * after_strike
            + terminal_counts.get(name, 0)
        )
        probability = try_divide(weighted_sum, state["pitch_count"] - two_strike_fouls)
        return coalesce(probability, lit(0.0)).alias(name)

    return struct(
        *(state[name].alias(name) for name in ("balls", "strikes", "pitch_count")),
        *map(compute_probability, _PROBABILITY_COLUMNS),
    )
