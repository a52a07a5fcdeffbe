"""Opponent-adjusted pitcher and batter effects on run value.

The effects are the coefficients of a ridge regression with one term per player and season. Batter
effects follow directly from pitcher effects, so only the latter are solved for. The solver uses
the conjugate gradient method, computing each matrix-vector product as a join to the matchups and
a sum, so player vectors are never collected to the driver.
"""

from contextlib import closing
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit

from moundline.operators.materialize import Materialized, checkpoint_df, materialize
from moundline.operators.skew import FactJoiner
from moundline.pitching.targets import get_pitches_with_target

_OPPONENT_COLUMN = {"pitcher_id": "batter_id", "batter_id": "pitcher_id"}
_MAX_ITERATIONS = 1000


class _Matchups:
    """Pitch counts (`pitches`) and centred run values (`excess`) per season, pitcher and batter."""

    def __init__(self, rows: DataFrame, penalty: float) -> None:
        self.penalty = penalty
        self._rows = rows
        self._by_role = {
            id_column: FactJoiner(rows, ["year", id_column], cache=True)
            for id_column in _OPPONENT_COLUMN
        }

    def close(self) -> None:
        """Release the cached matchup data."""
        for joiner in self._by_role.values():
            joiner.close()

    def players(self, id_column: str) -> Materialized:
        """Return each player's season totals and `weight`, their diagonal entry in the system."""
        totals = self._rows.groupBy("year", id_column).agg(
            F.sum("pitches").alias("pitch_count"), F.sum("excess").alias("excess")
        )
        return materialize(
            totals.withColumn("weight", col("pitch_count") + self.penalty)
        )

    def with_faced(
        self, players: DataFrame, id_column: str, opponents: Materialized
    ) -> DataFrame:
        """Add `faced`, the sum of the opponent's `value` over each player's pitches."""
        keys = ["year", id_column]
        joined = self._by_role[_OPPONENT_COLUMN[id_column]].attach(opponents, "inner")
        contributions = joined.select(
            *keys, (col("pitches") * col("value")).alias("faced")
        )
        # Union the player rows into the same shuffle to avoid a join after the aggregation.
        combined = players.drop("faced").unionByName(
            contributions, allowMissingColumns=True
        )
        sums = (
            F.sum(name).alias(name) for name in combined.columns if name not in keys
        )
        return combined.groupBy(*keys).agg(*sums)


def _select_player_values(
    players: Materialized, rows: DataFrame, id_column: str, value: Column
) -> Materialized:
    """Select one `value` per player, reusing the measured size of `players` as an upper bound."""
    return replace(players, frame=rows.select("year", id_column, value.alias("value")))


def compute_adjusted_effects(
    pitches: DataFrame,
    run_values: DataFrame,
    penalty: float = 100.0,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compute raw and adjusted effects per player, season and role, accurate to `tolerance`."""
    with closing(
        _Matchups(_aggregate_centred_matchups(pitches, run_values), penalty)
    ) as matchups:
        pitchers = matchups.players("pitcher_id")
        batters = matchups.players("batter_id")
        pitcher_effects = _solve_pitcher_effects(matchups, pitchers, batters, tolerance)
        pitcher_values = _select_player_values(
            pitchers, pitcher_effects, "pitcher_id", col("effect")
        )
        batter_effects = checkpoint_df(
            matchups.with_faced(batters.frame, "batter_id", pitcher_values).withColumn(
                "effect", (col("excess") - col("faced")) / col("weight")
            )
        )

    def format_effects(players: DataFrame, role: str) -> DataFrame:
        return players.select(
            "year",
            lit(role).alias("player_role"),
            col(f"{role}_id").alias("player_id"),
            "pitch_count",
            (col("excess") / col("pitch_count")).alias("raw_effect"),
            col("effect").alias("adjusted_effect"),
        )

    return format_effects(pitcher_effects, "pitcher").unionByName(
        format_effects(batter_effects, "batter")
    )


def _aggregate_centred_matchups(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    totals = checkpoint_df(
        get_pitches_with_target(pitches, run_values, "batter_id")
        .groupBy("year", "pitcher_id", "batter_id")
        .agg(count("*").alias("pitches"), F.sum("target").alias("run_value"))
    )
    means = totals.groupBy("year").agg(
        (F.sum("run_value") / F.sum("pitches")).alias("mean")
    )
    mean_by_year = create_map(*(lit(value) for row in means.collect() for value in row))
    season_mean = mean_by_year.cast("map<int, double>")[col("year")]
    return totals.withColumn("excess", col("run_value") - col("pitches") * season_mean)


def _solve_pitcher_effects(
    matchups: _Matchups, pitchers: Materialized, batters: Materialized, tolerance: float
) -> DataFrame:
    """Solve for each pitcher's `effect` with the preconditioned conjugate gradient method.

    Uses the Chronopoulos and Gear (1989) variant, which computes both inner products in one pass,
    with the weights as the preconditioner. The full system is diagonally dominant by a margin
    equal to the penalty, so the error in any effect is at most the largest absolute residual
    divided by the penalty.
    """
    residual = col("residual")
    weight = col("weight")
    opponent_sum = col("faced")
    correction = residual / weight
    correction_matvec = residual - opponent_sum

    initial_batter_effects = _select_player_values(
        batters, batters.frame, "batter_id", col("excess") / weight
    )
    state = checkpoint_df(
        matchups.with_faced(
            pitchers.frame, "pitcher_id", initial_batter_effects
        ).withColumns(
            {"residual": col("excess") - opponent_sum}
            | dict.fromkeys(["effect", "direction", "change"], lit(0.0))
        )
    )
    prev_norm, step_size = float("inf"), 1.0
    for _ in range(_MAX_ITERATIONS):
        pitcher_corrections = _select_player_values(
            pitchers, state, "pitcher_id", correction
        )
        batter_sums = matchups.with_faced(
            batters.frame, "batter_id", pitcher_corrections
        )
        batter_corrections = _select_player_values(
            batters, batter_sums, "batter_id", opponent_sum / weight
        )
        materialized = materialize(
            matchups.with_faced(state, "pitcher_id", batter_corrections),
            norm=F.sum(residual * correction),
            curvature=F.sum(correction_matvec * correction),
            largest=F.max(F.abs(residual)),
        )
        if (materialized.figures["largest"] or 0.0) <= tolerance * matchups.penalty:
            return materialized.frame
        norm = materialized.figures["norm"]
        beta = norm / prev_norm
        prev_norm = norm
        step_size = norm / (materialized.figures["curvature"] - beta * norm / step_size)
        direction = correction + beta * col("direction")
        direction_matvec = correction_matvec + beta * col("change")
        state = materialized.frame.withColumns(
            {
                "direction": direction,
                "change": direction_matvec,
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
    raise ArithmeticError(
        f"the adjusted effects did not settle within {_MAX_ITERATIONS} steps"
    )
