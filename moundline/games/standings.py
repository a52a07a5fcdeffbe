"""Compute league standings from the final scores in game messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    struct,
    try_divide,
    year,
)
from pyspark.sql.types import IntegerType, StringType

from moundline.functions.json_values import get_typed_field
from moundline.functions.weeks import to_utc_date
from moundline.games.history import get_current_games
from moundline.games.messages import is_valid_message, parse_messages
from moundline.pitching.pitches import all_not_null

_OPPONENT = {"away": "home", "home": "away"}


def compute_season_records(messages_df: DataFrame) -> DataFrame:
    """Compute each team's season record from games whose latest message has a final score.

    `expected_win_share` is the Pythagorean expectation:
    `runs_scored ** 2 / (runs_scored ** 2 + runs_allowed ** 2)`.
    """
    game = col("game")
    result_cols = {
        "state": get_typed_field(game, "$.status.detailedState", StringType())
    } | {
        f"{side}_score": get_typed_field(game, f"$.teams.{side}.score", IntegerType())
        for side in _OPPONENT
    }
    valid_df = parse_messages(messages_df, **result_cols).filter(is_valid_message())
    team_scores = (
        struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{side}_score").alias("scored"),
            col(f"{opponent}_score").alias("allowed"),
        )
        for side, opponent in _OPPONENT.items()
    )
    scored = col("scored")
    allowed = col("allowed")
    scored_squared = F.sum(scored) ** 2
    allowed_squared = F.sum(allowed) ** 2
    return (
        get_current_games(
            valid_df, "game_time", "away_team_id", "home_team_id", *result_cols
        )
        .filter(col("state") == "Final")
        .select(
            year(to_utc_date("game_time")).alias("year"), inline(array(*team_scores))
        )
        .filter(all_not_null("team_id", "scored", "allowed"))
        .groupBy("year", "team_id")
        .agg(
            count("*").alias("game_count"),
            count_if(scored > allowed).alias("wins"),
            count_if(scored < allowed).alias("losses"),
            F.sum(scored).alias("runs_scored"),
            F.sum(allowed).alias("runs_allowed"),
            try_divide(scored_squared, scored_squared + allowed_squared).alias(
                "expected_win_share"
            ),
        )
    )
