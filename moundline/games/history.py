"""Game state, game history and team summaries, accounting for resends and rescheduling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from moundline.games.messages import LISTING_COLUMNS, MESSAGE_ORDER
from moundline.operators.frames import get_latest_per_key
from moundline.operators.ordered import with_run_numbers


def get_current_games(games: DataFrame, *columns: str) -> DataFrame:
    """Return `game_pk` and `columns` from each game's latest `get_valid_messages` row."""
    projected_df = games.select(*dict.fromkeys(["game_pk", *columns, *MESSAGE_ORDER]))
    return get_latest_per_key(projected_df, ["game_pk"], MESSAGE_ORDER).select(
        "game_pk", *columns
    )


def build_game_history(games: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each game from the output of `get_valid_messages`.

    A new version starts whenever the game time or a team differs from the previous message.
    """
    tracked_columns = LISTING_COLUMNS[1:]
    messages_df = games.select(*LISTING_COLUMNS, *MESSAGE_ORDER)
    numbered_df = with_run_numbers(
        messages_df, ["game_pk"], MESSAGE_ORDER, tracked_columns, "version"
    )
    versions_df = numbered_df.groupBy("game_pk", "version", *tracked_columns).agg(
        F.min("msg_timestamp").alias("valid_from"), count("*").alias("message_count")
    )
    # Copy each version into its predecessor's group to set `valid_to` without a per-game window.
    is_same_version = col("step") == 0
    return (
        versions_df.withColumn("step", explode(array(lit(0), lit(1))))
        .groupBy("game_pk", (col("version") - col("step")).alias("version"))
        .agg(
            *(
                F.max(when(is_same_version, col(name))).alias(name)
                for name in (*tracked_columns, "valid_from")
            ),
            F.max(when(~is_same_version, col("valid_from"))).alias("valid_to"),
            F.max(when(is_same_version, col("message_count"))).alias("message_count"),
        )
        .filter(col("version") > 0)
    )


def summarize_teams(games: DataFrame) -> DataFrame:
    """Return each team's latest name and home and away game counts from the current games."""
    side_structs = (
        struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{side}_team_name").alias("name"),
            lit(side == "home").alias("at_home"),
        )
        for side in ("away", "home")
    )
    appearances_df = (
        get_latest_per_key(games, ["game_pk"], MESSAGE_ORDER)
        .select("game_pk", "game_time", inline(array(*side_structs)))
        .filter(col("team_id").isNotNull())
    )
    name_sort_key = when(
        col("name").isNotNull(), struct("game_time", "game_pk", "at_home")
    )
    return appearances_df.groupBy("team_id").agg(
        max_by("name", name_sort_key).alias("team_name"),
        count_distinct("name").alias("name_count"),
        count_if("at_home").alias("home_games"),
        count_if(~col("at_home")).alias("away_games"),
        F.min("game_time").alias("first_game_time"),
        F.max("game_time").alias("last_game_time"),
    )
