"""Reports that join games from the message log to their pitches.

Pitches are aggregated per game and games are deduplicated to their latest message before the join,
so neither frequent resends nor very long games cause join fan-out.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_sub,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from moundline.functions.weeks import DAYS_PER_WEEK, get_execution_date, to_utc_date
from moundline.games.history import get_current_games
from moundline.operators.materialize import Materialized, checkpoint_df, materialize
from moundline.operators.ordered import with_run_numbers
from moundline.operators.skew import attach
from moundline.pitching.pitches import (
    all_not_null,
    deduplicate_pitches,
    is_fastball,
    season,
    get_fastballs_with_speed,
)
from moundline.pitching.targets import with_target

_OUTING_KEYS = ("game_pk", "inning_half", "pitcher_id")


def _filter_valid_half_innings(pitches: DataFrame) -> DataFrame:
    return pitches.filter(
        all_not_null("game_pk") & col("inning_half").isin("top", "bottom")
    )


def _materialize_schedule(games: DataFrame) -> Materialized:
    return materialize(
        get_current_games(games, "game_time", "away_team_id", "home_team_id")
    )


def _with_pitching_team(outings: DataFrame, schedule: Materialized) -> DataFrame:
    """Add `team_id` and `game_time`, dropping outings with no team; home pitches the top half."""
    is_home = col("inning_half") == "top"
    team_id = when(is_home, col("home_team_id")).otherwise(col("away_team_id"))
    joined_df = attach(checkpoint_df(outings), schedule, ["game_pk"], "inner")
    return joined_df.withColumn("team_id", team_id).filter(all_not_null("team_id"))


def aggregate_weekly_team_pitching(
    games: DataFrame, pitches: DataFrame, run_values: DataFrame
) -> DataFrame:
    """Aggregate pitching statistics by team and weekly execution date."""
    labeled_df = with_target(_filter_valid_half_innings(pitches), run_values)
    fastball_speed = when(is_fastball(), col("start_speed")).alias("speed")
    outings_df = (
        deduplicate_pitches(labeled_df, *_OUTING_KEYS, fastball_speed, "target")
        .groupBy(*_OUTING_KEYS)
        .agg(
            count("*").alias("pitches"),
            F.sum("speed").alias("speed_sum"),
            count("speed").alias("speeds"),
            F.sum("target").alias("run_value"),
        )
    )
    return (
        _with_pitching_team(outings_df, _materialize_schedule(games))
        .groupBy(
            get_execution_date(to_utc_date("game_time")).alias("execution_date"),
            "team_id",
        )
        .agg(
            count_distinct("game_pk").alias("game_count"),
            count_distinct("pitcher_id").alias("pitcher_count"),
            F.sum("pitches").alias("pitch_count"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_fastball_speed"),
            F.sum("run_value").alias("run_value"),
        )
    )


def build_team_stints(games: DataFrame, pitches: DataFrame) -> DataFrame:
    """Group each pitcher's consecutive games for one team into stints.

    Teams come from the schedule because pitch data has no team column.
    """
    valid_pitches_df = _filter_valid_half_innings(pitches).filter(
        all_not_null("pitcher_id")
    )
    outings_df = valid_pitches_df.groupBy(*_OUTING_KEYS).agg(
        count_distinct("pitch_id").alias("pitches")
    )
    order_columns = ["game_time", "game_pk", "team_id"]
    appearances_df = (
        _with_pitching_team(outings_df, _materialize_schedule(games))
        .groupBy("pitcher_id", *order_columns)
        .agg(F.sum("pitches").alias("pitches"))
    )
    return (
        with_run_numbers(
            appearances_df, ["pitcher_id"], order_columns, ["team_id"], "stint"
        )
        .groupBy("pitcher_id", "stint", "team_id")
        .agg(
            F.min("game_time").alias("first_game_time"),
            F.max("game_time").alias("last_game_time"),
            count("*").alias("game_count"),
            F.sum("pitches").alias("pitch_count"),
        )
    )


def build_scouting_report(
    games: DataFrame,
    pitches: DataFrame,
    run_values: DataFrame,
    report_date: date,
    lookback_days: int = 28,
) -> DataFrame:
    """Report pitchers' recent and head-to-head stats for both teams in each upcoming game.

    Covers the week starting on `report_date`. Pitchers who threw in the previous `lookback_days`
    are assigned to the team of their latest outing. Head-to-head stats include all earlier pitches
    against the upcoming opponent, regardless of the pitcher's team at the time.
    """
    schedule = _materialize_schedule(games)
    game_date = to_utc_date("game_time")
    labeled_df = with_target(
        _filter_valid_half_innings(pitches).filter(all_not_null("pitcher_id")),
        run_values,
    )
    outings_df = (
        deduplicate_pitches(labeled_df, *_OUTING_KEYS, "target")
        .groupBy(*_OUTING_KEYS)
        .agg(count("*"), count("target"), F.sum("target"))
        .toDF(*_OUTING_KEYS, "pitches", "valued", "runs")
    )
    home_id = col("home_team_id")
    away_id = col("away_team_id")
    opponent_id = when(col("inning_half") == "top", away_id).otherwise(home_id)
    history_df = _with_pitching_team(outings_df, schedule).filter(
        game_date < report_date
    )

    def build_pitching_aggs(prefix: str) -> tuple[Column, Column]:
        avg_run_value = try_divide(F.sum("runs"), F.sum("valued"))
        return F.sum("pitches").alias(f"{prefix}_pitches"), avg_run_value.alias(
            f"{prefix}_run_value"
        )

    latest_outing = F.max(struct("game_time", "game_pk", "team_id"))
    active_pitchers_df = (
        history_df.filter(game_date >= report_date - timedelta(days=lookback_days))
        .groupBy("pitcher_id")
        .agg(
            latest_outing["team_id"].alias("team_id"),
            latest_outing["game_time"].alias("last_game_time"),
            *build_pitching_aggs("recent"),
        )
    )
    matchups_df = history_df.groupBy(
        "pitcher_id", opponent_id.alias("opponent_id")
    ).agg(*build_pitching_aggs("versus"))
    side_structs = (
        struct(
            lit(side).alias("side"),
            team.alias("team_id"),
            opponent.alias("opponent_id"),
        )
        for side, team, opponent in (
            ("home", home_id, away_id),
            ("away", away_id, home_id),
        )
    )
    upcoming_df = schedule.frame.filter(
        game_date.between(report_date, report_date + timedelta(days=DAYS_PER_WEEK - 1))
    )
    upcoming_df = upcoming_df.select("game_pk", inline(array(*side_structs)))
    game_pitchers_df = attach(
        upcoming_df, materialize(active_pitchers_df), ["team_id"], "inner"
    )
    matchup_lookup = materialize(matchups_df.filter(all_not_null("opponent_id")))
    report_df = attach(
        game_pitchers_df, matchup_lookup, ["pitcher_id", "opponent_id"]
    ).fillna({"versus_pitches": 0})
    return report_df.select(
        *dict.fromkeys(["game_pk", "side", "pitcher_id", *report_df.columns])
    )


def compute_pitch_coverage(games: DataFrame, pitches: DataFrame) -> DataFrame:
    """Check whether each game appears in both sources with matching dates.

    A night game's UTC date is one day after its local date, so either date counts as a match.
    """
    pitch_stats_df = (
        pitches.filter(all_not_null("game_pk"))
        .groupBy("game_pk")
        .agg(
            count_distinct("pitch_id").alias("pitch_count"),
            F.min("game_date").alias("first_pitch_date"),
            F.max("game_date").alias("last_pitch_date"),
        )
    )
    utc_date = to_utc_date("game_time")
    has_date_mismatch = (col("first_pitch_date") < date_sub(utc_date, 1)) | (
        col("last_pitch_date") > utc_date
    )
    coverage = (
        when(col("game_time").isNull(), "no_game")
        .when(col("pitch_count") == 0, "no_pitches")
        .when(has_date_mismatch, "date_mismatch")
        .otherwise("covered")
    )
    joined_df = get_current_games(games, "game_time").join(
        pitch_stats_df, "game_pk", "full"
    )
    return joined_df.fillna({"pitch_count": 0}).withColumn("coverage", coverage)


def estimate_tracker_bias(games: DataFrame, pitches: DataFrame) -> DataFrame:
    """Estimate each park's bias in measured fastball speed.

    The baseline is the mean speed at other parks for the same pitcher, pitch type and season.
    """
    group_keys = ["pitcher_id", "pitch_type", "year"]
    park_lookup = materialize(
        get_current_games(games, "home_team_id").filter(all_not_null("home_team_id"))
    )
    per_game_df = checkpoint_df(
        get_fastballs_with_speed(pitches, "game_pk")
        .groupBy("game_pk", "pitcher_id", "pitch_type", season())
        .agg(count("*").alias("pitches"), F.sum("start_speed").alias("speed_sum"))
    )
    per_park_df = checkpoint_df(
        attach(per_game_df, park_lookup, ["game_pk"], "inner")
        .groupBy(*group_keys, "home_team_id")
        .agg(F.sum("pitches").alias("pitches"), F.sum("speed_sum").alias("speed_sum"))
    )
    all_parks_df = per_park_df.groupBy(*group_keys).agg(
        F.sum("pitches").alias("all_pitches"), F.sum("speed_sum").alias("all_speed_sum")
    )
    park_pitch_count = col("pitches")
    speed_sum = col("speed_sum")
    baseline_speed = (col("all_speed_sum") - speed_sum) / (
        col("all_pitches") - park_pitch_count
    )
    return (
        attach(per_park_df, materialize(all_parks_df), group_keys)
        .filter(col("all_pitches") > park_pitch_count)
        .groupBy("home_team_id", "year")
        .agg(
            F.sum(park_pitch_count).alias("pitch_count"),
            count_distinct("pitcher_id").alias("pitcher_count"),
            (
                F.sum(speed_sum - park_pitch_count * baseline_speed)
                / F.sum(park_pitch_count)
            ).alias("speed_bias"),
        )
    )
