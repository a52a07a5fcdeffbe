"""Distinct counts of pitchers, batters and matchups from mergeable weekly HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
    year,
)

from moundline.functions.weeks import get_execution_date
from moundline.operators.skew import group_for_partial_merge
from moundline.pitching.pitches import all_not_null

_SKETCH_COLUMNS = ("pitchers", "batters", "matchups")

# With 2^14 buckets the standard error is 0.8%, so a 5% error is about six standard errors.
_LOG2_BUCKETS = 14


def build_weekly_sketches(pitches: DataFrame) -> DataFrame:
    """Build sketches of pitchers, batters and pitcher-batter pairs, one row per weekly run."""
    id_columns = (
        col("pitcher_id"),
        col("batter_id"),
        xxhash64("pitcher_id", "batter_id"),
    )
    valid_pitches = pitches.filter(all_not_null("pitcher_id", "batter_id", "game_date"))
    partial_sketches = group_for_partial_merge(
        valid_pitches, get_execution_date("game_date").alias("execution_date")
    ).agg(
        F.max("game_date").alias("game_date"),
        *(
            hll_sketch_agg(id_column, _LOG2_BUCKETS).alias(name)
            for name, id_column in zip(_SKETCH_COLUMNS, id_columns, strict=True)
        ),
    )
    return partial_sketches.groupBy("execution_date").agg(
        F.max("game_date").alias("last_game_date"),
        *(hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )


def estimate_week_and_season_counts(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and calendar year-to-date distinct counts."""
    season_to_date = Window.partitionBy(year("execution_date")).orderBy(
        "execution_date"
    )
    return sketches.select(
        "execution_date",
        "last_game_date",
        *(hll_sketch_estimate(name).alias(f"week_{name}") for name in _SKETCH_COLUMNS),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(season_to_date)).alias(
                f"season_{name}"
            )
            for name in _SKETCH_COLUMNS
        ),
    )


def estimate_range_counts(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct counts for the runs in an inclusive date range, without reading pitches."""
    return sketches.filter(col("execution_date").between(start_date, end_date)).agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        )
    )
