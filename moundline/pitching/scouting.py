"""League percentile ranks, year-over-year stability and projections for pitcher-seasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from moundline.functions.outcomes import is_whiff
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.medians import value_counts
from moundline.operators.ordered import OrderedGroups, group_sum, preceding_sum
from moundline.operators.skew import attach
from moundline.pitching.pitches import (
    PITCHER_SEASON_KEY,
    all_not_null,
    deduplicate_pitches,
    is_fastball,
    season,
)
from moundline.pitching.targets import get_pitches_with_target, with_target

# Round to this many decimals so values that differ only by floating-point error rank as ties.
_DECIMALS = 9


def _compute_season_stats(
    pitches: DataFrame, run_values: DataFrame, least_pitches: int
) -> DataFrame:
    """Return long-format (`statistic`, `figure`) rows for pitcher-seasons with enough pitches."""
    stat_exprs = {
        "fastball_speed": when(is_fastball(), col("start_speed")),
        "fastball_spin": when(is_fastball(), col("spin_rate")),
        "whiff_rate": is_whiff().cast("int"),
        "run_value_per_100": 100 * col("target"),
    }
    target_df = with_target(
        pitches.filter(all_not_null("pitcher_id", "game_date")), run_values
    )
    return (
        deduplicate_pitches(
            target_df.withColumns(stat_exprs), "pitcher_id", season(), *stat_exprs
        )
        .groupBy(*PITCHER_SEASON_KEY)
        .agg(
            count("*").alias("pitches"), *(avg(name).alias(name) for name in stat_exprs)
        )
        .filter(col("pitches") >= least_pitches)
        .unpivot(list(PITCHER_SEASON_KEY), list(stat_exprs), "statistic", "figure")
        .filter(all_not_null("figure"))
    )


def compute_percentiles(
    pitches: DataFrame, run_values: DataFrame, least_pitches: int = 50
) -> DataFrame:
    """Compute percentile ranks per season and statistic, counting tied values at half weight."""
    group_keys = ["year", "statistic"]
    stats_df = checkpoint_df(_compute_season_stats(pitches, run_values, least_pitches))
    rounded_df = stats_df.withColumn("value", F.round("figure", _DECIMALS))
    weight = col("weight")
    percentile = 100 * (col("below") + weight / 2) / col("total")
    ranks_df = (
        OrderedGroups.mostly_large(
            value_counts(rounded_df, group_keys, "value"), group_keys, ["value"]
        )
        .with_columns(below=preceding_sum(weight), total=group_sum(weight))
        .rows()
        .select(*group_keys, "value", percentile.alias("percentile"))
    )
    return attach(rounded_df, materialize(ranks_df), [*group_keys, "value"]).drop(
        "value"
    )


def compute_stability(
    pitches: DataFrame, run_values: DataFrame, least_pitches: int = 50
) -> DataFrame:
    """Compute each pitcher statistic's year-over-year correlation and mean absolute change."""
    # Each window partition has one row per season, regardless of the pitcher's pitch count.
    prev_year_window = (
        Window.partitionBy("pitcher_id", "statistic")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    stddev_product = stddev_pop("before") * stddev_pop("figure")
    return (
        _compute_season_stats(pitches, run_values, least_pitches)
        .withColumn("before", F.max("figure").over(prev_year_window))
        .filter(all_not_null("before"))
        .groupBy("statistic")
        .agg(
            count("*").alias("pair_count"),
            avg(F.abs(col("figure") - col("before"))).alias("mean_change"),
            try_divide(covar_pop("before", "figure"), stddev_product).alias(
                "correlation"
            ),
        )
    )


def project_run_values(
    pitches: DataFrame,
    run_values: DataFrame,
    weights: Sequence[float] = (1.0, 0.8, 0.6),
    average_pitches: float = 1000.0,
) -> DataFrame:
    """Return each pitcher's projected and actual run value per 100 pitches above league average.

    Prior seasons are weighted by `weights`, most recent first. Adding `average_pitches`
    league-average pitches regresses small samples to the mean. The output includes the season
    after the last observed one.
    """
    season_totals_df = checkpoint_df(
        get_pitches_with_target(pitches, run_values)
        .groupBy(*PITCHER_SEASON_KEY)
        .agg(count("*").alias("pitches"), F.sum("target").alias("run_value"))
    )
    league_avg_df = season_totals_df.groupBy("year").agg(
        (F.sum("run_value") / F.sum("pitches")).alias("mean")
    )
    pitch_count = col("pitches")
    year_offset = col("age")
    runs_above_avg = col("run_value") - pitch_count * col("mean")
    # Each season supplies the actual result at offset 0 and a projection input at later offsets.
    offset_weights = posexplode(lit([0.0, *weights])).alias("age", "weight")
    smoothed_pitch_count = F.sum(col("weight") * pitch_count) + average_pitches
    return (
        attach(season_totals_df, materialize(league_avg_df), ["year"])
        .select("*", offset_weights)
        .groupBy("pitcher_id", (col("year") + year_offset).alias("year"))
        .agg(
            F.sum(when(year_offset > 0, pitch_count)).alias("earlier_pitches"),
            (100 * F.sum(col("weight") * runs_above_avg) / smoothed_pitch_count).alias(
                "projected_per_100"
            ),
            F.max(when(year_offset == 0, 100 * runs_above_avg / pitch_count)).alias(
                "actual_per_100"
            ),
        )
        .filter(all_not_null("earlier_pitches"))
    )
