"""Per-season main fastball baselines, used as the reference for all of a pitcher's pitches.

The three fastball types are aggregated into separate columns, with one row per pitcher and season.
Selecting the main fastball is then a column expression that works for batch aggregates, running
totals and streams.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lag,
    lit,
    map_from_entries,
    month,
    struct,
    try_divide,
    when,
)

from moundline.pitching.pitches import (
    FASTBALL_TYPES,
    PITCHER_SEASON_KEY,
    all_not_null,
    is_fastball,
    mirror_by_handedness,
)

# Maps each baseline column to the mirrored measure it averages.
BASELINE_MEASURES = {
    "avg_fastball_speed": "start_speed",
    "avg_fastball_az": "az",
    "avg_fastball_ax": "ax",
}

# Treat mean speeds within this tolerance as equal, so summation order cannot break a tie.
_SPEED_TOLERANCE = 1e-9


def _fastball_aggregates() -> dict[str, Column]:
    """Return named additive aggregates over mirrored pitches for `_with_fastball_summaries`."""
    aggregates = {}
    for pitch_type in FASTBALL_TYPES:
        matches_type = col("pitch_type") == pitch_type
        aggregates[f"_{pitch_type}_rows"] = count(when(matches_type, 1))
        for measure in BASELINE_MEASURES.values():
            reading = when(matches_type, col(measure))
            aggregates[f"_{pitch_type}_{measure}_sum"] = F.sum(reading)
            aggregates[f"_{pitch_type}_{measure}_count"] = count(reading)
    return {name: expr.alias(name) for name, expr in aggregates.items()}


def _with_fastball_summaries(totals: DataFrame) -> DataFrame:
    """Add `fastballs` (count and means per type thrown) and `main` (null if there are none).

    The main fastball is the most thrown type. Ties go to the fastest, then alphabetical order.
    """
    summaries = array(
        *(_fastball_summary(pitch_type) for pitch_type in sorted(FASTBALL_TYPES))
    )
    max_count = array_max("fastballs.pitch_count")
    max_speed = array_max("_leaders.avg_fastball_speed")

    def is_fastest(fastball: Column) -> Column:
        return max_speed.isNull() | (
            fastball.avg_fastball_speed >= max_speed - _SPEED_TOLERANCE
        )

    return (
        totals.withColumn("fastballs", F.filter(summaries, lambda f: f.pitch_count > 0))
        .withColumn(
            "_leaders", F.filter("fastballs", lambda f: f.pitch_count == max_count)
        )
        .withColumn("main", get(F.filter("_leaders", is_fastest), 0))
        .drop("_leaders")
    )


def _fastball_summary(pitch_type: str) -> Column:
    means = (
        try_divide(
            f"_{pitch_type}_{measure}_sum", f"_{pitch_type}_{measure}_count"
        ).alias(baseline)
        for baseline, measure in BASELINE_MEASURES.items()
    )
    return struct(
        lit(pitch_type).alias("pitch_type"),
        col(f"_{pitch_type}_rows").alias("pitch_count"),
        *means,
    )


def get_attributed_fastballs(pitches: DataFrame) -> DataFrame:
    """Return mirrored fastballs with a non-null pitcher and game date."""
    return mirror_by_handedness(
        pitches.filter(is_fastball() & all_not_null("pitcher_id", "game_date"))
    )


def _aggregate_fastball_seasons(pitches: DataFrame) -> DataFrame:
    by_season = get_attributed_fastballs(pitches).groupBy(*PITCHER_SEASON_KEY)
    return _with_fastball_summaries(by_season.agg(*_fastball_aggregates().values()))


def summarize_fastball_types(pitches: DataFrame) -> DataFrame:
    """Return the pitch count, means and `is_main` flag per pitcher, season and fastball type."""
    summaries = _aggregate_fastball_seasons(pitches).select(
        *PITCHER_SEASON_KEY, "main", inline("fastballs")
    )
    return summaries.withColumn(
        "is_main", col("pitch_type") == col("main.pitch_type")
    ).drop("main")


def get_main_fastballs(pitches: DataFrame) -> DataFrame:
    """Return the main fastball's type, count and means for each pitcher-season that has one."""
    return _aggregate_fastball_seasons(pitches).select(*PITCHER_SEASON_KEY, "main.*")


def _aggregate_pitcher_seasons(
    pitches: DataFrame, **count_conditions: Column
) -> DataFrame:
    """Aggregate the maxima and `main` fastball per pitcher and season, including null keys."""
    maxima = (F.max(measure).alias(measure) for measure in BASELINE_MEASURES.values())
    counts = (
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    )
    season_totals = (
        mirror_by_handedness(pitches)
        .groupBy(*PITCHER_SEASON_KEY)
        .agg(
            count("*").alias("pitch_count"),
            *counts,
            *_fastball_aggregates().values(),
            *maxima,
        )
    )
    main_fastball = when(all_not_null(*PITCHER_SEASON_KEY), col("main"))
    return _with_fastball_summaries(season_totals).withColumn("main", main_fastball)


def compute_career_baselines(pitches: DataFrame) -> DataFrame:
    """Compute baselines for scoring later pitches, with one row per `pitcher_id`, including null.

    `seasons` maps each year to its main fastball, and `maxima` holds the maximum of each measure.
    """
    season_entry = when(col("main").isNotNull(), struct("year", "main"))
    return (
        _aggregate_pitcher_seasons(pitches)
        .groupBy("pitcher_id")
        .agg(
            map_from_entries(collect_list(season_entry)).alias("seasons"),
            struct(*(F.max(m).alias(m) for m in BASELINE_MEASURES.values())).alias(
                "maxima"
            ),
        )
    )


def compute_season_baselines(
    pitches: DataFrame, **count_conditions: Column
) -> DataFrame:
    """Compute the three baselines per pitcher and season, including null keys.

    Only groups with a non-null pitcher and season have a main fastball. A missing mean falls back
    to the measure's maximum over all the pitcher's pitches and sets `uses_fallback`. Pitches
    matching each of `count_conditions` are counted in the same pass.
    """
    # The window runs over one row per season, regardless of the pitcher's pitch count.
    career_window = Window.partitionBy("pitcher_id")
    mean_columns = {baseline: f"main.{baseline}" for baseline in BASELINE_MEASURES}
    return _aggregate_pitcher_seasons(pitches, **count_conditions).select(
        *PITCHER_SEASON_KEY,
        "pitch_count",
        *count_conditions,
        col("main.pitch_type").alias("baseline_type"),
        *(
            coalesce(mean_columns[baseline], F.max(measure).over(career_window)).alias(
                baseline
            )
            for baseline, measure in BASELINE_MEASURES.items()
        ),
        (~all_not_null(*mean_columns.values())).alias("uses_fallback"),
    )


def compute_daily_baselines(pitches: DataFrame) -> DataFrame:
    """Compute the pitch count (`pitches`) and main fastball baselines per pitcher and day.

    `known` uses only the earlier days of the season, while `final` uses the whole season.
    """
    aggregates = _fastball_aggregates()
    daily = (
        mirror_by_handedness(pitches.filter(all_not_null("pitcher_id", "game_date")))
        .groupBy(*PITCHER_SEASON_KEY, "game_date")
        .agg(count("*").alias("pitches"), struct(*aggregates.values()).alias("_day"))
    )
    # The windows run over one row per day of a season, regardless of the pitcher's pitch count.
    season_window = Window.partitionBy(*PITCHER_SEASON_KEY)
    prior_days_window = season_window.orderBy("game_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    for name, window in (("known", prior_days_window), ("final", season_window)):
        totals = daily.withColumns(
            {column: F.sum(f"_day.{column}").over(window) for column in aggregates}
        )
        daily = _with_fastball_summaries(totals).select(
            *daily.columns, col("main").alias(name)
        )
    return daily.drop("_day")


def compute_lookahead_bias(pitches: DataFrame) -> DataFrame:
    """Compare point-in-time baselines with end-of-season baselines, by month.

    Training uses the end-of-season baseline, which is not yet available during live scoring.
    """
    pitch_count = col("pitches")
    speed_gap = F.abs(col("known.avg_fastball_speed") - col("final.avg_fastball_speed"))

    def count_pitches_if(condition: Column) -> Column:
        return F.sum(when(condition, pitch_count).otherwise(0))

    type_differs = col("known.pitch_type") != col("final.pitch_type")
    return (
        compute_daily_baselines(pitches)
        .groupBy("year", month("game_date").alias("month"))
        .agg(
            F.sum(pitch_count).alias("pitch_count"),
            count_pitches_if(col("known").isNull()).alias("no_history_count"),
            count_pitches_if(type_differs).alias("other_fastball_count"),
            try_divide(
                F.sum(pitch_count * speed_gap), count_pitches_if(speed_gap.isNotNull())
            ).alias("speed_gap"),
        )
    )


def compute_yearly_changes(pitches: DataFrame) -> DataFrame:
    """Compute the change in each pitcher's main fastball from the previous calendar year."""
    career_window = Window.partitionBy("pitcher_id").orderBy("year")
    previous_season = lag(struct("year", "pitch_type", *BASELINE_MEASURES)).over(
        career_window
    )
    change_columns = zip(
        BASELINE_MEASURES, ("speed_change", "az_change", "ax_change"), strict=True
    )
    return (
        get_main_fastballs(pitches)
        .withColumn("before", previous_season)
        .filter(col("before.year") == col("year") - 1)
        .select(
            *PITCHER_SEASON_KEY,
            "pitch_type",
            col("before.pitch_type").alias("previous_type"),
            (col("pitch_type") != col("before.pitch_type")).alias("type_changed"),
            *(
                (col(mean) - col(f"before.{mean}")).alias(name)
                for mean, name in change_columns
            ),
        )
    )
