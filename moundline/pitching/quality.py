"""Data quality checks to run on pitch data before model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    sqrt,
    trim,
    try_divide,
    when,
)

from moundline.functions.outcomes import (
    MAX_STRIKES,
    SQL_FUNCTION,
    is_known_label,
    is_legal_count,
    register_sql_functions,
)
from moundline.functions.weeks import get_execution_date, to_utc_date
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.medians import (
    readings_with_median_and_mad,
    value_counts,
    weighted_medians,
)
from moundline.operators.skew import attach
from moundline.pitching.pitches import all_not_null, deduplicate_pitches, season
from moundline.pitching.targets import with_target
from moundline.schemas import MEASURES

_SENSOR_MEASURES = ("start_speed", "spin_rate", "extension", "ax", "az", "x0", "z0")

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


def count_descriptions(pitches: DataFrame) -> DataFrame:
    """Count rows per raw play description and add the outcome the SQL function maps it to."""
    spark = pitches.sparkSession
    register_sql_functions(spark)
    label_counts = pitches.groupBy("play_description").agg(
        count("*").alias("pitch_count")
    )
    return label_counts.withColumn("known", is_known_label()).selectExpr(
        "play_description",
        f"{SQL_FUNCTION}(play_description) AS outcome",
        "known",
        "pitch_count",
    )


def profile_measures(pitches: DataFrame) -> DataFrame:
    """Compute exact statistics per season and measure from a single pass of value counts."""
    keys = ["year", "measure"]
    readings = pitches.select(season(), *MEASURES).unpivot(
        "year", None, "measure", "reading"
    )
    counts = checkpoint_df(value_counts(readings, keys, "reading"))
    medians = materialize(weighted_medians(counts, keys, "median_value"))

    value, weight = col("value"), col("weight")
    non_null_count = F.sum(when(value.isNotNull(), weight).otherwise(0))
    # Subtract the median first to avoid losing precision in the sum of squares.
    offset = value - col("median_value")
    mean_offset = try_divide(F.sum(weight * offset), non_null_count)
    sum_of_squares = (
        F.sum(weight * offset * offset) - non_null_count * mean_offset * mean_offset
    )
    return (
        attach(counts, medians, keys)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("row_count"),
            (F.sum(weight) - non_null_count).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.max("median_value") + mean_offset).alias("mean_value"),
            F.max("median_value").alias("median_value"),
            sqrt(try_divide(sum_of_squares, non_null_count - 1)).alias("stddev_value"),
        )
    )


def find_missing_run_values(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Find label and ball-strike count combinations with no run value, each with a `reason`."""
    missing_targets = (
        with_target(pitches, run_values)
        .filter(col("target").isNull())
        .groupBy("event_type", "outcome", "balls", "strikes")
        .agg(
            count("*").alias("pitch_count"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    count_code = when(
        is_legal_count(), col("balls") * (MAX_STRIKES + 1) + col("strikes")
    )
    lookup_counts = materialize(
        run_values.filter(all_not_null("event"))
        .groupBy("event")
        .agg(collect_set(count_code).alias("counts"))
    )
    enriched = missing_targets
    for label in ("event_type", "outcome"):
        joined = attach(
            enriched.withColumn("event", col(label)), lookup_counts, ["event"]
        )
        enriched = joined.withColumnRenamed("counts", f"{label}_counts")
    event_counts = col("event_type_counts")
    outcome_counts = col("outcome_counts")
    has_lookup_row = array_contains(event_counts, count_code) | array_contains(
        outcome_counts, count_code
    )
    reason = (
        when(~is_legal_count(), "bad_count")
        .when(coalesce("event_type", "outcome").isNull(), "no_label")
        .when(has_lookup_row, "null_value")
        .when(coalesce(event_counts, outcome_counts).isNotNull(), "missing_count")
        .otherwise("unknown_label")
    )
    return enriched.select(*missing_targets.columns, reason.alias("reason"))


def find_outliers(
    pitches: DataFrame, score_threshold: float = 5.0, min_readings: int = 20
) -> DataFrame:
    """Find outlier sensor readings within each pitcher, season and pitch type.

    The score is a modified z-score based on the median and median absolute deviation, both of
    which are robust to the outliers themselves.
    """
    keys = ["pitcher_id", "year", "pitch_type"]
    valid_pitches = pitches.filter(
        all_not_null("pitcher_id", "game_date", "pitch_type")
    ).select("pitch_id", "pitcher_id", season(), "pitch_type", *_SENSOR_MEASURES)
    z_score = try_divide(
        col("reading") - col("median_value"), _MAD_TO_STDDEV * col("mad")
    )
    return (
        readings_with_median_and_mad(valid_pitches, keys, _SENSOR_MEASURES)
        .filter(
            (col("reading_count") >= min_readings) & (F.abs(z_score) > score_threshold)
        )
        .select(
            "pitch_id",
            "measure",
            "reading",
            "median_value",
            "mad",
            z_score.alias("score"),
        )
    )


def summarize_late_arrivals(pitches: DataFrame) -> DataFrame:
    """Summarize, for each weekly run, that week's pitches loaded after the execution date."""
    deduplicated = deduplicate_pitches(
        pitches.filter(all_not_null("game_date")),
        get_execution_date("game_date").alias("execution_date"),
        "game_pk",
        "pitcher_id",
        "loaded_at",
    )
    days_late = greatest(datediff(to_utc_date("loaded_at"), "execution_date"), lit(0))
    is_late = days_late > 0
    return deduplicated.groupBy("execution_date").agg(
        count("*").alias("pitch_count"),
        count_if(is_late).alias("late_count"),
        count_distinct(when(is_late, col("game_pk"))).alias("late_games"),
        count_distinct(when(is_late, col("pitcher_id"))).alias("late_pitchers"),
        F.max(days_late).alias("max_days_late"),
        F.max("loaded_at").alias("complete_at"),
    )


def find_hand_conflicts(pitches: DataFrame) -> DataFrame:
    """Find pitchers with inconsistent or invalid handedness and count wrongly mirrored pitches."""
    hand, total = col("pitcher_hand"), count("*")

    def count_hand(side: str) -> Column:
        return count_if(trim(hand).isin(side, side.lower()))

    left_count = count_hand("L")
    right_count = count_hand("R")
    mirrored_as_left = count_if(hand == "L")
    return (
        deduplicate_pitches(
            pitches.filter(all_not_null("pitcher_id")), "pitcher_id", "pitcher_hand"
        )
        .groupBy("pitcher_id")
        .agg(
            left_count.alias("left_count"),
            right_count.alias("right_count"),
            (total - left_count - right_count).alias("unknown_count"),
            when(left_count > right_count, "L")
            .when(right_count > left_count, "R")
            .alias("likely_hand"),
            when(left_count > right_count, total - mirrored_as_left)
            .when(right_count > left_count, mirrored_as_left)
            .alias("wrongly_mirrored"),
            total.isin(mirrored_as_left, count_if(hand == "R")).alias("consistent"),
        )
        .filter(~col("consistent"))
        .drop("consistent")
    )
