"""Recalibrate the run-value lookup from observed plate appearance outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from moundline.functions.outcomes import is_legal_count
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.ordered import group_sum, lag_struct, preceding_count
from moundline.operators.skew import attach
from moundline.pitching.pitches import all_not_null
from moundline.pitching.sequences import group_by_appearance
from moundline.pitching.targets import LOOKUP_KEY, validate_lookup, with_target

_COUNT_COLUMNS = ("balls", "strikes")


def recalibrate_lookup(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Estimate the mean run expectancy change per event and count, alongside `current_value`.

    A count's value is the mean run value of the plate appearances that reach it. A pitch's delta
    is the next count's value (for the last pitch, the appearance's run value) minus the value of
    its own count.
    """
    transitions_df = checkpoint_df(
        _steps(pitches, run_values)
        .groupBy("event", "count", "next_count")
        .agg(F.count("*").alias("pitches"), F.sum("run_value").alias("runs"))
    )
    count_values_df = transitions_df.groupBy("count").agg(
        (F.sum("runs") / F.sum("pitches")).alias("count_value")
    )
    joined_df = attach(transitions_df, materialize(count_values_df), ["count"])
    joined_df = attach(
        joined_df,
        materialize(count_values_df.toDF("next_count", "next_value")),
        ["next_count"],
    )
    total_value_after = coalesce(col("pitches") * col("next_value"), "runs")
    mean_value_after = F.sum(total_value_after) / F.sum("pitches")
    recalibrated_df = (
        joined_df.filter(all_not_null("event"))
        .groupBy("event", "count.balls", "count.strikes")
        .agg(
            F.sum("pitches").alias("pitch_count"),
            F.max("count_value").alias("count_value"),
            (mean_value_after - F.max("count_value")).alias("delta_run_exp"),
        )
    )
    comparison_df = attach(recalibrated_df, validate_lookup(run_values), LOOKUP_KEY)
    return comparison_df.select(
        *recalibrated_df.columns, col("value").alias("current_value")
    )


def _steps(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Return one count transition (`event`, `count`, `next_count`) per pitch.

    Only complete plate appearances with a non-null run value are included.
    """
    pitch_cols = ("event_type", "outcome", "target", *_COUNT_COLUMNS)
    is_last = col("pitch_number") == col("length")
    count = struct(*_COUNT_COLUMNS)
    is_in_sequence = col("pitch_number") == col("position") + 1
    is_invalid = ~is_in_sequence | ~is_legal_count() | (is_last & isnull("event_type"))
    valid_df = (
        group_by_appearance(with_target(pitches, run_values), *pitch_cols)
        .with_columns(
            position=preceding_count(),
            before=lag_struct("outcome", *_COUNT_COLUMNS),
            length=group_sum(lit(1)),
            run_value=group_sum(col("target")),
        )
        .with_columns(flaws=group_sum(is_invalid.cast("int")))
        .rows()
        .filter((col("flaws") == 0) & all_not_null("run_value"))
    )
    # Each pitch emits its incoming transition; the last pitch also emits the terminal one.
    incoming_transition = struct(
        col("before.outcome").alias("event"),
        col("before").dropFields("outcome").alias("count"),
        count.alias("next_count"),
    )
    terminal_transition = struct(
        col("event_type").alias("event"),
        count.alias("count"),
        lit(None).alias("next_count"),
    )
    transitions = array(
        when(all_not_null("before"), incoming_transition),
        when(is_last, terminal_transition),
    )
    return valid_df.select("run_value", inline(array_compact(transitions)))
