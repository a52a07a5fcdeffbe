"""The run-value target: the change in run expectancy for a pitch's result and count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, when

from moundline.functions.outcomes import standardize_outcome
from moundline.operators.materialize import Materialized, materialize
from moundline.operators.skew import attach
from moundline.pitching.pitches import all_not_null, deduplicate_pitches, season

LOOKUP_KEY = ("event", "balls", "strikes")


class DuplicateKeyError(ValueError):
    """Raised when the run-value lookup has a duplicate join key, which would fan out pitch rows."""


def validate_lookup(run_values: DataFrame) -> Materialized:
    """Materialize the lookup and validate that its join keys are unique.

    Rows with a null key can never match and are dropped.
    """
    per_key_df = (
        run_values.filter(all_not_null(*LOOKUP_KEY))
        .groupBy(*LOOKUP_KEY)
        .agg(F.max("delta_run_exp").alias("value"), count("*").alias("entries"))
    )
    first_duplicate_key = F.min(when(col("entries") > 1, concat_ws(", ", *LOOKUP_KEY)))
    lookup = materialize(per_key_df, repeated=first_duplicate_key)
    if (key := lookup.figures["repeated"]) is not None:
        raise DuplicateKeyError(f"the run-value lookup holds ({key}) more than once")
    return lookup


def with_target(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Add `outcome`, both lookup values and `target` without dropping or duplicating rows.

    `delta_run_exp` is looked up by event and `delta_run_exp_des` by standard outcome. `target`
    prefers the more specific event value but falls back to the outcome, as most pitches have no
    event.
    """
    lookup = validate_lookup(run_values)
    enriched_df = pitches.withColumn("outcome", standardize_outcome())
    for key_col, value_col in (
        ("event_type", "delta_run_exp"),
        ("outcome", "delta_run_exp_des"),
    ):
        joined_df = attach(
            enriched_df.withColumn("event", col(key_col)), lookup, LOOKUP_KEY
        )
        enriched_df = joined_df.withColumnRenamed("value", value_col).drop(
            "event", "entries"
        )
    return enriched_df.withColumn(
        "target", coalesce("delta_run_exp", "delta_run_exp_des")
    )


def get_pitches_with_target(
    pitches: DataFrame, run_values: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated pitches with non-null `pitcher_id`, `year`, `target` and `columns`."""
    target_df = with_target(pitches, run_values).filter(
        all_not_null("pitcher_id", "game_date", "target", *columns)
    )
    return deduplicate_pitches(target_df, "pitcher_id", season(), "target", *columns)
