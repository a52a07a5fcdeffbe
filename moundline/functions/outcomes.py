"""Standard pitch outcomes and the ball-strike count."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Maps each standard outcome to its raw play descriptions. Matching is exact.
OUTCOME_LABELS = {
    "ball": ("Ball", "Blocked Ball", "Pitchout", "Ball In Dirt"),
    "called_strike": ("Called Strike",),
    "swinging_strike": (
        "Swinging Strike",
        "Swinging Strike (Blocked)",
        "Foul Tip",
        "Missed Bunt",
        "Bunt Foul Tip",
    ),
    "foul": ("Foul", "Foul Bunt", "Foul Pitchout"),
    "hit_into_play": ("In play, run(s)", "In play, out(s)", "In play, no out"),
    "hit_by_pitch": ("Hit By Pitch",),
}

OUTCOMES = tuple(OUTCOME_LABELS)
STRIKE_OUTCOMES = ("called_strike", "swinging_strike")
_SWING_OUTCOMES = ("swinging_strike", "foul", "hit_into_play")

MAX_BALLS = 3
MAX_STRIKES = 2

SQL_FUNCTION = "standardize_description"


def _build_outcome_sql(operand: str) -> str:
    branches = (
        f"WHEN `{operand}` IN ({', '.join(map(repr, labels))}) THEN {outcome!r}"
        for outcome, labels in OUTCOME_LABELS.items()
    )
    return f"CASE {' '.join(branches)} ELSE `{operand}` END"


def standardize_outcome(column: str = "play_description") -> Column:
    """Map a raw description to its standard outcome; unknown values and nulls pass through."""
    return expr(_build_outcome_sql(column))


def register_sql_functions(spark: SparkSession) -> None:
    """Offer `standardize_description(text)` to SQL, as a function that the optimizer inlines."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION}(description STRING) "
        f"RETURNS STRING RETURN {_build_outcome_sql('description')}"
    )


def is_known_label(column: str = "play_description") -> Column:
    """Check whether a raw description maps to a standard outcome; never returns null."""
    labels = [label for group in OUTCOME_LABELS.values() for label in group]
    return coalesce(col(column).isin(labels), lit(False))


def is_whiff() -> Column:
    """Check whether `outcome` is a swing and miss; null if the batter did not swing."""
    outcome = col("outcome")
    return when(outcome.isin(*_SWING_OUTCOMES), outcome == "swinging_strike")


def is_legal_count() -> Column:
    """Check whether the count is valid before a pitch; false if `balls` or `strikes` is null."""
    is_legal = col("balls").between(0, MAX_BALLS) & col("strikes").between(
        0, MAX_STRIKES
    )
    return coalesce(is_legal, lit(False))
