"""Shared constants, column expressions and transformations for pitch data."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, year

from moundline.functions.weeks import to_utc_date

# The pitch types that count as a fastball: sinker, four-seamer and cutter.
FASTBALL_TYPES = ("SI", "FF", "FC")

# Breaking balls: slider, sweeper and curveball. Off-speed pitches: changeup and splitter.
PITCH_FAMILIES = {
    "fastball": FASTBALL_TYPES,
    "breaking": ("SL", "ST", "CU"),
    "offspeed": ("CH", "FS"),
}
KNOWN_TYPES = tuple(
    pitch_type for pitch_types in PITCH_FAMILIES.values() for pitch_type in pitch_types
)

PITCHER_SEASON_KEY = ("pitcher_id", "year")


def season() -> Column:
    """Return the calendar year of the game, aliased as `year`."""
    return year("game_date").alias("year")


def is_fastball() -> Column:
    """Return whether `pitch_type` exactly matches one of the fastball types."""
    return col("pitch_type").isin(*FASTBALL_TYPES)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null, in a form that supports predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def arrived_before(cutoff_date: date) -> Column:
    """Return whether a pitch was loaded before `cutoff_date` (UTC); false for null `loaded_at`."""
    return coalesce(to_utc_date("loaded_at") < cutoff_date, lit(False))


def deduplicate_pitches(pitches: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `pitch_id` and `columns`, deduplicated to one row per pitch.

    Rows with the same ID are exact duplicates, so only the selected columns need to be shuffled,
    and a partial hash aggregate removes most duplicates before the shuffle.
    """
    return pitches.select("pitch_id", *columns).distinct()


def get_fastballs_with_speed(pitches: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated fastballs with a non-null pitcher, game date and speed."""
    required_columns = ("pitcher_id", "game_date", "start_speed")
    fastballs = pitches.filter(is_fastball() & all_not_null(*required_columns))
    return deduplicate_pitches(fastballs, "pitch_type", *required_columns, *columns)


def mirror_by_handedness(pitches: DataFrame) -> DataFrame:
    """Mirror horizontal measures so left- and right-handers are comparable, and add `year`.

    Movement (`ax`) is negated for left-handers, and the release point (`x0`) for everyone else. A
    pitcher counts as left-handed only when `pitcher_hand` is exactly `L`.
    """
    is_left_handed = col("pitcher_hand") == "L"
    return pitches.withColumns(
        {
            "year": season(),
            "ax": when(is_left_handed, -col("ax")).otherwise(col("ax")),
            "x0": when(is_left_handed, col("x0")).otherwise(-col("x0")),
        }
    )
