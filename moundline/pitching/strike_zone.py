"""Compute plate locations and classify swings and umpire calls against the strike zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from moundline.functions.outcomes import standardize_outcome, is_whiff
from moundline.pitching.pitches import deduplicate_pitches

# Release-to-plate distance and the zone's horizontal and vertical bounds, all in feet.
_FLIGHT_FEET = 50.5
_ZONE_X = (-0.83, 0.83)
_ZONE_Z = (1.5, 3.5)

# Round so floating-point error cannot push a pitch on the boundary out of the zone.
_DECIMALS = 9


def with_zone_judgments(pitches: DataFrame) -> DataFrame:
    """Return deduplicated pitches with `plate_x`, `plate_z`, `in_zone` and `judgment`.

    The trajectory assumes constant acceleration and no drag. All four columns are null if a pitch
    is missing a measurement, is not moving towards the plate, or has a non-finite plate location.
    """
    seconds = when(col("vy0") < 0, -_FLIGHT_FEET / col("vy0"))

    def position_at_plate(axis: str) -> Column:
        start, velocity, acceleration = (
            col(name) for name in (f"{axis}0", f"v{axis}0", f"a{axis}")
        )
        return start + velocity * seconds + acceleration * seconds * seconds / 2

    def label_by_zone(inside_label: str, outside_label: str) -> Column:
        return when(col("in_zone"), inside_label).when(~col("in_zone"), outside_label)

    x = position_at_plate("x")
    z = position_at_plate("z")
    outcome = col("outcome")
    is_finite = (F.abs(x) < float("inf")) & (F.abs(z) < float("inf"))
    in_x_bounds = F.round("plate_x", _DECIMALS).between(*_ZONE_X)
    judgment = (
        when(is_whiff().isNotNull(), label_by_zone("zone_swing", "chase"))
        .when(outcome == "called_strike", label_by_zone("right_strike", "extra_strike"))
        .when(outcome == "ball", label_by_zone("missed_strike", "right_ball"))
    )
    locations_df = pitches.withColumns(
        {
            "plate_x": when(is_finite, x),
            "plate_z": when(is_finite, z),
            "outcome": standardize_outcome(),
        }
    )
    return (
        deduplicate_pitches(
            locations_df, "pitcher_id", "batter_id", "plate_x", "plate_z", "outcome"
        )
        .withColumn(
            "in_zone", in_x_bounds & F.round("plate_z", _DECIMALS).between(*_ZONE_Z)
        )
        .withColumn("judgment", judgment)
        .drop("outcome")
    )
