"""Z-score standardization for features measured in different units."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, when


@dataclass(frozen=True)
class Scale:
    """A feature's mean and population standard deviation, which is exactly 0 for a constant."""

    mean: float
    stddev: float

    def standardize(self, value: Column) -> Column:
        """Return the z-score of `value`, or 0 for a constant feature."""
        return (value - self.mean) / self.stddev if self.stddev else lit(0.0)

    def restore(self, z_score: float) -> float:
        """Convert a z-score back to the feature's original units."""
        return self.mean + self.stddev * z_score


def scale_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    """Return the named aggregate expressions that `build_scales` needs for `columns`."""
    return {
        f"{name}_scale": array(F.min(name), F.max(name), avg(name), stddev_pop(name))
        for name in columns
    }


def build_scales(metrics: dict[str, Any], columns: Sequence[str]) -> dict[str, Scale]:
    """Build a `Scale` for each column from the results of `scale_aggregates`."""
    scales = {}
    for name in columns:
        min_value, max_value, mean, stddev = metrics[f"{name}_scale"]
        scales[name] = (
            Scale(min_value or 0.0, 0.0)
            if min_value == max_value
            else Scale(mean, stddev)
        )
    return scales


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to the range [-limit, limit], preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
