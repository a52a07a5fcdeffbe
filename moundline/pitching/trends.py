"""Daily trends in pitcher workload and fastball speed.

Pitches are pre-aggregated by day, so windows and time series hold at most one entry per calendar
day, regardless of a pitcher's pitch count.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from moundline.pitching.pitches import (
    all_not_null,
    deduplicate_pitches,
    get_fastballs_with_speed,
)
from moundline.session import pickle_module_by_value, get_shuffle_partitions

_SERIES_KEY = ("pitcher_id", "pitch_type")

# Treat costs within this tolerance as tied so floating-point error cannot move a change point.
_COST_TOLERANCE = 1e-9


def compute_workload(pitches: DataFrame) -> DataFrame:
    """Compute rest days, trailing pitch counts and consecutive days pitched per pitcher and day."""
    pitcher_day_key = ["pitcher_id", "game_date"]
    daily_df = (
        deduplicate_pitches(
            pitches.filter(all_not_null(*pitcher_day_key)), *pitcher_day_key
        )
        .groupBy(*pitcher_day_key)
        .agg(count("*").alias("pitch_count"))
        .withColumn("day_no", unix_date("game_date"))
    )
    day_no = col("day_no")
    pitcher_window = Window.partitionBy("pitcher_id").orderBy("day_no")

    def count_prior_pitches(days: int) -> Column:
        rolling_sum = F.sum("pitch_count").over(pitcher_window.rangeBetween(-days, -1))
        return coalesce(rolling_sum, lit(0)).alias(f"pitches_prior_{days}")

    streak_start = F.max(when(~col("rest_days").eqNullSafe(0), day_no)).over(
        pitcher_window
    )
    return daily_df.withColumn(
        "rest_days", day_no - lag(day_no).over(pitcher_window) - 1
    ).select(
        *pitcher_day_key,
        "pitch_count",
        "rest_days",
        count_prior_pitches(7),
        count_prior_pitches(28),
        (day_no - streak_start + 1).alias("streak_days"),
    )


def _aggregate_daily_speeds(pitches: DataFrame) -> DataFrame:
    daily_groups = get_fastballs_with_speed(pitches).groupBy(*_SERIES_KEY, "game_date")
    return daily_groups.agg(
        count("*").alias("pitch_count"), avg("start_speed").alias("avg_speed")
    )


def detect_speed_drops(
    pitches: DataFrame,
    min_drop: float = 1.5,
    min_pitches: int = 3,
    min_outings: int = 2,
    lookback_outings: int = 5,
) -> DataFrame:
    """Find outings where fastball speed is at least `min_drop` below its trailing average."""
    lookback_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy("game_date")
        .rowsBetween(-lookback_outings, -1)
    )
    outings_df = _aggregate_daily_speeds(pitches).filter(
        col("pitch_count") >= min_pitches
    )
    return (
        outings_df.select(
            *_SERIES_KEY,
            "game_date",
            "pitch_count",
            count("*").over(lookback_window).cast("int").alias("recent_outings"),
            "avg_speed",
            avg("avg_speed").over(lookback_window).alias("recent_speed"),
        )
        .withColumn("speed_drop", col("recent_speed") - col("avg_speed"))
        .filter(col("recent_outings") >= min_outings)
        .filter(F.round("speed_drop", 9) >= min_drop)
    )


def find_change_points(
    series: np.ndarray, penalty: float, min_segment_length: int
) -> list[int]:
    """Return segment boundaries, from 0 to `len(series)`, that minimize penalized squared error.

    Uses optimal partitioning (Jackson et al., 2005). Ties go to the segmentation whose last
    segment starts earliest.
    """
    length = len(series)
    centred = series - np.median(series)
    prefix_sums = np.concatenate([[0.0], np.cumsum(centred)])
    prefix_sq_sums = np.concatenate([[0.0], np.cumsum(centred**2)])
    min_cost = np.concatenate([[0.0], np.full(length, np.inf)])
    last_start = np.zeros(length + 1, dtype=int)
    for end in range(min_segment_length, length + 1):
        starts = np.arange(end - min_segment_length + 1)
        sse = (
            prefix_sq_sums[end]
            - prefix_sq_sums[starts]
            - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
        )
        costs = min_cost[starts] + sse + penalty
        min_cost[end] = costs.min()
        last_start[end] = np.argmax(costs <= min_cost[end] + _COST_TOLERANCE)
    boundaries = [length]
    while boundaries[-1]:
        boundaries.append(int(last_start[boundaries[-1]]))
    return boundaries[::-1]


def segment_speed_phases(
    pitches: DataFrame, penalty: float = 4.0, min_days: int = 3
) -> DataFrame:
    """Segment each fastball's daily speeds into stable phases of at least `min_days` days."""
    pickle_module_by_value(__name__)

    @pandas_udf("array<int>")
    def change_points_udf(speeds: pd.Series) -> pd.Series:
        return speeds.map(lambda series: find_change_points(series, penalty, min_days))

    # Each series is small but expensive to process, so set the partition count explicitly.
    series_df = (
        _aggregate_daily_speeds(pitches)
        .repartition(get_shuffle_partitions(pitches.sparkSession), *_SERIES_KEY)
        .groupBy(*_SERIES_KEY)
        .agg(sort_array(collect_list(struct("game_date", "avg_speed"))).alias("days"))
        .withColumn("cuts", change_points_udf("days.avg_speed"))
    )
    boundaries, days = col("cuts"), col("days")
    phases = transform(
        sequence(lit(1), size(boundaries) - 1),
        lambda i: F.slice(
            days, boundaries[i - 1] + 1, boundaries[i] - boundaries[i - 1]
        ),
    )
    total_speed = aggregate("days.avg_speed", lit(0.0), lambda acc, speed: acc + speed)
    return series_df.select(
        *_SERIES_KEY, posexplode(phases).alias("earlier_phases", "days")
    ).select(
        *_SERIES_KEY,
        (col("earlier_phases") + 1).alias("phase"),
        array_min("days.game_date").alias("first_date"),
        array_max("days.game_date").alias("last_date"),
        size(days).cast("long").alias("day_count"),
        (total_speed / size(days)).alias("avg_speed"),
    )
