"""Bootstrap confidence intervals for pitchers' mean run values.

Every target comes from the lookup table, so a season of any length reduces to a small histogram.
The bootstrap distribution of the mean is derived from that histogram's characteristic function.
No random sampling is needed, so the bounds have no Monte Carlo error and their cost is independent
of the number of pitches.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
)

from moundline.operators.medians import value_counts
from moundline.pitching.pitches import PITCHER_SEASON_KEY
from moundline.pitching.targets import get_pitches_with_target
from moundline.session import pickle_module_by_value, get_shuffle_partitions

_QUANTILES = (0.025, 0.975)

# FFT grid for the distribution, with span and bandwidth in standard errors. Light Gaussian
# smoothing prevents ringing at the steps of a discrete distribution.
_GRID_SPAN = 24.0
_GRID_SIZE = 2048
_SMOOTHING_BANDWIDTH = 0.1
_FREQUENCIES = 2 * np.pi / _GRID_SPAN * np.arange(128)


def bootstrap_quantiles(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the bootstrap mean's 2.5% and 97.5% quantiles, in standard errors from the mean."""
    sample_size = weights.sum()
    probabilities = weights / sample_size
    centred = values - probabilities @ values
    scale = np.sqrt(weights @ centred**2)
    if not scale:
        return np.zeros(len(_QUANTILES))
    draw_char_fn = np.exp(-1j * np.outer(_FREQUENCIES, centred / scale)) @ probabilities
    sum_char_fn = draw_char_fn**sample_size * np.exp(
        -((_SMOOTHING_BANDWIDTH * _FREQUENCIES) ** 2) / 2
    )
    cdf = np.fft.fftshift(np.fft.irfft(sum_char_fn, _GRID_SIZE)).cumsum()
    grid_indices = np.array([np.argmax(cdf >= quantile) for quantile in _QUANTILES])
    return (grid_indices / _GRID_SIZE - 0.5) * _GRID_SPAN


def compute_confidence_intervals(
    pitches: DataFrame, run_values: DataFrame, min_pitches: int = 50
) -> DataFrame:
    """Compute the mean run value, standard error and 95% interval per pitcher and season."""
    pickle_module_by_value(__name__)

    @pandas_udf("array<double>")
    def quantiles_udf(values: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series(list(map(bootstrap_quantiles, values, weights)))

    # Use a fixed partition count, since a season takes far more compute than its size suggests.
    histograms = (
        value_counts(
            get_pitches_with_target(pitches, run_values), PITCHER_SEASON_KEY, "target"
        )
        .repartition(get_shuffle_partitions(pitches.sparkSession), *PITCHER_SEASON_KEY)
        .groupBy(*PITCHER_SEASON_KEY)
        .agg(
            F.sum("weight").alias("pitch_count"),
            sort_array(collect_list(struct("value", "weight"))).alias("histogram"),
        )
        .filter(col("pitch_count") >= min_pitches)
    )
    sample_size = col("pitch_count")
    mean = col("mean_run_value")
    std_error = col("std_error")
    weighted_sum = aggregate(
        "histogram", lit(0.0), lambda acc, x: acc + x.weight * x.value
    )
    sum_of_squares = aggregate(
        "histogram", lit(0.0), lambda acc, x: acc + x.weight * (x.value - mean) ** 2
    )
    return (
        histograms.withColumn("mean_run_value", weighted_sum / sample_size)
        .withColumn("std_error", sqrt(sum_of_squares) / sample_size)
        .withColumn("quantiles", quantiles_udf("histogram.value", "histogram.weight"))
        .select(
            *PITCHER_SEASON_KEY,
            "pitch_count",
            "mean_run_value",
            "std_error",
            (mean + std_error * col("quantiles")[0]).alias("lower_bound"),
            (mean + std_error * col("quantiles")[1]).alias("upper_bound"),
        )
    )
