"""Feature statistics: quantiles, drift, correlations and ridge regression coefficients."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    when,
)

from moundline.operators.frames import create_literal_df
from moundline.operators.moments import compute_moments
from moundline.operators.skew import group_for_partial_merge
from moundline.pitching.features import FEATURES
from moundline.pitching.pitches import all_not_null

_VARIABLES = (*FEATURES, "target")

# KLL sketches of this size have a rank error below 0.0004 with 99% confidence.
_SKETCH_SIZE = 8000

# Number of quantiles used to approximate a distribution. Combined with the sketch error, this
# keeps the distance between two distributions within 0.003 of its true value.
_DRIFT_QUANTILES = 1000
_DRIFT_DECIMALS = 6


def _compute_quantile_summaries(
    df: DataFrame, keys: Sequence[str], levels: Column
) -> DataFrame:
    """Compute `row_count`, `mean` and the `quantiles` at `levels` per group and `feature`."""
    summaries_sql = ", ".join(
        f"struct('{name}' AS feature, sum({name}) AS total, "
        f"kll_sketch_agg_double({name}, {_SKETCH_SIZE}) AS sketch)"
        for name in FEATURES
    )
    partial_aggs_df = group_for_partial_merge(df, *keys).agg(
        F.count("*").alias("rows"), expr(f"array({summaries_sql})").alias("summaries")
    )
    sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    return (
        partial_aggs_df.select(*keys, "rows", inline("summaries"))
        .groupBy(*keys, "feature")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("total") / F.sum("rows")).alias("mean"),
            kll_sketch_get_quantile_double(sketch, levels).alias("quantiles"),
        )
    )


def _build_quantile_levels(numerators: Sequence[float], denominator: int) -> Column:
    return expr(f"array({', '.join(f'{n / denominator}D' for n in numerators)})")


def compute_quantile_boundaries(df: DataFrame, num_bins: int = 32) -> DataFrame:
    """Estimate each feature's equal-frequency bin boundaries using mergeable sketches."""
    summaries_df = _compute_quantile_summaries(
        df, [], _build_quantile_levels(range(1, num_bins), num_bins)
    )
    boundaries_df = summaries_df.select(
        "*", posexplode("quantiles").alias("position", "cut_value")
    )
    return boundaries_df.select(
        "feature", (col("position") + 1).alias("cut_no"), "row_count", "cut_value"
    )


def compute_yearly_drift(df: DataFrame) -> DataFrame:
    """Compute each feature's season-over-season mean change and Kolmogorov-Smirnov distance."""
    midpoints = _build_quantile_levels(
        [step + 0.5 for step in range(_DRIFT_QUANTILES)], _DRIFT_QUANTILES
    )
    summaries_df = _compute_quantile_summaries(
        df.filter(all_not_null("year")), ["year"], midpoints
    )
    # Each season is compared twice: as the current season (+1) and as the previous one (-1).
    sign = col("sign")
    is_current = col("sign") == 1
    cdf_steps_df = (
        summaries_df.withColumn("sign", explode(lit([1, -1])))
        .withColumn("year", when(is_current, col("year")).otherwise(col("year") + 1))
        .withColumn("value", explode("quantiles"))
    )
    cdf_window = Window.partitionBy("feature", "year").orderBy(
        F.round("value", _DRIFT_DECIMALS)
    )

    def max_if(condition: Column, name: str) -> Column:
        return F.max(when(condition, col(name)))

    return (
        cdf_steps_df.withColumn(
            "gap", F.abs(F.sum(sign).over(cdf_window)) / _DRIFT_QUANTILES
        )
        .groupBy("feature", "year")
        .agg(
            max_if(is_current, "row_count").alias("row_count"),
            max_if(~is_current, "row_count").alias("previous_count"),
            (max_if(is_current, "mean") - max_if(~is_current, "mean")).alias(
                "mean_change"
            ),
            F.max("gap").alias("ks_distance"),
        )
        .filter(all_not_null("row_count", "previous_count"))
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise sample covariance and Pearson correlation of the features and target."""
    moments = compute_moments(df, _VARIABLES)
    count = moments.row_count
    products = moments.products
    results = []
    for (i, variable_a), (j, variable_b) in combinations(enumerate(_VARIABLES), 2):
        scale = math.sqrt(products[i, i]) * math.sqrt(products[j, j])
        covariance = products[i, j] / (count - 1) if count > 1 else None
        correlation = np.clip(products[i, j] / scale, -1.0, 1.0) if scale else None
        results.append((variable_a, variable_b, count, covariance, correlation))
    return create_literal_df(
        df.sparkSession,
        results,
        "variable_a string, variable_b string, row_count bigint, covariance double, "
        "correlation double",
    )


def fit_ridge_regression(df: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Fit a ridge regression on the standardized features, in closed form from the moments."""
    schema = "term string, coefficient double, feature_mean double, feature_stddev double, rmse double"
    moments = compute_moments(df, _VARIABLES)
    if not moments.row_count:
        return create_literal_df(df.sparkSession, [], schema)
    covariances = moments.products / moments.row_count
    stddevs = np.sqrt(np.diag(covariances)[:-1])
    scales = np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    feature_corr = covariances[:-1, :-1] * np.outer(scales, scales)
    target_cov = covariances[:-1, -1] * scales
    coefficients = np.linalg.solve(
        feature_corr + penalty * np.eye(len(FEATURES)), target_cov
    )
    explained_variance = (
        2 * coefficients @ target_cov - coefficients @ feature_corr @ coefficients
    )
    rmse = math.sqrt(max(covariances[-1, -1] - explained_variance, 0.0))
    terms = [
        *zip(FEATURES, coefficients, moments.means[:-1], stddevs, strict=True),
        ("intercept", moments.means[-1], None, None),
    ]
    return create_literal_df(df.sparkSession, [(*term, rmse) for term in terms], schema)
