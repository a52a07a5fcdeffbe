import numpy as np
import pytest
from pyspark.sql.functions import lit

from moundline.models import queries
from moundline.models.feature_stats import compute_correlations, fit_ridge_regression
from moundline.pitching.features import FEATURES
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_bin_edges_are_within_rank_error_tolerance(spark, small_dir, matrix):
    _, features, _ = matrix
    bin_edges = collect_sorted_rows(queries.approx_feature_bins(spark, small_dir))
    assert len(bin_edges) == 31 * len(FEATURES)
    for feature, edge_number, row_count, edge in bin_edges:
        values = features[:, FEATURES.index(feature)]
        rank = edge_number / 32 * row_count
        assert row_count == len(values)
        assert (values < edge - 1e-9).sum() <= rank + 0.001 * row_count + 1
        assert (values <= edge + 1e-9).sum() >= rank - 0.001 * row_count - 1


def test_drift_approximates_exact_ks_distance(spark, small_dir, matrix):
    years, features, _ = matrix
    drift = queries.feature_drift(spark, small_dir).collect()
    assert len(drift) == 4 * len(FEATURES)
    for row in drift:
        values = features[:, FEATURES.index(row.feature)]
        current, previous = values[years == row.year], values[years == row.year - 1]
        current_cdf, previous_cdf = (
            np.searchsorted(np.sort(season.round(6)), values.round(6), "right")
            / len(season)
            for season in (current, previous)
        )
        assert (row.row_count, row.previous_count) == (len(current), len(previous))
        assert row.mean_change == pytest.approx(
            current.mean() - previous.mean(), abs=1e-9
        )
        assert row.ks_distance == pytest.approx(
            abs(current_cdf - previous_cdf).max(), abs=0.003
        )


def test_ridge_fit_matches_augmented_least_squares(spark, small_dir, matrix):
    _, features, targets = matrix
    means = features.mean(axis=0)
    stddevs = features.std(axis=0)
    standardized = (features - means) / stddevs
    centred_targets = targets - targets.mean()
    penalty_rows = np.sqrt(0.01 * len(targets)) * np.eye(len(FEATURES))
    coefficients, *_ = np.linalg.lstsq(
        np.vstack([standardized, penalty_rows]),
        np.append(centred_targets, np.zeros(len(FEATURES))),
    )
    rmse = np.sqrt(np.mean((standardized @ coefficients - centred_targets) ** 2))
    expected = [
        (*term, rmse)
        for term in zip(FEATURES, coefficients, means, stddevs, strict=True)
    ]
    expected.append(("intercept", targets.mean(), None, None, rmse))
    assert_same_rows(queries.linear_run_value_model(spark, small_dir), expected)


def test_constant_feature_has_zero_coefficient_and_null_correlation(rows):
    constant_feature_df = rows.test.withColumn("z0", lit(6.1))
    term_df = (
        fit_ridge_regression(constant_feature_df).filter("term = 'z0'").drop("rmse")
    )
    assert collect_sorted_rows(term_df) == [("z0", 0.0, 6.1, 0.0)]
    correlations_df = compute_correlations(constant_feature_df).filter(
        "'z0' IN (variable_a, variable_b)"
    )
    assert collect_sorted_rows(correlations_df.select("covariance", "correlation")) == [
        (0.0, None)
    ] * len(FEATURES)
