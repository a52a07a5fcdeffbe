import math
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import corr

from moundline.models.evaluation import (
    compute_calibration,
    grades,
    with_permuted_features,
)
from moundline.operators.frames import create_literal_df
from moundline.pitching.features import FEATURES
from tests.support.compare import assert_same_rows


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("distinct", "copies"), [(3, 1), (203, 100)])
def test_deciles_are_exact_with_duplicate_rows(spark, distinct, copies):
    rng = random.Random(8)
    scored_rows = [
        (rng.randrange(20) / 10, pitch_id, rng.random()) for pitch_id in range(distinct)
    ]
    scored_rows += [scored_rows[0]] * copies
    deciles = defaultdict(list)
    for position, (prediction, _, target) in enumerate(sorted(scored_rows)):
        deciles[10 * position // len(scored_rows) + 1].append((prediction, target))
    expected = []
    for decile, pairs in deciles.items():
        predicted, actual = zip(*pairs, strict=True)
        prediction_stats = (min(predicted), max(predicted), fmean(predicted))
        rmse = math.dist(predicted, actual) / math.sqrt(len(pairs))
        expected.append((decile, len(pairs), *prediction_stats, fmean(actual), rmse))
    scored_df = create_literal_df(
        spark, scored_rows, "prediction double, pitch_id bigint, target double"
    )
    assert_same_rows(compute_calibration(scored_df), expected)


@pytest.mark.usefixtures("at_scale")
def test_feature_permutation_preserves_values_and_is_independent_of_partitioning(rows):
    permuted_df = with_permuted_features(rows.test)
    assert_same_rows(permuted_df.select("donor.*"), rows.test.select(*FEATURES))
    assert abs(permuted_df.agg(corr("az", "donor.az")).first()[0]) < 0.05
    repartitioned_df = with_permuted_features(rows.test.repartition(3))
    assert_same_rows(
        repartitioned_df.select("pitch_id", "donor.az"),
        permuted_df.select("pitch_id", "donor.az"),
    )
