"""Test calibration against a global sort of all rows, using synthetic predictions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, floor, row_number

from moundline.models.evaluation import compute_calibration
from tests.support.compare import assert_same_rows
from tests.support.spark import measure_shuffle_bytes


def make_predictions(spark, num_rows, prediction_expr):
    columns = (
        "id AS pitch_id",
        f"double({prediction_expr}) AS prediction",
        "randn(1) AS target",
    )
    return spark.range(num_rows, numPartitions=2).selectExpr(*columns).checkpoint()


@pytest.mark.parametrize(
    "prediction", ["exp(2 * randn(2))", "id % 7", "1", "if(id % 4 = 0, NULL, rand(2))"]
)
def test_deciles_match_global_ranking(spark, prediction):
    unique_df = make_predictions(spark, 5_003, prediction)
    predictions_df = unique_df.union(unique_df.filter("pitch_id % 3 = 0"))
    position = row_number().over(Window.orderBy("prediction", "pitch_id")) - 1
    ranked_df = predictions_df.withColumn(
        "decile", (floor(10 * position / predictions_df.count()) + 1).cast("int")
    )
    expected_df = ranked_df.groupBy("decile").agg(
        count("*").alias("row_count"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        (F.sum("prediction") / count("*")).alias("mean_prediction"),
        avg("target").alias("mean_target"),
        expr("sqrt(sum(pow(prediction - target, 2)) / count(*))").alias("rmse"),
    )
    assert_same_rows(compute_calibration(predictions_df), expected_df)


def test_rows_far_from_decile_boundaries_are_not_shuffled(spark):
    predictions_df = make_predictions(spark, 300_000, "randn(2)")
    assert (
        measure_shuffle_bytes(
            spark, lambda: compute_calibration(predictions_df).collect()
        )
        < 300_000 * 4
    )
