import math

import pytest
from pyspark.sql.functions import avg, col, count

from moundline.models.dataset import assign_pitch_splits
from moundline.models.queries import train_test_split
from moundline.sources.tables import read_pitches_and_run_values
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_named_sql


def test_assigns_each_usable_pitch_to_one_split(spark, skewed_dir):
    count_sql = "SELECT pitch_id, count(*) FROM {} GROUP BY 1"
    expected_counts = run_named_sql("feature_matrix", skewed_dir, count_sql)
    assert_same_rows(train_test_split(spark, skewed_dir).drop("side"), expected_counts)


def test_train_fraction_is_80_percent_overall_and_per_season_and_type(rows):
    train_fraction = avg((col("side") == "train").cast("int"))
    group_stats_df = (
        rows.frame.distinct().cube("year", "pitch_type").agg(count("*"), train_fraction)
    )
    for *_, row_count, fraction in group_stats_df.collect():
        assert row_count < 100 or fraction == pytest.approx(
            0.8, abs=2 / math.sqrt(row_count)
        )


def test_split_depends_on_seed_but_not_partitioning(spark, tiny_dir):
    pitches, run_values = read_pitches_and_run_values(spark, tiny_dir)
    split = collect_sorted_rows(assign_pitch_splits(pitches, run_values))
    assert (
        collect_sorted_rows(assign_pitch_splits(pitches.repartition(5), run_values))
        == split
    )
    assert (
        collect_sorted_rows(assign_pitch_splits(pitches, run_values, seed=7)) != split
    )


def test_rejected_rows_are_counted(rows, matrix):
    usable_count = len(matrix[0])
    assert rows.train_rows + rows.test_rows == usable_count
    assert rows.rejected == rows.pitches_read - usable_count > 0
