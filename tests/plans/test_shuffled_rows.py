"""Test how much data jobs shuffle when applying a few changes. The pitches are synthetic."""

import pytest
from pyspark.sql.functions import lit, rand, xxhash64
from moundline.plans.merges import FeatureTable, PitchTable
from moundline.plans.pitching_data import PitchingData
from moundline.schemas import MEASURES
from moundline.session import TABLE_PARTS_KEY
from tests.support import builders
from tests.support.spark import settings, measure_shuffle_bytes


@pytest.fixture(scope="module")
def pitches(spark):
    measures = {name: 1 + rand(seed) for seed, name in enumerate(MEASURES)}
    ids_df = spark.range(20_000).toDF("pitch_id")
    df = ids_df.crossJoin(
        builders.make_pitches(spark, {"play_description": "Ball"}).drop("pitch_id")
    )
    return df.withColumns(measures | {"spin_rate": lit(2200.0)}).checkpoint()


@pytest.fixture(scope="module")
def revision(spark):
    return builders.make_revisions(spark, {"revision_id": 1, "pitch_id": 2})


@pytest.fixture(scope="module")
def times_shuffled(spark, pitches):
    """A function that measures a job's shuffle bytes relative to one full shuffle of the pitches."""
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, pitches.repartition("pitch_id").checkpoint
    )
    return lambda job: measure_shuffle_bytes(spark, job) / full_shuffle_bytes


def test_refresh_shuffles_features_once(
    spark, pitches, revision, times_shuffled, tmp_path
):
    table = PitchTable(spark, f"{tmp_path}/p")
    features = FeatureTable(spark, f"{tmp_path}/f")
    table.add(pitches)
    initial_shuffle_ratio = times_shuffled(lambda: features.refresh(table))
    table.merge(revision)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert (
            times_shuffled(lambda: features.refresh(table))
            < 1.3 * initial_shuffle_ratio
        )


def test_initial_upsert_shuffles_measures_once(
    spark, pitches, times_shuffled, tmp_path
):
    target = PitchingData(spark, str(tmp_path))
    lookup_df = builders.run_values(spark, ball=0.1)
    assert times_shuffled(lambda: target.upsert(pitches, lookup_df, load_no=1)) < 1.4


def test_merge_does_not_shuffle_unrevised_pitches(
    spark, pitches, revision, times_shuffled, tmp_path
):
    table = PitchTable(spark, str(tmp_path))
    assert times_shuffled(lambda: table.add(pitches)) < 1.5
    assert times_shuffled(lambda: table.merge(revision)) < 0.5


def test_clustered_initial_load_is_not_repartitioned(
    spark, pitches, times_shuffled, tmp_path
):
    table = PitchTable(spark, str(tmp_path))
    assert times_shuffled(lambda: table.add(pitches)) < 0.5
    assert table.read().count() == pitches.count()


def test_unclustered_initial_load_is_repartitioned_to_limit_file_count(
    spark, pitches, tmp_path
):
    with settings(spark, {TABLE_PARTS_KEY: "40"}):
        table = PitchTable(spark, str(tmp_path))
        table.add(pitches.withColumn("pitch_id", xxhash64("pitch_id")))
    assert len(table.read().inputFiles()) == 40
    assert table.read().count() == pitches.count()
