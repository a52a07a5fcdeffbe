import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from moundline.games.messages import GAME_TOPIC
from moundline.plans.merges import FeatureTable, GamesTable, PitchTable, apply_revisions
from moundline.sources.tables import read_pitches, read_table
from tests.support.builders import make_pitches, make_revisions
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.faults import InjectedFault, fail_on_calls


def make_out_of_order_loads(df, column):
    """Split rows into three batches by hash, ignoring time order, and repeat the first batch."""
    return [
        df.filter(pmod(F.hash(column), lit(3)) == bucket) for bucket in (2, 0, 1, 2)
    ]


def test_game_merge_is_independent_of_message_batching(spark, skewed_dir, tmp_path):
    table = GamesTable(spark, str(tmp_path))
    for batch_df in make_out_of_order_loads(
        read_table(spark, skewed_dir, "game_messages"), "msg_offset"
    ):
        table.merge(batch_df, GAME_TOPIC)
    assert_matches_sql(table.read(), "games_upsert", skewed_dir)


def test_pitch_merge_is_independent_of_revision_batching(spark, skewed_dir, tmp_path):
    table = PitchTable(spark, str(tmp_path))
    table.add(read_pitches(spark, skewed_dir))
    for batch_df in make_out_of_order_loads(
        read_table(spark, skewed_dir, "pitch_revisions"), "revision_id"
    ):
        table.merge(batch_df)
    assert_matches_sql(table.read(), "pitch_revisions_merge", skewed_dir)


def test_only_newer_revision_restores_withdrawn_pitch(spark, tmp_path):
    table = PitchTable(spark, str(tmp_path))
    snapshots = []
    table.add(make_pitches(spark, {}))
    for revision_id in (2, 1, 3):
        revision = {
            "pitch_id": 1,
            "revision_id": revision_id,
            "withdrawn": revision_id == 2,
        }
        table.merge(make_revisions(spark, revision))
        snapshots.append(collect_sorted_rows(table.read().select("revision_id")))
    assert snapshots == [[], [], [(3,)]]


def test_reassigned_pitch_refreshes_only_affected_pitchers_after_failure(
    spark, tmp_path, monkeypatch
):
    speeds = [(None, 90.0), (None, 99.0), (7, 91.0), (8, 80.0)]
    pitches_df = make_pitches(
        spark, *({"pitcher_id": p, "start_speed": speed} for p, speed in speeds)
    )
    revisions_df = make_revisions(
        spark, {"revision_id": 1, "pitch_id": 2, "pitcher_id": 7}
    )
    fail_on_calls(monkeypatch, FeatureTable, "refresh", 2)
    with pytest.raises(InjectedFault):
        apply_revisions(pitches_df, revisions_df, str(tmp_path))

    features_df = apply_revisions(pitches_df, revisions_df, str(tmp_path)).read()
    baselines_df = features_df.select("pitch_id", "avg_fastball_speed")
    assert collect_sorted_rows(baselines_df) == [
        (1, 90.0),
        (2, 93.0),
        (3, 93.0),
        (4, 80.0),
    ]
    (changes_path,) = tmp_path.glob("features/*-changes-*")
    assert collect_sorted_rows(
        spark.read.parquet(str(changes_path)).select("pitch_id")
    ) == [(1,), (2,), (3,)]


def test_incremental_run_adds_pitches_without_rewriting_unaffected_files(
    spark, tmp_path
):
    initial_rows = [{"pitcher_id": 7, "start_speed": 90.0}, {"pitcher_id": 8}]
    withdrawal_df = make_revisions(
        spark, {"revision_id": 1, "pitch_id": 4, "withdrawn": True}
    )
    before_df = apply_revisions(
        make_pitches(spark, *initial_rows), withdrawal_df, str(tmp_path)
    ).read()
    updated_df = make_pitches(
        spark, *initial_rows, {"pitcher_id": 7, "start_speed": 94.0}, {"pitcher_id": 7}
    )
    after_df = apply_revisions(updated_df, make_revisions(spark), str(tmp_path)).read()
    baselines_df = after_df.select("pitch_id", "avg_fastball_speed")
    assert collect_sorted_rows(baselines_df) == [(1, 92.0), (2, 95.0), (3, 92.0)]
    unchanged_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert collect_sorted_rows(
        spark.read.parquet(*unchanged_files).select("pitcher_id")
    ) == [(8,)]
