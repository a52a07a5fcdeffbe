"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

import random
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moundline.games.messages import GAME_TOPIC
from moundline.sources.message_log import open_log
from moundline.sources.tables import read_table, stream_table, get_table_path
from moundline.streaming import games, pitch_game_join, pitches, queries
from moundline.streaming.pitch_game_join import pitch_game_matches
from tests.support import builders
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    collect_sorted_rows,
)
from tests.support.faults import InjectedFault, fail_on_calls

NUM_DELIVERIES = 3
STREAMED_TABLES = ("pitches", "game_messages", "schedule_responses")

# Job factories. Each takes a function that streams a table, the run values, and an output path.
JOBS = {
    "stream_game_ingest": lambda read_stream, _, output: games.build_listing_ingest_job(
        read_stream("game_messages"), GAME_TOPIC, output
    ),
    "stream_games_current": lambda read_stream, _, output: games.build_current_games_job(
        read_stream("game_messages"), GAME_TOPIC, output
    ),
    "stream_publish_bursts": lambda read_stream, _, output: games.build_message_bursts_job(
        read_stream("game_messages"), output
    ),
    "stream_weekly_run_values": lambda read_stream, run_values, output: pitches.build_weekly_run_values_job(
        read_stream("pitches"), run_values, output
    ),
    "stream_fastball_baselines": lambda read_stream, _, output: pitches.build_running_baselines_job(
        read_stream("pitches"), output
    ),
    "stream_pitch_game_join": lambda read_stream, _, output: pitch_game_matches(
        read_stream("pitches"), read_stream("game_messages"), GAME_TOPIC, output
    ),
}


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


def write_delivery(source_dir, landing_dir, delivery_index):
    """Write one random slice of each table to the landing directory, ignoring event time."""
    for name in STREAMED_TABLES:
        table = pq.read_table(get_table_path(source_dir, name))
        indices = random.Random(9).sample(range(len(table)), len(table))
        table_dir = Path(get_table_path(landing_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(indices[delivery_index::NUM_DELIVERIES]),
            table_dir / f"{delivery_index}.parquet",
        )


def crash_before_commit(job):
    """Fail the stream after a micro-batch is written but before it is committed."""

    def store_and_crash(batch_df, batch_id):
        job.store(batch_df, batch_id)
        raise InjectedFault("the stream was made to fail")

    with pytest.raises(StreamingQueryException, match="made to fail"):
        replace(job, store=store_and_crash).run()


def run_with_restarts(build_job, source_dir, landing_dir):
    """Return the job's result after a successful run, a crash, and a restart with new data."""
    write_delivery(source_dir, landing_dir, 0)
    build_job().run()
    write_delivery(source_dir, landing_dir, 1)
    crash_before_commit(build_job())
    write_delivery(source_dir, landing_dir, 2)
    return build_job().catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_data_and_crashes_do_not_change_result(
    spark, skewed_dir, landing, tmp_path, name
):
    inputs = (
        partial(stream_table, spark, landing),
        read_table(spark, skewed_dir, "run_values"),
    )
    build_job = partial(JOBS[name], *inputs, str(tmp_path / "output"))
    assert_matches_sql(
        run_with_restarts(build_job, skewed_dir, landing), name, skewed_dir
    )


def test_restarted_publisher_sends_and_quarantines_exactly_once(
    spark, tiny_dir, landing, tmp_path
):
    def build_job():
        responses_df = stream_table(spark, landing, "schedule_responses")
        log = open_log(spark, str(tmp_path / "log"))
        return games.build_schedule_publish_job(
            responses_df, log, GAME_TOPIC, str(tmp_path)
        )

    sent_df = run_with_restarts(build_job, tiny_dir, landing)
    assert_same_rows(
        sent_df.drop("topic"), queries.stream_schedule_publish(spark, tiny_dir)
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "0*"))
    assert (
        quarantined_df.count()
        == quarantined_df.select("response_id").distinct().count()
        > 0
    )


def test_burst_ends_only_when_gap_exceeds_one_minute(spark, landing):
    seconds = (0, 60, 120, 120, 180.000001)
    timestamps = [builders.SENT_AT + timedelta(seconds=second) for second in seconds]
    messages_df = builders.make_messages(
        spark, *[None] * len(timestamps), msg_timestamp=timestamps
    )
    messages_df.write.parquet(get_table_path(landing, "game_messages"))
    bursts_df = queries.stream_publish_bursts(spark, landing)
    assert collect_column(bursts_df, "message_count", "burst_start") == [4, 1]


def test_join_matches_pitches_within_eight_days_of_message_inclusive(spark, landing):
    max_gap = timedelta(days=8)
    over_max = max_gap + timedelta(microseconds=1)
    pitch_rows = (
        {"loaded_at": builders.SENT_AT + gap}
        for gap in (-over_max, -max_gap, max_gap, over_max)
    )
    builders.make_pitches(spark, *pitch_rows).write.parquet(
        get_table_path(landing, "pitches")
    )
    builders.make_messages(spark, builders.game()).write.parquet(
        get_table_path(landing, "game_messages")
    )
    matches_df = queries.stream_pitch_game_join(spark, landing)
    assert collect_sorted_rows(matches_df.select("pitch_id")) == [(2,), (3,)]


def append_to_landing(df, landing_dir, table_name="pitches"):
    df.write.mode("append").parquet(get_table_path(landing_dir, table_name))


def test_new_pitch_rewrites_only_totals_for_its_week(spark, landing, tmp_path):
    def ingest_and_list_files(*rows):
        append_to_landing(builders.make_pitches(spark, *rows), landing)
        stream_df = stream_table(spark, landing, "pitches")
        lookup_df = builders.run_values(spark, ball=1.0)
        return set(
            pitches.build_weekly_run_values_job(stream_df, lookup_df, str(tmp_path))
            .catch_up()
            .inputFiles()
        )

    files_before = ingest_and_list_files(
        {}, {"game_date": date(2024, 8, 1)}, {"game_date": date(2024, 9, 1)}
    )
    files_after = ingest_and_list_files({"pitch_id": 9})
    assert (len(files_before & files_after), len(files_after - files_before)) == (2, 1)


def test_single_pitch_batch_joins_only_against_its_game(
    spark, landing, tmp_path, monkeypatch
):
    def run_join_job():
        streams = (
            stream_table(spark, landing, name) for name in ("pitches", "game_messages")
        )
        return pitch_game_matches(*streams, GAME_TOPIC, str(tmp_path)).catch_up()

    append_to_landing(
        builders.make_messages(spark, *map(builders.game, range(5))),
        landing,
        "game_messages",
    )
    append_to_landing(
        builders.make_pitches(spark, *({"game_pk": game_pk} for game_pk in range(5))),
        landing,
    )
    run_join_job()
    append_to_landing(
        builders.make_pitches(spark, {"pitch_id": 9, "game_pk": 2}), landing
    )
    join_calls = fail_on_calls(monkeypatch, pitch_game_join, "attach")
    assert run_join_job().count() == 6
    ((pitches_df, game_lookup, _, _),) = (
        call for call in join_calls if call[3] == "inner"
    )
    assert collect_sorted_rows(pitches_df.select("pitch_id")) == [(9,)]
    assert collect_sorted_rows(game_lookup.frame.select("game_pk")) == [(2,)]
