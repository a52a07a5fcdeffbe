"""Test publishing games from responses to the log and ingesting them by week. All data is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from moundline.functions.weeks import get_scheduled_weeks
from moundline.games.messages import GAME_TOPIC, extract_message_payloads
from moundline.plans import queries
from moundline.plans.backfill import catch_up
from moundline.plans.ingest import IngestReport, get_game_folders, ingest_week
from moundline.plans.publish import PublishReport, publish_week
from moundline.sources.dated_folders import DatePartitionedTable
from moundline.sources.message_log import open_log
from moundline.streaming.queries import stream_schedule_publish
from tests.support.builders import game, make_listing, make_messages, responses
from tests.support.compare import collect_sorted_rows, run_named_sql
from tests.support.faults import InjectedFault, fail_on_calls

RUN_DATE = "2024-07-08"


@pytest.fixture
def log(spark, tmp_path):
    return open_log(spark, str(tmp_path / "log"))


def normalize_json(payloads):
    """Return sorted, canonical JSON strings, preserving the difference between `12` and `12.0`."""
    return sorted(json.dumps(json.loads(text), sort_keys=True) for (text,) in payloads)


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (queries.weekly_schedule_publish, f"execution_date = DATE '{RUN_DATE}'"),
        (stream_schedule_publish, "sport_id = 1"),
    ],
)
def test_publishes_all_scheduled_games(spark, small_dir, query, condition):
    expected = run_named_sql(
        "game_objects", small_dir, "SELECT game FROM {} WHERE " + condition
    )
    published_df = query(spark, small_dir).select("payload")
    assert (
        normalize_json(collect_sorted_rows(published_df))
        == normalize_json(collect_sorted_rows(expected))
        != []
    )


def test_publish_preserves_payloads_and_reports_invalid_responses(spark, log):
    games = [
        game(),
        game(),
        game(12.0, note='é "\n', extra={"deep": [None, 2**70, 0.1]}),
        {},
    ]
    responses_df = responses(
        spark,
        make_listing(*games, "no game"),
        make_listing(game()) | {"http_status": 500},
        make_listing(game()) | {"end_date": date(2024, 7, 1)},
        {"body": "<html>"},
    )
    assert publish_week(responses_df, log, GAME_TOPIC, RUN_DATE) == PublishReport(
        4, 1, 1
    )
    published_df = extract_message_payloads(log.read(GAME_TOPIC)).select("payload")
    assert normalize_json(collect_sorted_rows(published_df)) == normalize_json(
        (json.dumps(obj),) for obj in games
    )


def test_publish_is_idempotent_unless_resend_is_set(spark, log):
    responses_df = responses(spark, make_listing(game()))
    message_counts = []
    for resend in (False, False, True):
        publish_week(responses_df, log, GAME_TOPIC, RUN_DATE, resend)
        message_counts.append(log.read(GAME_TOPIC).count())
    assert message_counts == [1, 1, 2]


def test_rerun_publishes_only_late_arriving_games_and_reports_total(spark, log):
    early = make_listing(game(1))
    late = make_listing(game(2), game(3))
    counts = []
    for listings in ([early], [early, late], [early, late]):
        report = publish_week(responses(spark, *listings), log, GAME_TOPIC, RUN_DATE)
        counts.append((report.games_sent, log.read(GAME_TOPIC).count()))
    assert counts == [(1, 1), (3, 3), (3, 3)]


def test_publish_preserves_arbitrary_precision_numbers_and_oversized_values(spark, log):
    values = [
        "0.12345678901234567890123",
        "1e400",
        "9" * 1200,
        '{"%s": 1}' % ("k" * 60_000),
        "0.1",
    ]
    games = ['{"gamePk": %d, "odd": %s}' % pair for pair in enumerate(values)]
    bodies = (
        {"body": '{"dates": [7, {"games": [null, %s]}]}' % text} for text in games
    )
    publish_week(responses(spark, *bodies), log, GAME_TOPIC, RUN_DATE)
    published = collect_sorted_rows(
        extract_message_payloads(log.read(GAME_TOPIC)).select("game_pk", "payload")
    )
    decode_lossless = json.JSONDecoder(parse_float=Decimal).decode
    assert [decode_lossless(text) for _, text in published] == list(
        map(decode_lossless, games)
    )


def test_ingest_filters_to_utc_week_and_is_idempotent(spark, log, tmp_path):
    in_window = [
        game(1, "2024-07-01T00:00:00Z"),
        *[game(2, "2024-07-07T23:59:59Z")] * 2,
    ]
    out_of_window = [game(3, "2024-06-30T23:59:59Z"), game(4, "2024-07-08T00:00:00Z")]
    make_messages(spark, *in_window, *out_of_window, "{", game(None)).write.parquet(
        str(tmp_path / "log")
    )
    for _ in range(2):
        assert ingest_week(log, GAME_TOPIC, RUN_DATE, str(tmp_path)) == IngestReport(
            3, 2, 2
        )
    ingest_week(log, GAME_TOPIC, "2024-07-15", str(tmp_path))
    stored_df = get_game_folders(spark, str(tmp_path)).read_date(
        date.fromisoformat(RUN_DATE)
    )
    assert collect_sorted_rows(stored_df.select("game_pk")) == [(1,), (2,), (2,)]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantined_df.select("msg_offset", "status")) == [
        (5, "corrupt"),
        (6, "no_key"),
    ]


def test_backfill_resumes_after_failure_and_excludes_late_messages(
    spark, log, tmp_path, monkeypatch
):
    sunday_night = game(2, "2024-07-08T01:00:00Z")
    late_game = game(3, "2024-07-02T18:00:00Z")
    second_week = make_listing(late_game, week_of=date(2024, 7, 8))
    responses_df = responses(
        spark, make_listing(game(1), game(1), sunday_night), second_week
    )

    def run_backfill():
        runs_df = catch_up(
            responses_df,
            log,
            GAME_TOPIC,
            RUN_DATE,
            "2024-07-22",
            str(tmp_path),
            weeks_per_step=1,
        )
        return collect_sorted_rows(runs_df.drop("window_start", "window_end"))

    write_calls = fail_on_calls(
        monkeypatch, DatePartitionedTable, "replace_dates", 2, after_work=True
    )
    with pytest.raises(InjectedFault):
        run_backfill()
    expected = {(date(2024, 7, 8), 3, 2, 1), (date(2024, 7, 15), 1, 1, 1)}
    assert (
        set(run_backfill())
        == set(run_backfill())
        == expected | {(date(2024, 7, 22), 0, 0, 0)}
    )
    assert len(write_calls) == 4
    assert log.read(GAME_TOPIC).count() == 4


def test_backfill_checkpoints_quarterly_by_default_and_writes_partition_per_run(
    spark, log, tmp_path, monkeypatch
):
    responses_df = responses(spark, make_listing(game()))
    date_range = (RUN_DATE, "2024-10-07")
    table = get_game_folders(spark, str(tmp_path))
    table.replace_date(date(2024, 7, 15), spark.range(3).toDF("game_pk"))
    write_calls = fail_on_calls(monkeypatch, DatePartitionedTable, "replace_dates", 2)
    with pytest.raises(InjectedFault):
        catch_up(responses_df, log, GAME_TOPIC, *date_range, str(tmp_path))
    assert (
        catch_up(responses_df, log, GAME_TOPIC, *date_range, str(tmp_path)).count()
        == 14
    )
    assert [len(days) for _, _, days in write_calls] == [13, 1, 1]
    row_counts = [
        table.read_date(week.execution_date).count()
        for week in get_scheduled_weeks(*date_range)
    ]
    assert row_counts == [1] + [0] * 13
