import pytest
from pyspark.sql.functions import lit

from moundline.operators.frames import create_literal_df
from moundline.schemas import MESSAGE_SCHEMA
from moundline.sources.files import Folder
from moundline.sources.message_log import (
    BATCH_COLUMN,
    FolderLog,
    from_kafka,
    open_log,
    to_kafka,
)
from tests.support.builders import SENT_AT, make_messages
from tests.support.compare import collect_sorted_rows
from tests.support.faults import InjectedFault, fail_on_calls


@pytest.fixture
def log(spark, tmp_path):
    return open_log(spark, str(tmp_path / "log"))


def make_batch(spark, name, size):
    rows = ((f"{name}{i}".encode(), SENT_AT, name, 1) for i in range(size))
    schema = "msg_value binary, msg_timestamp timestamp, batch string, origin long"
    return create_literal_df(spark, rows, schema)


def test_new_log_is_empty(log):
    assert log.read("games").isEmpty()


def test_offsets_are_contiguous_per_topic_partition(spark, log):
    log.send("games", make_batch(spark, "a", 4))
    log.send("other", make_batch(spark, "b", 1))
    log.send("games", make_batch(spark, "c", 2))
    offsets_df = log.read("games").select("msg_partition", "msg_offset")
    assert collect_sorted_rows(offsets_df) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    other_topic_df = log.read("other").select("msg_offset", "msg_key", "msg_value")
    assert collect_sorted_rows(other_topic_df) == [(0, None, b"b0")]


def test_resending_a_batch_is_idempotent(spark, log):
    log.send("games", make_batch(spark, "a", 5))
    rows_before = collect_sorted_rows(log.read("games"))
    log.send("games", make_batch(spark, "a", 5))
    assert collect_sorted_rows(log.read("games")) == rows_before


def test_send_preserves_existing_messages_and_offsets(spark, log, tmp_path):
    make_messages(spark, *["old"] * 160).write.parquet(str(tmp_path / "log"))
    assert log.send("weekly_game_data", make_batch(spark, "a", 1)) == {"a": 1}
    offsets = log.read("weekly_game_data").select("msg_offset").collect()
    assert sorted(offset for (offset,) in offsets) == list(range(161))


def test_send_does_not_read_other_batches(spark, log, monkeypatch):
    log.send("games", make_batch(spark, "a", 2))
    with monkeypatch.context() as patch:
        read_calls = fail_on_calls(patch, FolderLog, "_read")
        log.send("games", make_batch(spark, "b", 2))
    assert not read_calls
    assert (
        log.read("games").select("msg_partition", "msg_offset").distinct().count() == 4
    )


def test_failed_send_is_not_visible_and_can_be_retried(spark, log, monkeypatch):
    fail_on_calls(monkeypatch, Folder, "move", 1)
    with pytest.raises(InjectedFault):
        log.send("games", make_batch(spark, "a", 2))
    assert log.read("games").isEmpty()
    log.send("games", make_batch(spark, "b", 1))
    assert log.send("games", make_batch(spark, "a", 2)) == {"a": 2}
    assert collect_sorted_rows(log.read("games").select("msg_value")) == [
        (b"a0",),
        (b"a1",),
        (b"b0",),
    ]


def test_kafka_log_reads_topic_from_earliest_offset(spark):
    options = open_log(spark, "kafka://one:9092,two:9092").reading_options("games")
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("games", "earliest")


def test_kafka_round_trip_preserves_value_and_batch(spark):
    broker_fields = {"key": None, "topic": "games", "partition": 2, "offset": 9}
    timestamp_fields = {"timestamp": SENT_AT, "timestampType": 0}
    kafka_df = to_kafka(make_batch(spark, "a", 1)).withColumns(
        {name: lit(value) for name, value in (broker_fields | timestamp_fields).items()}
    )
    received_df = from_kafka(kafka_df)
    assert received_df.columns == [*MESSAGE_SCHEMA.names, BATCH_COLUMN]
    assert collect_sorted_rows(
        received_df.select("msg_offset", "msg_value", BATCH_COLUMN)
    ) == [(9, b"a0", "a")]
