"""The message log, backed by a Kafka cluster or by a Parquet folder that emulates one.

Messages are sent in named batches, and each has an `origin`: the id of its source response. The
batch name is stored with each message so that consumers can identify the run that sent it.
"""

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType

from moundline.operators.frames import create_empty_df, number_rows
from moundline.schemas import MESSAGE_SCHEMA
from moundline.sources.files import Folder, find_last_used_number
from moundline.sources.tables import stream_parquet

BATCH_COLUMN = "batch"
ORIGIN_COLUMN = "origin"

_KAFKA_SCHEME = "kafka://"
_STORED_MESSAGE_SCHEMA = StructType(
    [
        *MESSAGE_SCHEMA,
        StructField(BATCH_COLUMN, StringType()),
        StructField(ORIGIN_COLUMN, LongType()),
    ]
)
_TIMESTAMP_TYPE_CREATE_TIME = 0
_END_OFFSETS_FILE = "_ends.json"


class MessageLog(Protocol):
    """The interface that jobs use to read and send messages."""

    def read(self, topic: str) -> DataFrame:
        """Read all messages of a topic, earliest to latest, with their `batch` if present."""

    def read_stream(self, topic: str) -> DataFrame:
        """Read a topic as a stream, starting from the earliest message."""

    def send(self, topic: str, messages: DataFrame) -> dict[str, int]:
        """Write rows of `msg_value`, `msg_timestamp`, `batch` and `origin` as keyless messages.

        Blocks until they are stored, then returns the number of accepted messages per batch.
        """


def open_log(spark: SparkSession, location: str) -> MessageLog:
    """Open a Kafka log for `kafka://host:port[,host:port]`, or a folder log for any other path."""
    if location.startswith(_KAFKA_SCHEME):
        return KafkaLog(spark, location.removeprefix(_KAFKA_SCHEME))
    return FolderLog(spark, location)


class FolderLog:
    """An append-only, folder-backed log that supports one producer at a time.

    The log consists of all Parquet files under the folder, including any that predate the first
    send. Each send is staged with its end offsets, then moved into place atomically. Sends are
    idempotent per batch and origin, so a retry neither loses nor duplicates messages, and a rerun
    adds only the messages of late-arriving responses.
    """

    def __init__(self, spark: SparkSession, path: str, num_partitions: int = 3) -> None:
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._partitions = num_partitions

    def read_all(self) -> DataFrame:
        """Read the messages of all topics."""
        paths = [self._path] if self._folder.exists() else []
        return self._read(*paths).drop(ORIGIN_COLUMN)

    def read(self, topic: str) -> DataFrame:
        """Read all messages of a topic, with their `batch` if present."""
        return self.read_all().filter(col("topic") == topic)

    def read_stream(self, topic: str) -> DataFrame:
        """Read a topic as a stream, starting from the earliest message."""
        return stream_parquet(self._spark, self._path, MESSAGE_SCHEMA).filter(
            col("topic") == topic
        )

    def send(self, topic: str, messages: DataFrame) -> dict[str, int]:
        """Append new messages round-robin, deduplicating only against their batches' prior sends."""
        input_counts = _count_by_batch(messages)
        last_send = find_last_used_number(lambda n: self._send(n).exists())
        marker_folders = [
            self._folder.child(f"_batches/{batch}") for batch in input_counts
        ]
        # A marker is written before its send, so it may refer to a failed one whose number was reused.
        marked_sends = {
            int(number) for folder in marker_folders for number in folder.names()
        }
        previous_paths = [
            f"{self._path}/{_send_folder_name(number)}"
            for number in marked_sends
            if number <= last_send
        ]
        existing_counts, new_counts = {}, input_counts
        if previous_paths:
            in_input_batches = (col("topic") == topic) & col(BATCH_COLUMN).isin(
                *input_counts
            )
            existing = (
                self._read(*previous_paths)
                .filter(in_input_batches)
                .select(BATCH_COLUMN, ORIGIN_COLUMN)
            )
            messages = messages.join(
                existing.distinct(), [BATCH_COLUMN, ORIGIN_COLUMN], "left_anti"
            )
            existing_counts, new_counts = _count_by_batch(existing), _count_by_batch(
                messages
            )
        if new_counts:
            for folder in marker_folders:
                folder.mark(str(last_send + 1))
            self._append(topic, messages, sum(new_counts.values()), last_send)
        return {
            batch: existing_counts.get(batch, 0) + new_counts.get(batch, 0)
            for batch in input_counts
        }

    def _append(
        self, topic: str, messages: DataFrame, message_count: int, last_send: int
    ) -> None:
        end_offsets = (
            self._send(last_send).read_json(_END_OFFSETS_FILE)
            if last_send
            else self._scanned_ends()
        )
        start_offsets = [
            end_offsets.get(topic, {}).get(str(partition_id), 0)
            for partition_id in range(self._partitions)
        ]
        partition = (col("number") % self._partitions).cast("int")
        records = number_rows(messages, "number").withColumns(
            {
                "msg_offset": lit(start_offsets)[partition]
                + expr(f"number div {self._partitions}"),
                "msg_partition": partition,
                "topic": lit(topic),
                "msg_key": lit(None).cast("binary"),
                "timestamp_type": lit(_TIMESTAMP_TYPE_CREATE_TIME),
            }
        )
        for partition_id, start_offset in enumerate(start_offsets):
            assigned_count = len(range(partition_id, message_count, self._partitions))
            end_offsets.setdefault(topic, {})[str(partition_id)] = (
                start_offset + assigned_count
            )
        staging_dir = f"_unfinished/{uuid.uuid4().hex}"
        records.select(*_STORED_MESSAGE_SCHEMA.names).write.parquet(
            f"{self._path}/{staging_dir}"
        )
        self._folder.child(staging_dir).write_json(_END_OFFSETS_FILE, end_offsets)
        self._folder.move(staging_dir, _send_folder_name(last_send + 1))

    def _scanned_ends(self) -> dict[str, dict[str, int]]:
        """Compute the next offset per topic and partition from messages predating the first send."""
        end_offsets = {}
        max_offsets = (
            self.read_all().groupBy("topic", "msg_partition").agg(F.max("msg_offset"))
        )
        for topic, partition, offset in max_offsets.collect():
            end_offsets.setdefault(topic, {})[str(partition)] = offset + 1
        return end_offsets

    def _send(self, number: int) -> Folder:
        return self._folder.child(_send_folder_name(number))

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, _STORED_MESSAGE_SCHEMA)
        return (
            self._spark.read.schema(_STORED_MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def _send_folder_name(number: int) -> str:
    """Return a Hive-style partition name, so that plain Parquet readers also discover the folder."""
    return f"send={number:09d}"


def _count_by_batch(messages: DataFrame) -> dict[str, int]:
    return dict(messages.groupBy(BATCH_COLUMN).count().collect())


class KafkaLog:
    """A Kafka-backed log, accessed through Spark's `spark-sql-kafka` connector.

    The connector provides at-least-once delivery, so a retry may produce duplicate messages.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str) -> None:
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def read(self, topic: str) -> DataFrame:
        """Read all messages of a topic, earliest to latest, with their `batch` if present."""
        options = self.reading_options(topic) | {"endingOffsets": "latest"}
        return from_kafka(self._spark.read.format("kafka").options(**options).load())

    def read_stream(self, topic: str) -> DataFrame:
        """Read a topic as a stream, starting from the earliest message."""
        reader = self._spark.readStream.format("kafka").options(
            **self.reading_options(topic)
        )
        return from_kafka(reader.load()).drop(BATCH_COLUMN)

    def send(self, topic: str, messages: DataFrame) -> dict[str, int]:
        """Send the messages and return once all replicas have acknowledged them."""
        options = self._connection | {"topic": topic, "kafka.acks": "all"}
        to_kafka(messages).write.format("kafka").options(**options).save()
        return _count_by_batch(messages)

    def reading_options(self, topic: str) -> dict[str, str]:
        """Return the connector options for reading a topic from the earliest offset."""
        topic_options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return self._connection | topic_options


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the Kafka sink schema, with the batch name as a header."""
    header = struct(
        lit(BATCH_COLUMN).alias("key"), col(BATCH_COLUMN).cast("binary").alias("value")
    )
    return messages.select(
        col("msg_value").alias("value"), array(header).alias("headers")
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the library's message schema."""
    batch_header = get(
        F.filter("headers", lambda header: header["key"] == BATCH_COLUMN), 0
    )
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_timestamp"),
        col("timestampType").alias("timestamp_type"),
        batch_header["value"].cast("string").alias(BATCH_COLUMN),
    )
