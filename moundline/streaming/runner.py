"""Helpers for running streaming queries and deduplicating streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from moundline.sources.stored_table import KeyedTable

# Default to on-disk RocksDB state with changelog checkpointing. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the output.

    The checkpoint is stored under `output_path` so it cannot be accidentally separated from the data.
    """

    stream: DataFrame
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_path: str
    output_mode: str = "append"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Without an interval like `5 minutes`, process available data and stop."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        writer = (
            self.stream.writeStream.foreachBatch(self.store)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_path}/_progress")
            .trigger(**trigger)
        )
        conf = self.stream.sparkSession.conf
        unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def run(self, trigger_interval: str | None = None) -> None:
        """Start the query and block until it terminates, raising if it fails."""
        self.start(trigger_interval).awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run and return the cumulative result."""
        self.run()
        return self.result()


def build_upsert_job(
    aggregated_df: DataFrame, table: KeyedTable, output_path: str
) -> StreamJob:
    """Build a job that upserts the updated groups of a streaming aggregation into a table."""
    return StreamJob(
        aggregated_df,
        lambda batch_df, _: table.merge(batch_df),
        table.read,
        output_path,
        "update",
    )


def get_load_name(batch_id: int) -> str:
    """Return the load name that a table uses to detect a replayed micro-batch."""
    return f"batch{batch_id}"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new only if it was first and last seen in the same micro-batch.
    """
    flagged_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")
