"""Streaming jobs for schedule responses and game messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    floor,
    lag,
    lit,
    octet_length,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from moundline.functions.weeks import get_execution_date, to_utc_date
from moundline.games.messages import (
    GAME_COLUMNS,
    LISTING_COLUMNS,
    MESSAGE_ORDER,
    is_valid_message,
    extract_message_payloads,
    parse_messages,
    get_valid_messages,
)
from moundline.games.schedule import is_top_level
from moundline.operators.frames import latest_struct
from moundline.operators.materialize import materialize
from moundline.operators.skew import null_safe_join
from moundline.plans.ingest import get_game_folders, get_invalid_messages
from moundline.plans.publish import publish
from moundline.sources.dated_folders import EXECUTION_DATE
from moundline.sources.message_log import MessageLog
from moundline.sources.stored_table import (
    KeyedTable,
    StoredTable,
    id_range_partition_expr,
)
from moundline.streaming.runner import StreamJob, get_load_name, build_upsert_job

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_PARTITION = 90 * 24 * 3600


def build_schedule_publish_job(
    responses: DataFrame, log: MessageLog, topic: str, output_path: str
) -> StreamJob:
    """Build a job that publishes games from top-level responses, quarantining invalid responses."""
    spark = responses.sparkSession
    quarantine = StoredTable(spark, f"{output_path}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stable across restarts, so a replayed micro-batch gets the same batch name.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        published = publish(
            batch_df, log, topic, lit(f"{topic}.stream-{query_id}-{batch_id}")
        )
        invalid_responses = published.responses.frame.filter(
            col("problem").isNotNull()
        ).drop("games")
        quarantine.append(invalid_responses, get_load_name(batch_id))

    def read_result() -> DataFrame:
        return extract_message_payloads(log.read(topic), topic)

    return StreamJob(
        responses.filter(is_top_level()), write_batch, read_result, output_path
    )


def build_listing_ingest_job(
    messages: DataFrame, topic: str, output_path: str
) -> StreamJob:
    """Build a job that appends new listings to weekly partitions and quarantines invalid messages.

    Listings are deduplicated against the output, where a duplicate can only be in the same week's
    partition. This avoids unbounded streaming state and makes micro-batch replays idempotent.
    """
    spark = messages.sparkSession
    folders = get_game_folders(spark, output_path)
    quarantine = StoredTable(spark, f"{output_path}/quarantine")
    parsed = parse_messages(messages, topic).select(
        *LISTING_COLUMNS,
        get_execution_date(to_utc_date("game_time")).alias(EXECUTION_DATE),
        *MESSAGE_ORDER,
        "status",
        when(~is_valid_message(), col("msg_value")).alias("msg_value"),
    )
    schema = parsed.select(*LISTING_COLUMNS, EXECUTION_DATE).schema
    week = unix_date(EXECUTION_DATE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch_df, weeks=collect_set(week))
        quarantine.append(get_invalid_messages(incoming.frame), get_load_name(batch_id))
        existing = folders.read(schema).filter(week.isin(incoming.figures["weeks"]))
        listings = (
            incoming.frame.filter(is_valid_message()).select(*schema.names).distinct()
        )
        folders.append(null_safe_join(listings, existing, LISTING_COLUMNS, "left_anti"))

    return StreamJob(parsed, write_batch, lambda: folders.read(schema), output_path)


def build_current_games_job(
    messages: DataFrame, topic: str, output_path: str
) -> StreamJob:
    """Build a job that upserts each game's latest message, first-seen time and message count."""
    games = (
        get_valid_messages(messages, topic)
        .groupBy("game_pk")
        .agg(
            latest_struct(MESSAGE_ORDER, [*GAME_COLUMNS[1:], "msg_timestamp"]).alias(
                "newest"
            ),
            F.min("msg_timestamp").alias("first_seen"),
            count("*").alias("message_count"),
        )
        .select("game_pk", "newest.*", "first_seen", "message_count")
    )
    spark = messages.sparkSession
    table = KeyedTable(
        spark,
        f"{output_path}/games",
        ["game_pk"],
        id_range_partition_expr(spark, "game_pk"),
    )
    return build_upsert_job(games, table, output_path)


def build_message_bursts_job(
    messages: DataFrame, output_path: str, gap_seconds: int = 60
) -> StreamJob:
    """Build a job that sessionizes each partition's messages into bursts over `gap_seconds` apart.

    A session window would send a whole partition to one task and cannot reopen a burst for a late
    message. Instead, the stream aggregates into tumbling windows (slots) of `gap_seconds`, which
    cannot span two bursts, and adjacent slots are merged into bursts when the result is read.
    """
    partition_keys = ["topic", "msg_partition"]
    table_partition_expr = f"slot * {gap_seconds} div {_SECONDS_PER_PARTITION}"
    table = KeyedTable(
        messages.sparkSession,
        f"{output_path}/slots",
        [*partition_keys, "slot"],
        table_partition_expr,
    )
    slot = floor(unix_seconds("msg_timestamp") / gap_seconds).alias("slot")
    slots = messages.groupBy(*partition_keys, slot).agg(
        F.min("msg_timestamp").alias("first_sent"),
        F.max("msg_timestamp").alias("last_sent"),
        count("*").alias("message_count"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
    )

    def read_bursts() -> DataFrame:
        # This window processes one row per time slot, regardless of message volume.
        slot_window = Window.partitionBy(*partition_keys).orderBy("slot")
        gap_micros = unix_micros("first_sent") - unix_micros(
            lag("last_sent").over(slot_window)
        )
        return (
            table.read()
            .withColumn("starts", gap_micros > gap_seconds * _MICROS_PER_SECOND)
            .withColumn("burst", count_if("starts").over(slot_window))
            .groupBy(*partition_keys, "burst")
            .agg(
                F.min("first_sent").alias("burst_start"),
                F.max("last_sent").alias("burst_end"),
                F.sum("message_count").alias("message_count"),
                F.sum("value_bytes").alias("value_bytes"),
            )
            .drop("burst")
        )

    return replace(build_upsert_job(slots, table, output_path), result=read_bursts)
