"""Checks on the way of a game from the schedule service into the message log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    schema_of_variant,
    sha2,
    try_variant_get,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType

from moundline.functions.json_text import iter_field_types
from moundline.functions.json_values import (
    REPARSED_COL,
    apply_sparse_udf,
    is_integer,
    with_json_object,
)
from moundline.functions.weeks import Week
from moundline.games.messages import flatten_schema, parse_messages, with_game_json
from moundline.games.schedule import (
    game_count,
    is_top_level,
    parse_listed_games,
    filter_responses_by_weeks,
    with_document,
)
from moundline.operators.frames import create_literal_df
from moundline.operators.ordered import OrderedGroups, preceding_max

_MICROS_PER_SECOND = 1_000_000


def summarize_fetch_results(responses: DataFrame, weeks: Sequence[Week]) -> DataFrame:
    """For each week's run, how its schedule requests ended; zeros where it made none."""
    document = col("document")
    games = col("games")
    problem = col("problem")
    stated_total = try_variant_get(document, "$.totalGames", "decimal(38,0)")
    counts = {
        "failed_count": count_if(problem == "failed"),
        "unreadable_count": count_if(problem == "unreadable"),
        "empty_count": count_if(problem.isNull() & (games == 0)),
        "filled_count": count_if(games > 0),
        "games_listed": F.sum(games),
        "miscounted_count": count_if(
            is_integer(document, "$.totalGames") & (stated_total != games)
        ),
    }
    fetched = (
        with_document(filter_responses_by_weeks(responses, weeks))
        .withColumn("games", game_count())
        .groupBy("execution_date")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    runs = create_literal_df(
        responses.sparkSession,
        [(week.execution_date,) for week in weeks],
        "execution_date date",
    )
    return runs.join(fetched, "execution_date", "left").fillna(0, list(counts))


def reconcile_schedule_messages(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """For each game, how often the schedule listed it and how often it reached the log."""
    listings = parse_listed_games(responses.filter(is_top_level())).select(
        "game_pk", lit(True).alias("is_listing")
    )
    sent = parse_messages(messages).select("game_pk", lit(False).alias("is_listing"))
    listed_count = count_if("is_listing")
    message_count = count_if(~col("is_listing"))
    verdict = (
        when(message_count == 0, "never_sent")
        .when(listed_count == 0, "never_listed")
        .when(message_count < listed_count, "fewer")
        .when(message_count > listed_count, "more")
        .otherwise("equal")
    )
    return (
        listings.unionByName(sent)
        .filter(col("game_pk").isNotNull())
        .groupBy("game_pk")
        .agg(
            listed_count.alias("listed_count"),
            message_count.alias("message_count"),
            verdict.alias("verdict"),
        )
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """For each partition of each topic: missing offsets, late messages and unreadable values."""
    partition = ["topic", "msg_partition"]
    offset = col("msg_offset")
    sent_at = unix_micros("msg_timestamp")
    positions = messages.select(*partition, "msg_offset", "msg_timestamp")
    in_order = OrderedGroups.by_sequence(
        positions, partition, "msg_offset"
    ).with_columns(
        offset_before=preceding_max(offset), latest_before=preceding_max(sent_at)
    )
    skipped = offset - col("offset_before") - 1
    delay = greatest(col("latest_before") - sent_at, lit(0))
    ordering = (
        in_order.rows()
        .groupBy(*partition)
        .agg(
            F.count("*").alias("message_count"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            coalesce(F.sum(skipped), lit(0)).alias("missing_offsets"),
            count_if(skipped > 0).alias("gap_count"),
            count_if(delay > 0).alias("late_count"),
            call_function("div", F.max(delay), lit(_MICROS_PER_SECOND)).alias(
                "max_late_seconds"
            ),
        )
    )
    content = (
        with_json_object(messages, "content", col("msg_value"))
        .groupBy(*partition)
        .agg(
            count_if(col("content").isNull()).alias("corrupt_count"),
            coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
        )
    )
    return ordering.join(content, partition)


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Every JSON path and type in the game messages, with how often and when it was seen.

    Messages are first grouped by their shape, so that only one example of each is taken apart.
    """
    text = col("msg_value").cast("string")
    # The variant of a text that was read again may lack parts of it, so that text is its own shape.
    shape = when(col(REPARSED_COL), text).otherwise(schema_of_variant("game"))
    shapes = (
        with_game_json(messages)
        .filter(col("game").isNotNull())
        .groupBy(sha2(shape, 256))
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
            any_value(text).alias("example"),
        )
    )
    kinds = DataType.fromDDL("array<struct<path: string, json_type: string>>")
    fields = apply_sparse_udf(
        lambda each: list(set(iter_field_types(each))), col("example"), kinds
    )
    return (
        shapes.select("message_count", "first_seen", "last_seen", inline(fields))
        .groupBy("path", "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", col("path").isin(*flatten_schema()))
    )
