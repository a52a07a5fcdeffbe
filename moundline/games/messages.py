"""Decoding game messages into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, StructType, TimestampType

from moundline.functions.json_values import (
    REPARSED_COL,
    get_typed_field,
    with_json_object,
)
from moundline.functions.text_values import strict_cast
from moundline.schemas import GAME_SCHEMA

GAME_TOPIC = "weekly_game_data"

GAME_COLUMNS = (
    "game_pk",
    "game_time",
    "away_team_id",
    "away_team_name",
    "home_team_id",
    "home_team_name",
)

# Columns that identify a game listing; a message that repeats all four is a resend.
LISTING_COLUMNS = ("game_pk", "game_time", "away_team_id", "home_team_id")

# Keys whose values are read as strings, regardless of their JSON type.
TEXT_KEYS = ("name", "gameDate", "detailedState")

POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Sorts messages from oldest to newest.
MESSAGE_ORDER = ("msg_timestamp", *POSITION_COLUMNS)


def flatten_schema(
    schema: StructType = GAME_SCHEMA, prefix: str = ""
) -> dict[str, DataType]:
    """Map each field's dotted path to its data type, including fields of nested structs."""
    fields = {}
    for field in schema:
        fields[prefix + field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            fields |= flatten_schema(field.dataType, f"{prefix}{field.name}.")
    return fields


def get_game_field(game: Column, path: str) -> Column:
    """Extract a `GAME_SCHEMA` field from a game's JSON; null if missing or of the wrong type."""
    return get_typed_field(game, f"$.{path}", flatten_schema()[path])


def extract_game_columns(game: Column) -> dict[str, Column]:
    """Extract `GAME_COLUMNS` from a game parsed with `TEXT_KEYS`, nulling only invalid fields."""
    columns = {
        "game_pk": get_game_field(game, "gamePk"),
        "game_time": strict_cast(get_game_field(game, "gameDate"), TimestampType()),
    }
    for side in ("away", "home"):
        columns[f"{side}_team_id"] = get_game_field(game, f"teams.{side}.team.id")
        columns[f"{side}_team_name"] = get_game_field(game, f"teams.{side}.team.name")
    return columns


def with_game_json(messages: DataFrame, topic: str = GAME_TOPIC) -> DataFrame:
    """Filter to `topic` and parse each value into the variant column `game`; null if corrupt."""
    topic_df = messages.filter(col("topic") == topic)
    return with_json_object(topic_df, "game", col("msg_value"), TEXT_KEYS)


def parse_messages(
    messages: DataFrame, topic: str = GAME_TOPIC, **extra_columns: Column
) -> DataFrame:
    """Parse a topic's messages, adding `GAME_COLUMNS` and a validation `status`.

    `extra_columns` can extract fields outside the schema from the variant column `game`.
    """
    status = (
        when(col("game").isNull(), "corrupt")
        .when(col("game_pk").isNull(), "no_key")
        .when(col("game_time").isNull(), "no_time")
        .otherwise("ok")
    )
    game_columns = extract_game_columns(col("game"))
    parsed_df = with_game_json(messages, topic).withColumns(
        game_columns | extra_columns
    )
    return parsed_df.withColumn("status", status).drop("game", REPARSED_COL)


def is_valid_message() -> Column:
    """Check whether a parsed message has both a game id and a game time."""
    return col("status") == "ok"


def get_valid_messages(messages: DataFrame, topic: str = GAME_TOPIC) -> DataFrame:
    """Return the game columns, timestamp, partition and offset of a topic's valid messages."""
    return (
        parse_messages(messages, topic)
        .filter(is_valid_message())
        .select(*GAME_COLUMNS, *MESSAGE_ORDER)
    )


def extract_message_payloads(messages: DataFrame, topic: str = GAME_TOPIC) -> DataFrame:
    """Return a topic's payloads as strings, with the game id and raw date from each."""
    game = col("game")
    payload = col("msg_value").cast("string")
    return with_game_json(messages, topic).select(
        "topic",
        get_game_field(game, "gamePk").alias("game_pk"),
        get_game_field(game, "gameDate").alias("game_date_text"),
        payload.alias("payload"),
    )
