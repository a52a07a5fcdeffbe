"""Parse raw schedule responses, whose JSON bodies list games under `dates[].games[]`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    date_add,
    datediff,
    flatten,
    from_json,
    lit,
    posexplode,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DateType, StringType

from moundline.functions.json_text import parse_object
from moundline.functions.json_values import (
    REPARSED_COL,
    elements,
    apply_sparse_udf,
    is_object,
    get_typed_field,
    with_json_object,
)
from moundline.functions.text_values import strict_cast
from moundline.functions.weeks import DAYS_PER_WEEK, Week
from moundline.games.messages import TEXT_KEYS, extract_game_columns

_TOP_LEVEL_SPORT_ID = 1
_HTTP_OK = 200

# Matches JSON that may not round-trip through Spark's parser: numbers with an exponent or many
# digits, and Unicode surrogate escapes.
_LOSSY_JSON_PATTERN = r"[:,\[]\s*-?(?:[\d.]{16}|[\d.]+[eE])|\\u[dD][89a-fA-F]"


def is_top_level() -> Column:
    """Check whether a response covers the sport's top level, the only level that is published."""
    return col("sport_id") == _TOP_LEVEL_SPORT_ID


def filter_responses_by_weeks(
    responses_df: DataFrame, weeks: Sequence[Week]
) -> DataFrame:
    """Filter to the responses requested by the given weekly runs and add `execution_date`."""
    spans_one_week = datediff("end_date", "start_date") == DAYS_PER_WEEK - 1
    is_requested = (
        is_top_level()
        & col("start_date").isin([week.start for week in weeks])
        & spans_one_week
    )
    return responses_df.filter(is_requested).withColumn(
        "execution_date", date_add("start_date", DAYS_PER_WEEK)
    )


def with_document(responses_df: DataFrame) -> DataFrame:
    """Add the parsed `document` and, when it is null, a `problem` of "failed" or "unreadable"."""
    succeeded = col("http_status").eqNullSafe(_HTTP_OK)
    parsed_df = with_json_object(
        responses_df, "document", when(succeeded, col("body")), TEXT_KEYS
    )
    error_reason = when(~succeeded, "failed").when(
        col("document").isNull(), "unreadable"
    )
    return parsed_df.withColumn("problem", error_reason)


def game_count() -> Column:
    """Count the game objects in `document`."""

    def add_game_count(acc: Column, entry: Column) -> Column:
        games = F.filter(elements(entry, "$.games"), lambda game: is_object(game))
        return acc + coalesce(array_size(games), lit(0))

    entries = elements(col("document"), "$.dates")
    return coalesce(aggregate(entries, lit(0), add_game_count), lit(0))


def extract_game_json() -> Column:
    """Extract the JSON string of each game object in `document`."""
    return array_compact(flatten(extract_game_json_by_entry()))


def extract_game_json_by_entry() -> Column:
    """Extract the JSON string of each game object in `document`, grouped by date entry.

    Strings come from the raw body because a variant would serialize `12.0` as `12`, turning an
    invalid ID into a valid one. The variant is used to identify which elements are objects.
    """

    def parse_string_array(parent: Column, key: str) -> Column:
        return from_json(parent, f"{key} array<string>")[key]

    def extract_entry_games(entry: Column, entry_json: Column) -> Column:
        game_jsons = zip_with(
            elements(entry, "$.games"),
            parse_string_array(entry_json, "games"),
            lambda game, game_json: when(is_object(game), game_json),
        )
        return coalesce(game_jsons, array())

    def extract_verbatim(text: str) -> list[list[str | None]]:
        return [
            [
                text[g.start : g.end] if g.kind == "object" else None
                for g in entry.listed("games")
            ]
            for entry in parse_object(text).listed("dates")
        ]

    body, document = col("body"), col("document")
    fallback_body = when(
        document.isNotNull() & (col(REPARSED_COL) | body.rlike(_LOSSY_JSON_PATTERN)),
        body,
    )
    udf_result = apply_sparse_udf(
        extract_verbatim, fallback_body, ArrayType(ArrayType(StringType()))
    )
    native_result = zip_with(
        elements(document, "$.dates"),
        parse_string_array(body, "dates"),
        extract_entry_games,
    )
    return coalesce(udf_result, native_result)


def parse_listed_games(responses_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode successful responses into one typed row per game object, with its array positions.

    Response columns named in `extra_cols` are passed through.
    """
    entry, game = col("entry"), col("game")
    entries_df = with_document(
        responses_df.filter(col("http_status") == _HTTP_OK)
    ).select(
        "*", posexplode(elements(col("document"), "$.dates")).alias("date_pos", "entry")
    )
    games_df = entries_df.withColumn(
        "schedule_date",
        strict_cast(get_typed_field(entry, "$.date", StringType()), DateType()),
    ).select("*", posexplode(elements(entry, "$.games")).alias("game_pos", "game"))
    return games_df.filter(is_object(game)).select(
        "response_id",
        "sport_id",
        "date_pos",
        "game_pos",
        "schedule_date",
        *(column.alias(name) for name, column in extract_game_columns(game).items()),
        get_typed_field(game, "$.status.detailedState", StringType()).alias(
            "game_state"
        ),
        *extra_cols,
    )
