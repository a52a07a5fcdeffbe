"""Repair the message log by replaying archived schedule responses."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, posexplode, struct, when

from moundline.games.history import get_current_games
from moundline.games.messages import LISTING_COLUMNS, get_valid_messages
from moundline.games.schedule import (
    extract_game_json_by_entry,
    is_top_level,
    parse_listed_games,
    with_document,
)
from moundline.operators.frames import get_latest_per_key
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.skew import with_join_hint
from moundline.plans.publish import to_messages
from moundline.sources.message_log import MessageLog

logger = logging.getLogger(__name__)

_LISTING_KEY = ["response_id", "date_pos", "game_pos"]


class ReplayResult(NamedTuple):
    """The replay batch ID and the replayed games, with their `reason` and `response_id`."""

    batch: str
    games: DataFrame


def find_missing_or_stale_listings(
    responses: DataFrame, messages: DataFrame, topic: str
) -> DataFrame:
    """Return the latest listing of each game that is `missing` or `stale` in the log."""
    listings = parse_listed_games(responses.filter(is_top_level()), "fetched_at")
    valid_listings = listings.dropna(subset=["game_pk", "game_time"]).select(
        *LISTING_COLUMNS, "fetched_at", *_LISTING_KEY
    )
    latest_listings = get_latest_per_key(
        valid_listings, ["game_pk"], ["fetched_at", *_LISTING_KEY]
    )
    game_state = struct(*LISTING_COLUMNS[1:])
    logged_games = get_current_games(
        get_valid_messages(messages, topic), *LISTING_COLUMNS[1:], "msg_timestamp"
    )
    joined_df = latest_listings.join(
        logged_games.select("game_pk", "msg_timestamp", game_state.alias("logged")),
        "game_pk",
        "left",
    )
    is_stale = (col("msg_timestamp") < col("fetched_at")) & (
        game_state != col("logged")
    )
    reason = when(isnull("logged"), "missing").when(is_stale, "stale").alias("reason")
    return joined_df.select("game_pk", reason, *_LISTING_KEY).dropna(subset="reason")


def replay_lost_games(
    responses: DataFrame, log: MessageLog, topic: str
) -> ReplayResult:
    """Republish the full payload of each missing or stale listing, timestamped with its fetch time.

    Gaps are detected from the log itself, so a rerun sends only what is still missing or stale.
    """
    replay_listings = materialize(
        find_missing_or_stale_listings(responses, log.read(topic), topic)
    )
    matched_responses = with_document(
        responses.join(with_join_hint(replay_listings), "response_id", "left_semi")
    )
    date_entries = matched_responses.select(
        "response_id",
        "fetched_at",
        posexplode(extract_game_json_by_entry()).alias("date_pos", "games"),
    )
    payloads = date_entries.select(
        "*", posexplode("games").alias("game_pos", "game")
    ).drop("games")
    batch_id = f"{topic}.replay-{uuid.uuid4().hex}"
    sent_counts = log.send(
        topic,
        checkpoint_df(
            to_messages(
                payloads.join(with_join_hint(replay_listings), _LISTING_KEY),
                lit(batch_id),
            )
        ),
    )
    logger.info("Resent %d games to %s", sent_counts.get(batch_id, 0), topic)
    return ReplayResult(
        batch_id, replay_listings.frame.select("game_pk", "reason", "response_id")
    )
