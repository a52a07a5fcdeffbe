"""Test repair jobs for the message log and the run value lookup. All data is synthetic."""

from datetime import timedelta

import pytest

from moundline.games.messages import GAME_TOPIC
from moundline.plans.lookup_edition import write_recalibrated_lookup
from moundline.plans.replay import replay_lost_games
from moundline.sources.inputs import run_values_at
from moundline.sources.message_log import open_log
from tests.support import builders
from tests.support.builders import SENT_AT, game
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_replay_resends_only_missing_and_stale_games_and_is_idempotent(spark, tmp_path):
    logged_games = [
        game(1),
        game(2, away=None),
        game(3, time="TBD"),
        game(4, away=None),
        game(5, home=9),
    ]
    sent_at = [SENT_AT - timedelta(hours=1)] * 4 + [SENT_AT]
    builders.make_messages(spark, *logged_games, msg_timestamp=sent_at).write.parquet(
        str(tmp_path / "log")
    )
    listing = builders.make_listing(
        game(1), game(2), game(3), game(4, away=None), game(5)
    )
    responses_df = builders.responses(spark, listing)
    log = open_log(spark, str(tmp_path / "log"))
    replayed_df = replay_lost_games(responses_df, log, GAME_TOPIC).games
    assert collect_sorted_rows(replayed_df) == [(2, "stale", 1), (3, "missing", 1)]
    assert replay_lost_games(responses_df, log, GAME_TOPIC).games.isEmpty()
    assert log.read(GAME_TOPIC).count() == 7


def test_recalibrated_lookup_is_readable_and_never_overwrites(spark, tmp_path):
    final_pitches = [
        {"event_type": "single"},
        {"at_bat": 2, "event_type": 'out, "at first" '},
    ]
    lookup_df = builders.run_values(spark, single=0.5, ball=-0.25)
    inputs = (builders.make_pitches(spark, *final_pitches), lookup_df)
    path = str(tmp_path / "edition")
    write_recalibrated_lookup(*inputs, path)
    expected = [("single", 0, 0, 0.375), ('out, "at first" ', 0, 0, -0.375)]
    assert_same_rows(run_values_at(spark, path), expected)
    with pytest.raises(Exception, match="already exists"):
        write_recalibrated_lookup(*inputs, path)
