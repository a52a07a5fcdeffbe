from datetime import timedelta

from moundline.games.audits import profile_message_fields, audit_partitions
from moundline.games.history import build_game_history
from moundline.games.messages import get_valid_messages
from moundline.games.pitch_links import build_team_stints
from moundline.games.standings import compute_season_records
from tests.support.builders import SENT_AT, game, make_messages, make_pitches
from tests.support.compare import assert_same_rows, collect_column, collect_sorted_rows


def test_partition_audit_counts_offset_gaps_and_late_and_corrupt_messages(spark):
    timestamps = [
        SENT_AT + timedelta(seconds=seconds) for seconds in (0, 100.9, 10, 100.9)
    ]
    messages_df = make_messages(
        spark, {}, None, "{", {}, msg_offset=[3, 4, 8, 10], msg_timestamp=timestamps
    )
    assert audit_partitions(messages_df).drop(
        "topic", "msg_partition"
    ).first().asDict() == {
        "message_count": 4,
        "first_offset": 3,
        "last_offset": 10,
        "missing_offsets": 4,
        "gap_count": 2,
        "late_count": 1,
        "max_late_seconds": 90,
        "corrupt_count": 2,
        "value_bytes": 5,
    }


def test_field_profile_traverses_objects_not_arrays_and_counts_each_message_once(spark):
    messages_df = make_messages(
        spark,
        {"gamePk": 1, "a": {"b": None}, "a.b": None, "list": [{"hidden": 1}]},
        {"gamePk": 1.5},
        {"gamePk": "1"},
    )
    assert collect_sorted_rows(
        profile_message_fields(messages_df).drop("first_seen", "last_seen")
    ) == [
        ("a", "object", 1, False),
        ("a.b", "null", 1, False),
        ("gamePk", "number", 2, True),
        ("gamePk", "string", 1, True),
        ("list", "array", 1, False),
    ]


def test_game_rescheduled_and_reverted_has_three_versions(spark):
    messages_df = make_messages(
        spark, game(), game(), game(time="2024-07-04T17:00:00Z"), game()
    )
    history_df = build_game_history(get_valid_messages(messages_df))
    assert collect_column(history_df, "message_count", "version") == [2, 1, 1]
    start_times = collect_column(history_df, "valid_from", "version")
    assert collect_column(history_df, "valid_to", "version") == [*start_times[1:], None]


def test_standings_use_latest_final_score(spark):
    def make_scored_game(game_pk, away_score, home_score, state="Final"):
        payload = game(game_pk, status={"detailedState": state})
        payload["teams"]["away"]["score"], payload["teams"]["home"]["score"] = (
            away_score,
            home_score,
        )
        return payload

    messages_df = make_messages(
        spark,
        make_scored_game(1, 9, 0),
        make_scored_game(1, 3, 4),
        make_scored_game(2, 5, 0, "Suspended"),
    )
    expected = [(2024, 10, 1, 0, 1, 3, 4, 9 / 25), (2024, 20, 1, 1, 0, 4, 3, 16 / 25)]
    assert_same_rows(compute_season_records(messages_df), expected)


def test_pitcher_returning_to_team_starts_new_stint(spark):
    games_df = get_valid_messages(make_messages(spark, *map(game, range(4))))
    inning_halves = enumerate(["top", "top", "bottom", "top"])
    pitches_df = make_pitches(
        spark,
        *({"game_pk": game_pk, "inning_half": half} for game_pk, half in inning_halves)
    )
    stints_df = build_team_stints(games_df, pitches_df).select(
        "stint", "team_id", "game_count"
    )
    assert collect_sorted_rows(stints_df) == [(1, 20, 2), (2, 10, 1), (3, 20, 1)]
