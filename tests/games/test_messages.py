"""Tests for game message parsing. The malformed payloads are synthetic."""

import json
from datetime import datetime

from moundline.functions.json_values import REPARSED_COL
from moundline.games.audits import profile_message_fields
from moundline.games.messages import GAME_COLUMNS, parse_messages, with_game_json
from tests.support.builders import game, make_messages
from tests.support.compare import collect_column, collect_sorted_rows
from tests.support.spark import get_physical_plan


def get_parsed_column(spark, column, *payloads):
    return collect_column(
        parse_messages(make_messages(spark, *payloads)), column, "msg_offset"
    )


def test_valid_message_populates_all_columns(spark):
    parsed_df = parse_messages(
        make_messages(spark, game(2**40, venue={"id": 5}))
    ).select(*GAME_COLUMNS)
    assert collect_sorted_rows(parsed_df) == [
        (2**40, datetime(2024, 7, 3, 23, 5), 10, "Team 10", 20, "Team 20")
    ]


def test_payload_other_than_single_json_object_is_corrupt(spark):
    valid_json = json.dumps(game())
    malformed = [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        "{'gamePk': 1}",
    ]
    with_trailing_data = [
        valid_json + suffix for suffix in ("x", "}", ",1", "]", f",{valid_json}")
    ]
    payloads = [
        *malformed,
        *with_trailing_data,
        '{"gamePk": NaN}',
        b'{"gamePk": 1, "a": "\xff"}',
    ]
    assert get_parsed_column(spark, "status", *payloads) == ["corrupt"] * len(payloads)


def test_status_reports_first_missing_field(spark):
    payloads = [{}, {"GAMEPK": 1}, game(time="TBD"), f"\n {json.dumps(game())} \n"]
    assert get_parsed_column(spark, "status", *payloads) == [
        "no_key",
        "no_key",
        "no_time",
        "ok",
    ]


def test_ids_must_be_integers_within_range(spark):
    keys = [2**63 - 1, -1, 2**63, "12", 12.0, True, [12]]
    assert get_parsed_column(spark, "game_pk", *map(game, keys)) == [
        2**63 - 1,
        -1,
        *[None] * 5,
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    parsed_df = parse_messages(
        make_messages(spark, game(away=2**31), game(teams="none"))
    )
    assert collect_sorted_rows(
        parsed_df.select("away_team_id", "home_team_id", "status")
    ) == [
        (None, 20, "ok"),
        (None, None, "ok"),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    payloads = ['{"gamePk": 1, "gamePk": 2}', '{"gamePk": 1, "gamePk": "two"}']
    assert get_parsed_column(spark, "game_pk", *payloads) == [2, None]


def test_string_team_names_are_unescaped_and_other_types_keep_raw_json(spark):
    json_values = [r'" Zoë \"9\""', "null", "7", "true", "12.0", '{"b":1,"a":[2]}']
    payloads = [
        '{"teams": {"home": {"team": {"name": ' + text + "}}}}" for text in json_values
    ]
    assert get_parsed_column(spark, "home_team_name", *payloads) == [
        ' Zoë "9"',
        None,
        *json_values[2:],
    ]


def test_filters_out_other_topics(spark):
    assert parse_messages(
        make_messages(spark, game(), topic=["Weekly_Game_Data"])
    ).isEmpty()


def test_non_string_team_name_preserves_number_format_and_uses_last_value(spark):
    numbers = ["1e2", "1.50", "-0", "12345678901234567890.123"]
    members = [*(f'"name":{text}' for text in numbers), '"name":"Old","name":12']
    members += ['"n\\u0061me": [1.0, "a b"]']
    payloads = ['{"teams": {"home": {"team": {' + text + "}}}}" for text in members]
    assert get_parsed_column(spark, "home_team_name", *payloads) == [
        *numbers,
        "12",
        '[1.0,"a b"]',
    ]


def test_well_formed_game_parses_despite_oversized_unknown_fields(spark):
    oversized = ["9" * 1200, "[" * 1100 + "]" * 1100, '{"%s": 0}' % ("k" * 60_000)]
    oversized += ['"%s"' % ("x" * 21_000_000), "[" * 1100 + "]" * 1099]
    payloads = [
        json.dumps(game())[:-1] + f', "unknown": {text}}}' for text in oversized
    ]
    assert get_parsed_column(spark, "status", *payloads) == ["ok"] * 4 + ["corrupt"]


def test_ordinary_messages_skip_python_fallback_parser(spark):
    games_df = with_game_json(make_messages(spark, game(), '{"a": 1, "a": 2}'))
    assert collect_column(games_df, REPARSED_COL, "msg_offset") == [False, True]


def test_field_profile_handles_deep_nesting_without_job_per_level(spark):
    profile_df = profile_message_fields(
        make_messages(spark, '{"a":' * 1200 + "1.0" + "}" * 1200)
    )
    assert "ExistingRDD" not in get_physical_plan(profile_df)
    assert collect_sorted_rows(profile_df.groupBy("json_type").count()) == [
        ("number", 1),
        ("object", 1199),
    ]
