"""Tests for schedule response parsing. The malformed response bodies are synthetic."""

import json
from datetime import date

from moundline.functions.weeks import get_scheduled_weeks
from moundline.games.audits import summarize_fetch_results
from moundline.games.schedule import parse_listed_games
from tests.support.builders import game, make_listing, responses
from tests.support.compare import collect_sorted_rows
from tests.support.spark import get_physical_plan


def test_skips_malformed_elements_without_shifting_positions(spark):
    dates = [
        "rained out",
        {"date": "2024-07-02", "games": {"gamePk": 9}},
        {
            "date": "2024-07-03",
            "games": [None, game(1), json.dumps(game(8)), game("2")],
        },
        {"date": "2024-07-32", "games": [game(3, status={"detailedState": "Final"})]},
    ]
    games_df = parse_listed_games(
        responses(spark, {"body": json.dumps({"dates": dates})})
    )
    columns = ("date_pos", "game_pos", "schedule_date", "game_pk", "game_state")
    assert collect_sorted_rows(games_df.select(*columns)) == [
        (2, 1, date(2024, 7, 3), 1, None),
        (2, 3, date(2024, 7, 3), None, None),
        (3, 0, None, 3, "Final"),
    ]


def test_failed_and_malformed_responses_yield_no_games(spark):
    valid_response = make_listing(game())
    bodies = [
        None,
        "<html>",
        valid_response["body"][:-1],
        "{}",
        '{"dates": {"games": [{}]}}',
    ]
    failed_responses = [
        valid_response | {"http_status": status} for status in (None, 503)
    ]
    assert parse_listed_games(
        responses(spark, *failed_responses, *({"body": body} for body in bodies))
    ).isEmpty()


def test_fetch_audit_assigns_each_response_to_one_category(spark):
    responses_df = responses(
        spark,
        {"http_status": None},
        {"body": "[]"},
        {"body": '{"totalGames": 3}'},
        {"body": '{"totalGames": "3"}'},
        make_listing(game(), game()),
        make_listing(game()) | {"sport_id": 11},
    )
    audit_df = summarize_fetch_results(
        responses_df, get_scheduled_weeks("2024-07-08", "2024-07-15")
    )
    assert collect_sorted_rows(audit_df.drop("last_fetched_at")) == [
        (date(2024, 7, 15), 0, 0, 0, 0, 0, 0),
        (date(2024, 7, 8), 1, 1, 2, 1, 2, 1),
    ]


def test_non_string_team_names_do_not_reparse_body_per_game(spark):
    numeric_name_games = [
        game(game_pk, teams={"home": {"team": {"name": game_pk + 0.5}}})
        for game_pk in range(4000)
    ]
    games_df = parse_listed_games(responses(spark, make_listing(*numeric_name_games)))
    assert "get_json_object" not in get_physical_plan(games_df)
    assert games_df.filter("home_team_name = concat(game_pk, '.5')").count() == 4000
