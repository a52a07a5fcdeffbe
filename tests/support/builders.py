"""Builders for small synthetic input tables. Tests specify only the values they care about."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from moundline import schemas
from moundline.games.messages import GAME_TOPIC

SENT_AT = datetime(2024, 7, 8, 9, tzinfo=UTC)

_PITCH_DEFAULTS = {
    "game_pk": 1,
    "game_date": date(2024, 7, 3),
    "inning_half": "top",
    "at_bat": 1,
    "pitch_number": 1,
    "pitcher_id": 1,
    "pitcher_hand": "R",
    "batter_id": 1,
    "batter_hand": "R",
    "pitch_type": "FF",
    "start_speed": 95.0,
    "spin_rate": 2200.0,
    "extension": 6.5,
    "ax": -10.0,
    "az": -15.0,
    "x0": -2.0,
    "z0": 6.0,
    "vx0": 5.0,
    "vy0": -138.0,
    "vz0": -4.0,
    "balls": 0,
    "strikes": 0,
    "play_description": "Ball",
    "loaded_at": datetime(2024, 7, 4, 7, tzinfo=UTC),
}


def frame(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_pitches(spark, *rows):
    """Build pitches with IDs from 1, defaulting to a right-hander's four-seamer taken for a ball."""
    records = (
        _PITCH_DEFAULTS | {"pitch_id": i} | row for i, row in enumerate(rows, start=1)
    )
    return frame(spark, schemas.PITCH_SCHEMA, records)


def make_revisions(spark, *rows):
    """Build pitch revisions. Each row must specify `revision_id` and `pitch_id`."""
    defaults = _PITCH_DEFAULTS | {"revised_at": SENT_AT, "withdrawn": False}
    return frame(spark, schemas.PITCH_REVISION_SCHEMA, (defaults | row for row in rows))


def run_values(spark, **values):
    """Build a run value lookup table with one row per given event, at a 0-0 count."""
    rows = (
        {"event": event, "balls": 0, "strikes": 0, "delta_run_exp": value}
        for event, value in values.items()
    )
    return frame(spark, schemas.RUN_VALUE_SCHEMA, rows)


def game(game_pk=1, time="2024-07-03T23:05:00Z", away=10, home=20, **further):
    """Build a game payload as it appears in a schedule response."""
    teams = {
        side: {"team": {"id": team_id, "name": f"Team {team_id}"}}
        for side, team_id in (("away", away), ("home", home))
    }
    return {"gamePk": game_pk, "gameDate": time, "teams": teams} | further


def make_messages(spark, *payloads, **overrides):
    """Build messages one second apart from game dicts, strings or bytes.

    `overrides` maps column names to lists with one value per message.
    """
    rows = [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "topic": GAME_TOPIC,
            "msg_value": _encode_value(payload),
            "msg_timestamp": SENT_AT + timedelta(seconds=offset),
            "timestamp_type": 0,
        }
        | {column: values[offset] for column, values in overrides.items()}
        for offset, payload in enumerate(payloads)
    ]
    return frame(spark, schemas.MESSAGE_SCHEMA, rows)


def make_listing(*games, week_of=date(2024, 7, 1)):
    """Build the date range and body of a one-week response, with all games on the first day."""
    body = {"totalGames": len(games), "dates": [{"date": str(week_of), "games": games}]}
    end_date = week_of + timedelta(days=6)
    return {"start_date": week_of, "end_date": end_date, "body": json.dumps(body)}


def responses(spark, *rows):
    """Build schedule responses with IDs from 1, defaulting to HTTP 200 for the 2024-07-08 run."""
    defaults = make_listing() | {
        "fetched_at": SENT_AT,
        "sport_id": 1,
        "http_status": 200,
    }
    records = (
        defaults | {"response_id": i} | row for i, row in enumerate(rows, start=1)
    )
    return frame(spark, schemas.SCHEDULE_RESPONSE_SCHEMA, records)


def make_text_lines(spark, **lines_by_file):
    """Build a DataFrame of numbered text lines from a list of lines per file name."""
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return frame(
        spark,
        schemas.TEXT_LINE_SCHEMA,
        (row | {"line_id": i} for i, row in enumerate(rows)),
    )


def _encode_value(value):
    text = json.dumps(value) if isinstance(value, dict) else value
    return text.encode() if isinstance(text, str) else text
