"""Generate edge-case copies of a data directory. All data quality issues are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "pitches",
    "pitch_revisions",
    "pitch_lines",
    "run_values",
    "run_value_lines",
    "schedule_responses",
    "game_messages",
)

_FILES_PER_TABLE = 3


def write_empty_tables(source_dir, target_dir):
    """Write an empty copy of each table, preserving its schema."""
    for name in TABLES:
        schema = pq.read_schema(Path(source_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


def write_single_row_tables(source_dir, target_dir):
    """Write only the row with the fewest nulls from each table; copy `run_values` in full."""
    for name in TABLES:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        if name != "run_values":
            most_complete_row = min(
                table.to_pylist(), key=lambda row: list(row.values()).count(None)
            )
            table = pa.Table.from_pylist([most_complete_row], table.schema)
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_skewed_tables(source_dir, target_dir):
    """Write the tables shuffled across several files, adding nulls, extreme values and hot keys."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(Path(source_dir, f"{name}.parquet")) for name in TABLES
    }
    rows_by_table = {name: table.to_pylist() for name, table in tables.items()}
    _skew_pitches(rows_by_table["pitches"], rng)
    _skew_messages(rows_by_table["game_messages"], rng)
    for revision in rng.sample(
        rows_by_table["pitch_revisions"], len(rows_by_table["pitch_revisions"]) // 3
    ):
        rows_by_table["pitch_revisions"].append(
            revision
            | {
                "revision_id": -len(rows_by_table["pitch_revisions"]),
                "pitch_id": 5,
                "pitcher_id": None,
            }
        )
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(_FILES_PER_TABLE):
            table = pa.Table.from_pylist(
                rows[part::_FILES_PER_TABLE], tables[name].schema
            )
            pq.write_table(table, table_dir / f"part-{part}.parquet")
    return str(target_dir)


def _skew_pitches(pitches, rng):
    """Assign about a third of the pitches to one plate appearance and heavily duplicate one pitch."""
    unique_pitches = list({pitch["pitch_id"]: pitch for pitch in pitches}.values())
    template = next(
        dict(p)
        for p in unique_pitches
        if None not in p.values() and p["pitch_type"] == "FF"
    )
    hot_key = {"game_pk": 300001, "at_bat": 1, "pitcher_id": template["pitcher_id"]}
    for pitch in unique_pitches:
        if rng.random() < 1 / 3:
            pitch.update(hot_key, pitch_number=rng.randrange(1, 600))
        if rng.random() < 0.01:
            extreme_value = rng.choice([2**31 - 1, -(2**31), 0])
            pitch[rng.choice(["pitch_number", "balls", "strikes", "at_bat"])] = (
                extreme_value
            )
        for column in pitch:
            if column != "pitch_id" and rng.random() < 0.03:
                pitch[column] = None
    duplicates = rng.sample(unique_pitches, len(unique_pitches) // 20)
    pitches[:] = (
        unique_pitches
        + duplicates
        + [template | {"pitch_id": 5}] * (len(unique_pitches) // 2)
    )


def _skew_messages(messages, rng):
    """Append resends and reschedules of one game until it accounts for a third of the messages."""
    template = next(
        message for message in messages if message["topic"] == "weekly_game_data"
    )
    timestamps = [message["msg_timestamp"] for message in messages]
    for i in range(len(messages) // 2):
        payload = (
            f'{{"gamePk": 300001, "gameDate": "2024-07-0{rng.randint(2, 3)}T20:05:00Z", '
            f'"teams": {{"home": {{"team": {{"id": {rng.choice([1000, "null"])}}}}}}}}}'
        )
        messages.append(
            template
            | {
                "msg_offset": 10_000 + i + i // 9,
                "msg_timestamp": rng.choice(timestamps),
                "msg_value": payload.encode(),
            }
        )
