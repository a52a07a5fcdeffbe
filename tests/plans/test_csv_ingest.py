"""Test CSV ingestion. The malformed lines are synthetic."""

from moundline.plans.csv_ingest import load_pitch_lines, load_run_value_editions
from moundline.schemas import DELIVERED_PITCH_SCHEMA
from tests.support.builders import make_text_lines
from tests.support.compare import collect_sorted_rows

LOOKUP_HEADER = "event,balls,strikes,delta_run_exp"


def make_pitch_line(**fields):
    return ",".join(
        ({"pitch_id": "1"} | fields).get(name, "")
        for name in DELIVERED_PITCH_SCHEMA.names
    )


def test_rejected_lines_are_quarantined_once_with_reason(spark, tmp_path):
    valid = make_pitch_line(start_speed="-999", play_description='" In ""play"", out"')
    rejected = {
        make_pitch_line(event_type='"cut'): "broken_quoting",
        make_pitch_line() + ",": "wrong_field_count",
        make_pitch_line(pitch_id='""'): "no_pitch_id",
        make_pitch_line(start_speed='"91,4"', balls="x"): "unfit_start_speed",
    }
    lines_df = make_text_lines(
        spark,
        week=[",".join(DELIVERED_PITCH_SCHEMA.names), valid, "", valid, *rejected],
    )
    for _ in range(2):
        tables = load_pitch_lines(lines_df, str(tmp_path))
    accepted_df = tables.accepted.read().select("start_speed", "play_description")
    assert collect_sorted_rows(accepted_df) == [(-999.0, ' In "play", out')] * 2
    quarantined_df = tables.quarantine.read().select("line_text", "reason")
    assert sorted(collect_sorted_rows(quarantined_df)) == sorted(rejected.items())


def test_reload_overwrites_only_edition_with_same_file_name(spark, tmp_path):
    initial_lines = [LOOKUP_HEADER, "ball,0,0,0.1"]
    load_run_value_editions(
        make_text_lines(spark, spring=initial_lines, summer=initial_lines),
        str(tmp_path),
    )
    corrected_df = make_text_lines(spark, summer=[LOOKUP_HEADER, "foul,0,0,0.2"])
    stored_df = load_run_value_editions(corrected_df, str(tmp_path)).accepted.read()
    assert collect_sorted_rows(stored_df.select("file_name", "event")) == [
        ("spring", "ball"),
        ("summer", "foul"),
    ]
