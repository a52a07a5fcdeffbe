import pytest

from moundline.sources.csv_files import read_lines, write_csv
from moundline.sources.inputs import pitches_at, run_values_at
from moundline.sources.tables import read_table
from tests.support.builders import make_pitches
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.spark import settings


def export_csv(df, path):
    write_csv(df, str(path))
    return str(path)


@pytest.mark.parametrize(
    ("name", "read"), [("pitches", pitches_at), ("run_values", run_values_at)]
)
def test_csv_round_trip_ignores_column_order(spark, tiny_dir, tmp_path, name, read):
    df = read_table(spark, tiny_dir, name)
    path = export_csv(df.select(*reversed(df.columns)), tmp_path / name)
    assert_same_rows(read(spark, path), df)


def test_quoted_newline_requires_multi_line_option(spark, tmp_path):
    df = make_pitches(spark, {"pitch_type": "SL\n"}, {})
    path = export_csv(df, tmp_path / "export")
    assert_same_rows(pitches_at(spark, path, multi_line=True), df)
    with pytest.raises(Exception, match="MALFORMED"):
        pitches_at(spark, path).select("pitch_id").collect()


def test_invalid_and_non_finite_numbers_become_null(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text("event,balls,strikes,delta_run_exp\nball,two,0,NaN\n")
    assert collect_sorted_rows(run_values_at(spark, str(path))) == [
        ("ball", None, 0, None)
    ]


def test_only_identical_rows_share_a_generated_pitch_id(spark, tmp_path):
    df = make_pitches(spark, {}, {}, {"start_speed": 90.0}).drop(
        "pitch_id", "loaded_at", "game_pk"
    )
    id_counts_df = (
        pitches_at(spark, export_csv(df, tmp_path / "export"))
        .groupBy("pitch_id")
        .count()
    )
    assert collect_sorted_rows(id_counts_df.select("count")) == [(1,), (2,)]


def test_missing_required_column_raises(spark, tmp_path):
    path = export_csv(make_pitches(spark, {}).drop("az"), tmp_path / "export")
    with pytest.raises(ValueError, match="lacks az"):
        pitches_at(spark, path)


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for name, num_lines in (("long.csv", 500), ("short.csv", 3)):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, num_lines + 1)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert (
        lines_df.filter("line_no = int(line_text)").select("line_id").distinct().count()
        == 503
    )


def test_write_csv_splits_large_partition_into_multiple_files(spark, tmp_path):
    path = export_csv(spark.range(450_000, numPartitions=1), tmp_path / "numbers")
    file_counts_df = (
        spark.read.csv(path, header=True).groupBy("_metadata.file_name").count()
    )
    assert sorted(row_count for _, row_count in file_counts_df.collect()) == [
        50_000,
        200_000,
        200_000,
    ]
