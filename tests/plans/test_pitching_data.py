import uuid
from datetime import UTC, date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from moundline.plans import queries
from moundline.plans.pitching_data import (
    TABLE_MEASURES,
    ExistingPitchingData,
    PitchingData,
    UpsertReport,
)
from moundline.sources.database import JdbcConfig, DatabaseTable
from tests.support.builders import make_pitches, run_values
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_named_sql
from tests.support.faults import InjectedFault, fail_on_calls

SLIDER = {"pitch_type": "SL"}


@pytest.fixture
def database(spark, tmp_path):
    """JDBC config for an embedded in-memory database, using the Derby bundled with Spark."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcConfig(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture(params=["stored", "database"])
def pitching_data(request, spark, tmp_path):
    database = (
        request.getfixturevalue("database") if request.param == "database" else None
    )
    return PitchingData(spark, str(tmp_path), database)


@pytest.fixture
def lookup(spark):
    return run_values(spark, ball=0.03)


def assert_unique_positive_ids(df):
    assert df.filter("id > 0").select("id").distinct().count() == df.count()


@pytest.mark.usefixtures("at_scale")
def test_load_writes_all_complete_rows(spark, skewed_dir):
    result_df = queries.pitching_data_load(spark, skewed_dir)
    assert_same_rows(
        result_df.drop("id"),
        run_named_sql("complete_measures", skewed_dir).drop("pitch_id"),
    )
    assert_unique_positive_ids(result_df)


@pytest.mark.usefixtures("at_scale")
def test_two_upserts_store_each_complete_pitch_once(spark, skewed_dir):
    result_df = queries.pitching_data_upsert(spark, skewed_dir)
    assert_same_rows(
        result_df.drop("id"), run_named_sql("upserted_measures", skewed_dir)
    )
    assert_unique_positive_ids(result_df)


def test_load_is_idempotent_and_quarantine_lists_missing_measures(
    spark, pitching_data, lookup
):
    pitches_df = make_pitches(spark, {}, {"az": None}, {"balls": 3})
    for _ in range(2):
        pitching_data.load(pitches_df, lookup)
    assert collect_sorted_rows(
        pitching_data.table.read().select("x0", "delta_run_value")
    ) == [(2.0, 0.03)]
    missing_measures = [(2, ("az", "az_diff")), (3, ("delta_run_value",))]
    assert collect_sorted_rows(pitching_data.quarantine.read()) == missing_measures


def test_upsert_reports_changes_and_preserves_ids(spark, pitching_data, lookup):
    def read_ids():
        return dict(pitching_data.table.read().select("pitch_id", "id").collect())

    base_rows = [{}, {"pitcher_id": 2}]
    assert pitching_data.upsert(
        make_pitches(spark, *base_rows, SLIDER), lookup, 1
    ) == UpsertReport(3)
    ids_before = read_ids()
    updated_df = make_pitches(
        spark, *base_rows, SLIDER | {"z0": None}, {"start_speed": 97.0}
    )
    assert pitching_data.upsert(updated_df, lookup, 2) == UpsertReport(1, 1, 1, 1)
    assert pitching_data.upsert(updated_df, lookup, 3) == UpsertReport(0, unchanged=3)

    result_df = pitching_data.table.read().select(
        "pitch_id", "first_load", "speed_diff"
    )
    assert collect_sorted_rows(result_df) == [(1, 1, -1.0), (2, 1, 0.0), (4, 2, 1.0)]
    ids_after = read_ids()
    assert (ids_after[1], ids_after[2]) == (ids_before[1], ids_before[2])
    assert ids_after[4] not in ids_before.values()


def test_failed_database_replace_leaves_table_unchanged(spark, database):
    table = DatabaseTable(spark, database, "speeds")
    table.replace(spark.range(1).selectExpr("id", "95D AS speed"))
    with pytest.raises(Py4JJavaError):
        table.replace(spark.range(2).selectExpr("id", "double(NULL) AS speed"))
    assert collect_sorted_rows(table.read()) == [(0, 95.0)]


def create_serial_table(spark, database):
    measures_ddl = ", ".join(f'"{name}" DOUBLE NOT NULL' for name in TABLE_MEASURES)
    identity_ddl = '"id" INTEGER GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY'
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute(
        f'CREATE TABLE "pitching_data" ({identity_ddl}, {measures_ddl})'
    )
    connection.close()


@pytest.mark.parametrize("in_database", [False, True])
def test_append_recovers_from_failures_and_keeps_pitches_with_equal_measures(
    spark, tmp_path, database, lookup, monkeypatch, in_database
):
    create_serial_table(spark, database)
    target = ExistingPitchingData(
        spark, str(tmp_path), database if in_database else None
    )
    old_row = {"loaded_at": datetime(2023, 12, 31, 23, 59, tzinfo=UTC)}
    pitches_df = make_pitches(
        spark, {}, {"pitch_id": 1}, {"loaded_at": None}, old_row, {"z0": None}
    )
    for after_work in (False, True):
        with monkeypatch.context() as patch, pytest.raises(InjectedFault):
            fail_on_calls(patch, type(target.table), "insert", 1, after_work=after_work)
            target.append(pitches_df, lookup, date(2024, 1, 1))
    assert target.append(pitches_df, lookup, date(2024, 1, 1)) == 0
    existing_ids = {row.id for row in target.table.read().collect()}
    assert len(existing_ids) == 2
    assert target.append(pitches_df, lookup, date(2023, 1, 1)) == 1
    (new_id,) = {row.id for row in target.table.read().collect()} - existing_ids
    assert new_id > max(existing_ids)
    assert target.table.read().columns == ["id", *TABLE_MEASURES]
    assert collect_sorted_rows(target.quarantine.read()) == [(5, ("z0",))]


def test_incompatible_table_schema_raises_descriptive_error(
    spark, tmp_path, database, lookup
):
    create_serial_table(spark, database)
    target = PitchingData(spark, str(tmp_path), database)
    pitches_df = make_pitches(spark, {})
    with pytest.raises(ValueError, match="assigns its own ids"):
        target.load(pitches_df, lookup)
    with pytest.raises(ValueError, match="lacks the columns .'first_load', 'pitch_id'"):
        target.upsert(pitches_df, lookup, 1)
    PitchingData(spark, str(tmp_path)).upsert(pitches_df, lookup, 1)
    with pytest.raises(ValueError, match="unexpected ones .'first_load"):
        ExistingPitchingData(spark, str(tmp_path)).append(
            pitches_df, lookup, date(2024, 1, 1)
        )
