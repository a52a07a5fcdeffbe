"""End-to-end tests that invoke the CLI commands as a scheduler would."""

import pytest

from moundline.cli import main
from moundline.sources.stored_table import StoredTable
from moundline.sources.tables import read_pitches, read_table, get_table_path
from tests.support.builders import make_pitches, make_revisions
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.spark import settings

RUN_DATE = "2024-07-08"


@pytest.fixture(autouse=True)
def own_time_zone(spark):
    """Restore the session time zone so the CLI's UTC setting does not leak into other tests."""
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


def run_cli(command, **options):
    return main(
        [command, *(f"--{n.replace('_', '-')}={value}" for n, value in options.items())]
    )


def assert_cli_succeeds(command, **options):
    assert run_cli(command, **options) == 0


@pytest.fixture
def inputs(tiny_dir):
    return {name: get_table_path(tiny_dir, name) for name in ("pitches", "run_values")}


def test_model_trained_on_csv_scores_batches_and_streams(
    spark, tiny_dir, inputs, tmp_path
):
    csv_paths = {name: tmp_path / name for name in inputs}
    for name, path in csv_paths.items():
        read_table(spark, tiny_dir, name).write.csv(str(path), header=True, escape='"')
    schedule_paths = {
        "responses": get_table_path(tiny_dir, "schedule_responses"),
        "log": tmp_path / "log",
    }
    assert_cli_succeeds(
        "run",
        **csv_paths,
        **schedule_paths,
        execution_date=RUN_DATE,
        output=tmp_path,
        trees=1,
    )

    artifacts = {
        "model": tmp_path / f"models/execution_date={RUN_DATE}",
        "baselines": tmp_path / "means",
    }
    assert_cli_succeeds(
        "score", **inputs, model=artifacts["model"], output=tmp_path / "batch"
    )
    assert_cli_succeeds(
        "baselines", pitches=inputs["pitches"], output=artifacts["baselines"]
    )
    assert_cli_succeeds(
        "stream-score", pitches=inputs["pitches"], **artifacts, output=tmp_path / "live"
    )
    for scores_dir in ("batch", "live/scored"):
        scores_df = StoredTable(spark, str(tmp_path / scores_dir)).read()
        assert scores_df.count() == read_pitches(spark, tiny_dir).count()


def test_publish_then_ingest_matches_backfill(spark, tiny_dir, tmp_path):
    responses = get_table_path(tiny_dir, "schedule_responses")
    stepwise_dir = tmp_path / "single"
    backfill_dir = tmp_path / "together"
    assert_cli_succeeds(
        "publish",
        responses=responses,
        log=stepwise_dir / "log",
        execution_date=RUN_DATE,
    )
    assert_cli_succeeds(
        "ingest", log=stepwise_dir / "log", execution_date=RUN_DATE, output=stepwise_dir
    )
    dates = {"first_date": RUN_DATE, "last_date": RUN_DATE}
    assert_cli_succeeds(
        "backfill",
        responses=responses,
        log=backfill_dir / "log",
        **dates,
        output=backfill_dir,
    )
    results = [
        collect_sorted_rows(spark.read.parquet(str(output / "games")))
        for output in (stepwise_dir, backfill_dir)
    ]
    assert results[0] == results[1] != []


def test_batch_and_streaming_jobs_agree_on_streamed_log(spark, tiny_dir, tmp_path):
    log = tmp_path / "log"
    responses = get_table_path(tiny_dir, "schedule_responses")
    assert_cli_succeeds(
        "stream-publish", responses=responses, log=log, output=tmp_path / "publisher"
    )
    assert_cli_succeeds("stream-games", log=log, output=tmp_path / "live")
    assert_cli_succeeds("merge-games", log=log, output=tmp_path / "merged")
    stream_rows, batch_rows = (
        collect_sorted_rows(
            StoredTable(spark, str(tmp_path / table))
            .read()
            .select("game_pk", "game_time")
        )
        for table in ("live/games", "merged")
    )
    assert stream_rows == batch_rows != []


def test_loaded_csv_files_feed_downstream_jobs(spark, tmp_path):
    pitches_df = make_pitches(spark, {}, {"balls": 1}).drop("loaded_at")
    pitches_df.write.csv(str(tmp_path / "delivery"), header=True)
    (tmp_path / "edition.csv").write_text(
        "event,balls,strikes,delta_run_exp\r\nball,0,0,0.5\r\n"
    )
    assert_cli_succeeds(
        "load-pitches", files=tmp_path / "delivery", output=tmp_path / "pitches"
    )
    assert_cli_succeeds(
        "load-run-values",
        files=tmp_path / "edition.csv",
        output=tmp_path / "run_values",
    )
    accepted_paths = {
        name: tmp_path / name / "accepted" for name in ("pitches", "run_values")
    }
    assert_cli_succeeds("pitching-data", **accepted_paths, output=tmp_path)
    result_df = StoredTable(spark, str(tmp_path / "pitching_data")).read()
    assert collect_sorted_rows(result_df.select("start_speed", "delta_run_value")) == [
        (95.0, 0.5)
    ]


def test_revise_excludes_withdrawn_pitches_from_downstream_jobs(spark, tmp_path):
    paths = {"pitches": tmp_path / "delivered", "revisions": tmp_path / "revisions"}
    make_pitches(spark, {}, {}).write.parquet(str(paths["pitches"]))
    withdrawal = {"revision_id": 1, "pitch_id": 1, "withdrawn": True}
    make_revisions(spark, withdrawal).write.parquet(str(paths["revisions"]))
    assert_cli_succeeds("revise", **paths, output=tmp_path)
    assert_cli_succeeds("shapes", pitches=tmp_path / "pitches", output=tmp_path)
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path / "members")).read()
    ) == [(2, 0, 0.0)]


def test_query_command_writes_result(spark, tiny_dir, tmp_path):
    assert_cli_succeeds(
        "query", name="run_value_leaders", data=tiny_dir, output=tmp_path / "leaders"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "leaders")), "run_value_leaders", tiny_dir
    )


def test_train_exit_code_reports_success_or_failure(inputs, tmp_path):
    options = inputs | {"execution_date": RUN_DATE, "output": tmp_path, "trees": 1}
    assert run_cli("train", **options) == 0
    assert run_cli("train", **options | {"pitches": tmp_path / "absent"}) == 1


def test_malformed_date_fails_argument_parsing(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run_cli("ingest", log=tmp_path, execution_date="2024-7-8", output=tmp_path)


def test_promotes_model_trained_on_cleaned_pitches_and_recalibrated_lookup(
    spark, tiny_dir, inputs, tmp_path
):
    (tmp_path / "delivery.csv").write_text("pitch_id,game_pk\n")
    sources = {
        "revisions": get_table_path(tiny_dir, "pitch_revisions"),
        "pitches": inputs["pitches"],
    }
    assert_cli_succeeds(
        "clean", **sources, files=tmp_path / "delivery.csv", output=tmp_path
    )
    assert_cli_succeeds("recalibrate", **inputs, output=tmp_path / "edition")
    updated_inputs = {
        "pitches": tmp_path / "pitches",
        "run_values": tmp_path / "edition",
    }
    split_dates = {"first_until": "2024-01-01", "test_from": "2024-07-01"}
    assert_cli_succeeds(
        "promote",
        **updated_inputs,
        **split_dates,
        registry=tmp_path / "registry",
        trees=1,
        max_depth=2,
    )
    artifacts = {"model": tmp_path / "registry", "baselines": tmp_path / "means"}
    assert_cli_succeeds(
        "baselines", pitches=updated_inputs["pitches"], output=artifacts["baselines"]
    )
    assert_cli_succeeds(
        "score-new", pitches=inputs["pitches"], **artifacts, output=tmp_path / "scored"
    )
    assert (
        not StoredTable(spark, str(tmp_path / "scored"))
        .read()
        .filter("scored")
        .isEmpty()
    )
    assert run_cli("roll-back", registry=tmp_path / "no-registry") == 1


def test_builds_scouting_report_from_replayed_log(spark, tiny_dir, inputs, tmp_path):
    assert_cli_succeeds(
        "replay",
        responses=get_table_path(tiny_dir, "schedule_responses"),
        log=tmp_path / "log",
    )
    assert_cli_succeeds(
        "scout",
        **inputs,
        log=tmp_path / "log",
        execution_date=RUN_DATE,
        output=tmp_path / "reports",
    )
    assert "versus_pitches" in spark.read.parquet(str(tmp_path / "reports")).columns


def test_append_creates_table_if_missing(spark, inputs, tmp_path):
    assert_cli_succeeds(
        "append-pitching-data", **inputs, since="2024-01-01", output=tmp_path
    )
    assert not StoredTable(spark, str(tmp_path / "pitching_data")).read().isEmpty()
