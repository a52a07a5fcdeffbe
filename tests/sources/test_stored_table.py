import pytest

from moundline.operators.frames import create_literal_df
from moundline.sources.files import Folder, find_last_used_number
from moundline.sources.stored_table import DELETED_COLUMN, KeyedTable, StoredTable
from tests.support.compare import collect_sorted_rows
from tests.support.faults import InjectedFault, fail_on_calls
from tests.support.spark import get_physical_plan


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"], "ascii(key) % 2")


def changes(spark, **values):
    """Build one change record per key; a value of `DELETED_COLUMN` marks a delete."""
    rows = ((key, value, value == DELETED_COLUMN) for key, value in values.items())
    return create_literal_df(
        spark, rows, f"key string, value string, {DELETED_COLUMN} boolean"
    )


def test_merge_applies_inserts_updates_and_deletes(spark, table):
    table.merge(changes(spark, a="1", b="1", c="1", d=DELETED_COLUMN))
    table.merge(changes(spark, a=None, b=DELETED_COLUMN, c=DELETED_COLUMN))
    table.merge(changes(spark, c="3", e="3"))
    assert collect_sorted_rows(table.read()) == [("a", None), ("c", "3"), ("e", "3")]


def test_read_does_not_require_key_columns(spark, table, tmp_path):
    table.merge(changes(spark, a="1", b="1"))
    table.merge(changes(spark, a="2"))
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [
        ("a", "2"),
        ("b", "1"),
    ]


def test_merge_rewrites_only_affected_partitions_and_read_needs_no_join(spark, table):
    table.merge(changes(spark, a="1", b="1", c="1"))
    unaffected_files = table.read_around(changes(spark, b=None)).inputFiles()
    table.merge(changes(spark, a="2"))
    assert (
        table.read_around(changes(spark, b=None)).inputFiles() == unaffected_files != []
    )
    assert collect_sorted_rows(table.read_rewritten_since(1)) == [
        ("a", "2"),
        ("c", "1"),
    ]
    assert "Join" not in get_physical_plan(table.read())


def test_table_keeps_original_partition_expression(spark, table, tmp_path):
    table.merge(changes(spark, a="1", b="1"))
    KeyedTable(spark, str(tmp_path), ["key"], "7").merge(
        changes(spark, a=DELETED_COLUMN, b="2")
    )
    assert collect_sorted_rows(table.read()) == [("b", "2")]


@pytest.mark.parametrize("last", [0, 1, 2, 3, 8, 1000])
def test_finds_latest_version_without_linear_scan(last):
    probed_versions = []
    assert (
        find_last_used_number(
            lambda version: probed_versions.append(version) or version <= last
        )
        == last
    )
    assert len(probed_versions) <= 21


def test_reader_snapshot_is_isolated_from_later_merges(spark, table):
    table.merge(changes(spark, a="0", b="0"))
    snapshot_df = table.read()
    for value in "123":
        table.merge(changes(spark, a=value))
    assert collect_sorted_rows(snapshot_df) == [("a", "0"), ("b", "0")]
    assert collect_sorted_rows(table.read()) == [("a", "3"), ("b", "0")]


def test_failed_merge_is_not_visible_and_can_be_retried(spark, table, monkeypatch):
    table.merge(changes(spark, a="1"))
    fail_on_calls(monkeypatch, Folder, "mark", 1)
    with pytest.raises(InjectedFault):
        table.merge(changes(spark, a="2"))
    assert collect_sorted_rows(table.read()) == [("a", "1")]
    table.merge(changes(spark, a="2"))
    assert collect_sorted_rows(table.read()) == [("a", "2")]


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for load_id in ("batch11", "batch1", "batch1"):
        table.append(spark.range(1), load_id)
    assert table.read().count() == 2


def test_read_before_first_write_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()
