"""Helpers to compare results as multisets of rows, with a tolerance for floating-point sums."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from moundline.sql_statements import load_statement

TOLERANCE = 1e-9


def run_named_sql(name, data_dir, query_template="{}"):
    """Run the named SQL statement, wrapped in `query_template`, and return an Arrow table."""
    return run_sql(query_template.format(f"({load_statement(name)})"), data_dir)


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, converting timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns, strict=True), key=_sort_key)


def collect_column(df, column, order_by):
    """Collect one column as a list, sorted by `order_by`."""
    return df.orderBy(order_by).select(column).toArrow()[0].to_pylist()


def assert_same_rows(actual, expected, tolerance=TOLERANCE):
    """Assert a DataFrame matches a DataFrame, Arrow table or list of tuples, ignoring row order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, name, data_dir):
    """Assert `df` has the same column names, types and rows as the named SQL statement's result."""
    actual = df.toArrow()
    expected = run_named_sql(name, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(actual, expected)


def _columns(table):
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row):
    """Order by non-float values first, so floating-point noise cannot reorder rows."""
    flat_values = [
        item
        for value in row
        for item in (value if isinstance(value, tuple) else [value])
    ]
    exact_values = [
        repr(value) for value in flat_values if not isinstance(value, float)
    ]
    return exact_values, [
        round(value, 6) for value in flat_values if isinstance(value, float)
    ]


def _close(actual, expected, tolerance):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _close(left, right, tolerance)
            for left, right in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return abs(actual - expected) <= tolerance
    return actual == expected
