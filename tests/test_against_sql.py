"""Compare every query that has a SQL equivalent against that statement's result in DuckDB.

Each query runs on regular tables, empty tables, and skewed tables with large-scale settings.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from moundline.catalog import QUERIES
from moundline.sql_statements import list_statement_names
from tests.support.compare import assert_matches_sql
from tests.support.spark import LARGE_SCALE_SETTINGS, settings

SETTINGS_BY_FOLDER = {
    "small_dir": {},
    "empty_dir": {},
    "skewed_dir": LARGE_SCALE_SETTINGS,
}


@pytest.fixture(scope="module", params=SETTINGS_BY_FOLDER)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = sorted({test.callspec.params["name"] for test in selected_tests})

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    with settings(spark, SETTINGS_BY_FOLDER[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_statement_names()))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
