"""Tests that each standard report matches its reference SQL on normal, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows
from tests.support.statements import REPORTS, SQL_STATEMENTS
from tests.support.tables import run_duckdb


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected reports concurrently, since each is latency-bound on these small tables."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    report_names = dict.fromkeys(item.callspec.params["name"] for item in module_items)

    def run_report(name: str):
        return REPORTS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in report_names}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_duckdb(data_dir, SQL_STATEMENTS[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
