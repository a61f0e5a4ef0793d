"""Tests that persisted study and dashboard outputs match the individual indicator queries."""

from outlay.plans.dashboard import refresh_dashboard
from outlay.queries import catalog, execution, quality, reporting, unprocessed
from outlay.queries.defaults import YEARS, load_cleaned_expenses
from tests.support.compare import assert_same_rows
from tests.support.statements import SQL_STATEMENTS
from tests.support.tables import (
    make_expense,
    make_ledger,
    run_duckdb,
    write_input_tables,
)


def test_study_writes_fifteen_standard_reports(spark, data_dir):
    manifest = reporting.exploratory_study(spark, data_dir).collect()
    assert len({entry.output_path for entry in manifest}) == 15
    for name, row_count, path in manifest:
        actual_df = spark.read.parquet(path)
        expected = run_duckdb(data_dir, SQL_STATEMENTS[name])
        assert (actual_df.columns, row_count) == (
            expected.schema.names,
            len(expected),
        ), name
        assert_same_rows(actual_df, expected)


def test_study_handles_incomplete_and_duplicate_rows(spark, tmp_path):
    # Synthetic test data.
    expenses = [
        make_expense("A", None, stage=None, amount=None, year=2019),
        make_expense(None, "10 - Old", year=2018),
        make_expense(None, "10 - New", stage=None),
        *[
            make_expense("B", account)
            for account in ("10.301 - Care", "99.001", "Total", "")
        ]
        * 2,
    ]
    manifest_df = reporting.exploratory_study(
        spark, write_input_tables(tmp_path, expenses=expenses)
    )
    paths = {entry.result_name: entry.output_path for entry in manifest_df.collect()}
    expected = {
        "completeness_by_year": [
            (2018, 0, 2, 0.0),
            (2019, 1, 2, 50.0),
            (2024, 1, 2, 50.0),
        ],
        "hierarchy_pairs": [("10.301 - Care", "10 - New"), ("99.001", None)],
        "aggregate_accounts": [("Total", 2), ("", 2)],
    }
    for name, expected_rows in expected.items():
        assert_same_rows(spark.read.parquet(paths[name]), expected_rows)


def test_refresh_overwrites_all_dashboard_tables(spark, dirty_dir, tmp_path):
    refresh_dashboard(
        make_ledger(spark, [make_expense("Earlier", "10")]), str(tmp_path), YEARS
    )
    tables = refresh_dashboard(
        load_cleaned_expenses(spark, dirty_dir), str(tmp_path), YEARS
    )

    def filter_to_2024(name: str):
        return tables[name].filter("fiscal_year = 2024").drop("fiscal_year")

    cases = [
        (tables["indicators"], reporting.DASHBOARD_REFRESH_SQL),
        (tables["choices"], catalog.DIMENSION_VALUES_SQL),
        (tables["completeness"], quality.COMPLETENESS_BY_YEAR_SQL),
        (filter_to_2024("subfunctions"), execution.SUBFUNCTION_EXECUTION_SQL),
        (
            filter_to_2024("rate_spread").filter("entity_count >= 15"),
            execution.EXECUTION_DISPERSION_SQL,
        ),
        (
            tables["entity_totals"],
            "SELECT entity, fiscal_year, sum(committed), sum(paid) "
            f"FROM ({execution.EXECUTION_BY_YEAR_SQL}) GROUP BY ALL",
        ),
    ]
    for actual_df, reference_sql in cases:
        assert_same_rows(actual_df, run_duckdb(dirty_dir, reference_sql))

    ranking_df = spark.createDataFrame(
        run_duckdb(dirty_dir, unprocessed.TOP_UNPROCESSED_SQL)
    )
    assert (
        ranking_df.drop("position").exceptAll(filter_to_2024("unprocessed")).isEmpty()
    )
