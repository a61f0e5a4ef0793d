"""Tests that approximate counts and quantiles stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from outlay.operators.catalog import approximate_profile
from outlay.queries import catalog, per_capita
from outlay.queries.sql_parts import WITH_LEDGER, per_capita_sql
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import run_duckdb

EXACT_PROFILE_SQL = """
SELECT ['year_state', 'year', '', 'overall'][grouping(fiscal_year, state_code) + 1],
    fiscal_year, state_code, count(*), count(DISTINCT entity), count(DISTINCT account)
FROM expenses GROUP BY ROLLUP (fiscal_year, state_code)
"""
SORTED_VALUES_SQL = f"""{WITH_LEDGER}
SELECT fiscal_year, function_code, list(per_capita ORDER BY per_capita)
FROM {per_capita_sql("entity, fiscal_year, function_code", "entity IS NOT NULL")}
WHERE per_capita IS NOT NULL GROUP BY ALL
"""


def test_approximate_profile_is_exact_for_small_ledger(spark, data_dir):
    actual_df = catalog.approx_ledger_profile(spark, data_dir)
    assert_same_rows(actual_df, run_duckdb(data_dir, EXACT_PROFILE_SQL))


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    ledger_df = spark.range(120_000).selectExpr(
        "2024 AS fiscal_year",
        "string(id % 2) AS state_code",
        "string(id) AS entity",
        "'' AS account",
    )
    columns = ["grain", "state_code", "entity_estimate", "account_estimate"]
    profile = rows(approximate_profile(ledger_df), *columns)
    exact_counts = [120_000, 120_000, 60_000, 60_000]
    assert [row[2] for row in profile] == pytest.approx(exact_counts, rel=0.03)
    assert (
        rows(approximate_profile(ledger_df.union(ledger_df).repartition(3)), *columns)
        == profile
    )


def test_approximate_quantiles_are_input_values_within_rank_error(spark, data_dir):
    approx_rows = rows(per_capita.approx_per_capita_quantiles(spark, data_dir))
    exact_rows = rows(run_duckdb(data_dir, SORTED_VALUES_SQL))
    assert [row[:3] for row in approx_rows] == [
        (year, code, len(values)) for year, code, values in exact_rows
    ]
    for (_, _, count, *quantiles), (_, _, values) in zip(approx_rows, exact_rows):
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
