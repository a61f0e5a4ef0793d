"""Tests of comparisons across three cities, using hand-computed results independent of the SQL."""

import pytest

from outlay.operators import (
    audits,
    coverage,
    execution,
    groups,
    per_capita,
    requests,
    shares,
    unprocessed,
)
from outlay.vocabulary import (
    COMMITTED,
    FUNCTIONS_TOTAL,
    INTRA_BUDGET_TOTAL,
    PAID,
    UNPROCESSED,
    VERIFIED,
    VERIFIED_UNPAID,
)
from outlay.workspace import checkpointed
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import (
    make_execution_rows,
    make_expense,
    make_dataframe,
    make_ledger,
)

YEARS = [2023, 2024]


@pytest.fixture(scope="module")
def ledger(spark):
    """Build a ledger for cities A (population 100), B (200) and C (100, filed only for 2023)."""
    expenses = [
        *make_execution_rows("A", "04", 400, 200),
        *make_execution_rows("A", "10", 1000, 800),
        *make_execution_rows("A", "10.301", 700, 650),
        *make_execution_rows("B", "04", 1000, 900, population=200),
        *make_execution_rows("B", "10", 1000, 600, population=200),
        *make_execution_rows("B", "12", 500, 500, population=200),
        *make_execution_rows("C", "10", 100, 100, year=2023, state_code="CC"),
        make_expense("A", "10", VERIFIED, 850),
        make_expense("A", "10", UNPROCESSED, 140),
        make_expense("A", "10", VERIFIED_UNPAID, 50),
        make_expense("A", FUNCTIONS_TOTAL, amount=1000),
        make_expense("A", INTRA_BUDGET_TOTAL, amount=30),
        *[make_expense("B", INTRA_BUDGET_TOTAL, amount=20)] * 2,
    ]
    return checkpointed(make_ledger(spark, expenses).coalesce(1))


def test_missing_entities(ledger):
    assert rows(coverage.missing_entities(ledger, 2024)) == [("C", "CC")]


def test_stage_totals_and_function_drilldown(ledger):
    assert rows(execution.stage_totals(ledger, 2024).filter("entity = 'A'")) == [
        ("A", "04", COMMITTED, 400),
        ("A", "04", PAID, 200),
        ("A", "10", COMMITTED, 1000),
        ("A", "10", PAID, 800),
    ]
    assert rows(
        execution.function_drilldown(ledger, 2024, "10").filter("entity = 'A'")
    ) == [
        ("A", "10.301", COMMITTED, 700),
        ("A", "10.301", PAID, 650),
        ("A", None, COMMITTED, 1000),
        ("A", None, PAID, 800),
    ]


def test_intra_budget_split_and_ranking(ledger):
    assert rows(audits.intra_budget_split(ledger, 2024)) == [
        ("A", FUNCTIONS_TOTAL, 1000),
        ("A", INTRA_BUDGET_TOTAL, 30),
        ("B", INTRA_BUDGET_TOTAL, 40),
    ]
    ranking = audits.top_intra_budget(ledger, 2024)
    assert rows(ranking, "position", "entity", "paid") == [(1, "B", 40), (2, "A", 30)]


def test_worst_execution_rates_and_focus_lag_ranking(ledger):
    lowest_rates = execution.worst_execution(ledger, 2024, n=2)
    assert rows(lowest_rates, "position", "entity", "rate_pct") == [
        (1, "A", 50.0),
        (2, "B", 60.0),
    ]
    assert rows(execution.focus_lag_ranking(ledger, 2024, "A")) == [
        (1, "04", "A", "AA", 50.0, 70.0, -20.0),
        (2, "10", "A", "AA", 80.0, 70.0, 10.0),
        (3, "12", None, None, None, 100.0, None),
    ]


def test_pairwise_budget_share_comparison(spark, ledger):
    pairs = [("A", "B", "04"), ("A", "B", "10"), ("B", "B", "12"), ("A", "B", "12")]
    columns = (
        "request_id",
        "fiscal_year",
        "focus_entity",
        "compare_entity",
        "share_code",
    )
    request_rows = [
        dict(zip(columns, (request_id, 2024, *pair)))
        for request_id, pair in enumerate(pairs)
    ]
    assert rows(
        requests.compare_requested_shares(
            ledger, make_dataframe(spark, "view_requests", request_rows)
        )
    ) == [
        (0, 20.0, 45.0, 25.0, "less"),
        (1, 80.0, 30.0, 50.0, "more"),
        (2, 25.0, 25.0, 0.0, "same"),
    ]


def test_budget_shares_by_year(ledger):
    comparison = shares.compare_share_to_peers_by_year(ledger, YEARS, "10", "A")
    assert rows(comparison) == [(2023, None, 100.0), (2024, 80.0, 55.0)]
    expected_series = [
        ("focus", 2024, 80.0),
        ("peer_mean", 2023, 100.0),
        ("peer_mean", 2024, 55.0),
    ]
    assert (
        rows(shares.build_budget_share_series(ledger, YEARS, "10", "A"))
        == expected_series
    )
    series_with_gaps = shares.build_share_series_per_entity(ledger, YEARS, "10").filter(
        "entity = 'A'"
    )
    actual = rows(series_with_gaps, "series", "fiscal_year", "share_pct")
    assert actual == [("focus", 2023, None), *expected_series]


def test_per_capita_spending_vs_peer_mean(ledger):
    means = per_capita.compute_per_capita_means(ledger, YEARS).filter(
        "grain != 'function_year'"
    )
    assert_same_rows(
        means,
        [
            ("function", "04", None, 2, (2 + 4.5) / 2),
            ("function", "10", None, 3, (8 + 3 + 1) / 3),
            ("function", "12", None, 1, 2.5),
            ("year", None, 2023, 1, 1.0),
            ("year", None, 2024, 5, 20 / 5),
            ("overall", None, None, 6, 21 / 6),
        ],
    )
    assert rows(per_capita.per_capita_series(ledger, YEARS, "10", "A")) == [
        ("focus", "10", 2024, 8.0),
        ("peer_mean", "10", 2023, 1.0),
        ("peer_mean", "10", 2024, 5.5),
    ]
    gaps = per_capita.per_capita_gap(ledger, YEARS, "10").select("entity", "gap_pct")
    assert_same_rows(gaps, [("A", 250 / 5.5), ("B", -250 / 5.5), ("C", 0.0)])


def test_unprocessed_ranking_with_state_key_can_keep_null_shares(ledger):
    keys = ("entity", "state_code", "function_label")
    ranking = unprocessed.rank_unprocessed_shares(
        ledger, 2024, 1000, n=2, keys=keys, drop_null=False
    )
    assert rows(ranking) == [
        (1, "A", "AA", "10", 1000, 140, 14.0),
        (2, "B", "AA", "04", 1000, None, None),
    ]
    assert unprocessed.rank_unprocessed_shares(ledger, 2024, 1000).count() == 1


def test_stage_reconciliation_identifies_bottleneck(ledger):
    stages = unprocessed.reconcile_stages(ledger).filter(
        "entity = 'A' AND function_code = '10'"
    )
    assert rows(stages) == [
        ("A", 2024, "10", 1000, 850, 800, 140, 50, 10, 0, "verification")
    ]


def test_peer_groups_by_state_and_population_band(spark):
    expenses = [
        *make_execution_rows("A", "10", 100, 50, population=9_999),
        *make_execution_rows("B", "10", 100, 70, population=10_000),
        *make_execution_rows("C", "10", 100, 90, population=99_999, state_code=None),
    ]
    actual = groups.execution_vs_group_peers(make_ledger(spark, expenses), 2024)
    assert rows(actual, "entity", "peer_group", "peer_count", "difference_pp") == [
        ("A", "AA", 2, -10.0),
        ("A", "under_10k", 1, 0.0),
        ("B", "10k_to_100k", 2, -10.0),
        ("B", "AA", 2, 10.0),
        ("C", "10k_to_100k", 2, 10.0),
        ("C", None, None, None),
    ]
