"""Test indicator business rules against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from outlay.operators import (
    catalog,
    coverage,
    execution,
    per_capita,
    shares,
    subfunctions,
    unprocessed,
)
from outlay.operators.ledger import filter_ledger
from outlay.vocabulary import COMMITTED, FUNCTIONS_TOTAL, UNPROCESSED, VERIFIED_UNPAID
from tests.support.compare import rows
from tests.support.tables import make_execution_rows, make_expense, make_ledger

HEALTH = "10 - Saúde"


def test_hierarchy_levels_are_not_double_counted(spark):
    amounts = {
        FUNCTIONS_TOTAL: 1500,
        HEALTH: 1500,
        "10.301 - x": 1200,
        "FU10 - Demais": 300,
    }
    ledger = make_ledger(
        spark,
        [make_expense("A", name, amount=value) for name, value in amounts.items()],
    )
    assert rows(shares.spend_composition(ledger, 2024)) == [("A", HEALTH, 1500, 100.0)]
    hierarchy = subfunctions.build_spending_hierarchy(ledger, 2024)
    assert rows(hierarchy.filter("node_level = 'root'"), "paid") == [(1200,)]


def test_function_uses_most_recently_introduced_label(spark):
    accounts = [
        ("10 - Old", 2020),
        ("10 - New", 2021),
        ("10 - Old", 2022),
        ("10.301 - x", 2019),
    ]
    ledger = make_ledger(
        spark, [make_expense("A", account, year=year) for account, year in accounts]
    )
    assert rows(ledger, "function_label") == [("10 - New",)] * 4


def test_hierarchy_pairs_match_parent_by_code_and_keep_orphans(spark):
    accounts = ["04 - A", HEALTH, "04.122 - G", "10.122 - G", "99.001 - X"]
    ledger = make_ledger(spark, [make_expense("A", account) for account in accounts])
    assert rows(catalog.hierarchy_pairs(ledger)) == [
        ("04.122 - G", "04 - A"),
        ("10.122 - G", HEALTH),
        ("99.001 - X", None),
    ]


def test_rates_are_null_for_missing_stage_and_not_clamped(spark):
    cases = dict(
        zip("ABCDEF", [(100, 120), (100, 0), (100, None), (0, 5), (None, 5), (400, 49)])
    )
    expenses = [
        row
        for name, amounts in cases.items()
        for row in make_execution_rows(name, HEALTH, *amounts)
    ]
    actual = execution.execution_rates(make_ledger(spark, expenses), 2024)
    rates = dict(rows(actual, "entity", "rate_pct"))
    assert rates == {"A": 120.0, "B": 0.0, "C": None, "D": None, "E": None, "F": 12.3}


def test_subfunction_rates_default_to_zero_only_if_all_sibling_payments_are_missing(
    spark,
):
    expenses = [
        *make_execution_rows("A", HEALTH, 1, 1),
        *make_execution_rows("A", "10.001", 100, None),
        *make_execution_rows("A", "10.002", 100, None),
        *make_execution_rows("B", "10.001", 100, 50),
        *make_execution_rows("B", "10.002", 100, None),
    ]
    rates = execution.subfunction_execution(make_ledger(spark, expenses), 2024)
    assert [row[-1] for row in rows(rates)] == [0.0, 0.0, 50.0, None]


def test_peer_mean_is_unweighted_and_includes_the_entity(spark):
    ledger = make_ledger(
        spark,
        make_execution_rows("A", HEALTH, 100, 30)
        + make_execution_rows(None, HEALTH, 1000, 900),
    )
    assert rows(execution.execution_vs_peers(ledger, 2024)) == [
        ("A", HEALTH, 30.0, 60.0, -30.0)
    ]
    assert rows(execution.relative_execution_index(ledger, 2024, ["16", "10"])) == [
        ("A", "10", 2, 50.0, 100.0),
        ("A", "16", 1, 0.0, 100.0),
    ]
    dispersion = execution.execution_dispersion(ledger, 2024, min_entities=2)
    assert rows(dispersion) == [(HEALTH, 2, 60.0, 30.0, 90.0, 42.4)]


def test_stddev_is_null_for_single_rate(spark):
    ledger = make_ledger(spark, make_execution_rows("A", HEALTH, 400, 49))
    dispersion = execution.execution_dispersion(ledger, 2024, min_entities=1)
    assert rows(dispersion) == [(HEALTH, 1, 12.3, 12.3, 12.3, None)]


def test_entities_equal_to_peer_mean_are_not_flagged(spark):
    expenses = []
    for entity in "ABC":
        expenses += make_execution_rows(
            entity, HEALTH, 10**7, 10**4
        ) + make_execution_rows(entity, "12", 1, 9_990_000)
        expenses += [make_expense(entity, HEALTH, UNPROCESSED, 70_000)]
    ledger = make_ledger(spark, expenses)
    assert unprocessed.converging_warnings(ledger, 2024).isEmpty()
    assert shares.persistent_share_gap(ledger, [2024]).isEmpty()


def test_overview_is_zero_filled_for_entity_without_rows_in_year(spark):
    ledger = make_ledger(
        spark,
        make_execution_rows("A", HEALTH, 4e9, 1e9)
        + [make_expense("B", HEALTH, year=2019)],
    )
    assert rows(execution.entity_overview(ledger, range(2020, 2025))) == [
        ("A", 2024, 4e9, 1e9, 25.0, 4.0, 1.0),
        ("B", 2024, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_budget_share_denominator_includes_all_functions(spark):
    amounts = [
        ("A", "04", 25),
        ("A", "10", 75),
        ("B", "10", 5),
        ("C", "04", 5),
        ("C", "10", -5),
    ]
    ledger = make_ledger(
        spark, [make_expense(name, code, amount=value) for name, code, value in amounts]
    )
    assert rows(shares.budget_share(ledger, 2024, "04")) == [
        ("A", 100, 25, 25.0, 25.0),
        ("C", 0, 5, None, 25.0),
    ]


@pytest.mark.parametrize(("lowest_first", "order"), [(True, "DABC"), (False, "ABDC")])
def test_ranking_breaks_ties_by_name_and_sorts_nulls_last(spark, lowest_first, order):
    cases = {"B": ("0.10", 1), "A": ("0.30", 3), "C": (1, 0), "D": ("0.01", 1)}
    expenses = [
        make_expense(name, HEALTH, amount=paid, population=population)
        for name, (paid, population) in cases.items()
    ]
    ranks = per_capita.per_capita_rank(
        make_ledger(spark, expenses), 2024, "10", lowest_first
    )
    assert rows(ranks, "position", "entity") == list(enumerate(order, start=1))


def test_minimum_commitment_threshold_is_inclusive(spark):
    expenses = [
        make_expense(entity, HEALTH, stage, amount)
        for entity, amount in {"A": "999999.99", "B": "1000000.00"}.items()
        for stage in (COMMITTED, UNPROCESSED)
    ]
    assert rows(
        unprocessed.rank_unprocessed_shares(make_ledger(spark, expenses), 2024),
        "entity",
    ) == [("B",)]


def test_only_prior_year_carryover_covers_overpayment(spark):
    carryovers = [
        ("A", UNPROCESSED, 2023),
        ("A", VERIFIED_UNPAID, 2023),
        ("B", UNPROCESSED, 2023),
    ]
    carryovers += [("C", UNPROCESSED, 2022), ("C", UNPROCESSED, 2024)]
    expenses = [
        make_expense(entity, HEALTH, stage, 10, year)
        for entity, stage, year in carryovers
    ]
    expenses += [
        row for entity in "ABC" for row in make_execution_rows(entity, HEALTH, 100, 120)
    ]
    verdicts = rows(
        unprocessed.check_overpayment_carryover(make_ledger(spark, expenses)),
        "entity",
        "verdict",
    )
    assert verdicts == [("A", "covered"), ("B", "uncovered"), ("C", "unknown")]


def test_completeness_accepts_expected_entity_count(spark):
    ledger = make_ledger(
        spark, [make_expense(entity, HEALTH) for entity in ["A", "A", "B", None]]
    )
    assert rows(coverage.completeness_by_year(ledger, expected=26)) == [
        (2024, 2, 26, 7.7)
    ]


def test_empty_filter_matches_no_rows_and_omitted_filter_matches_all(spark):
    ledger = make_ledger(spark, [make_expense("Alfa - AA", HEALTH)])
    assert filter_ledger(ledger).count() == 1
    assert filter_ledger(ledger, functions=[]).isEmpty()
    assert filter_ledger(ledger, entity="Alfa").isEmpty()
    assert filter_ledger(ledger, entity="Alfa", match="contains").count() == 1


def test_account_catalog_counts_every_row(spark):
    ledger = make_ledger(
        spark, [make_expense("A", account) for account in [HEALTH, HEALTH, "", None]]
    )
    assert rows(
        catalog.account_catalog(ledger).agg(F.count("*"), F.sum("row_count"))
    ) == [(3, 4)]
