"""Test reconciliation of function totals against detail rows, including its shuffle cost."""

import re
from decimal import Decimal

from outlay.operators.audits import hierarchy_reconciliation
from outlay.operators.ledger import MEASURE_STAGES
from outlay.queries import quality
from outlay.vocabulary import FUNCTIONS_TOTAL, INTRA_BUDGET_TOTAL, PAID
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_costs
from tests.support.tables import make_expense, make_ledger, write_input_tables

# All rows in these tests are synthetic, including the misspelt and incomplete ones.


def test_each_stage_spelling_is_reconciled_separately(spark):
    stages = [*MEASURE_STAGES.values(), PAID.upper(), f"{PAID} ", "", "1"]
    expenses = [
        make_expense("A", account, stage, amount)
        for diff, stage in enumerate(stages, start=1)
        for account, amount in (
            ("04 - Own", 10 + diff),
            ("04.122 - Part", 7),
            ("FU04 - Rest", 3),
        )
    ]
    assert_same_rows(
        hierarchy_reconciliation(make_ledger(spark, expenses)),
        [
            ("A", 2024, stage, "04", 10 + diff, 10, diff, "mismatch")
            for diff, stage in enumerate(stages, start=1)
        ],
    )


def test_reconciliation_includes_duplicates_and_ignores_null_keys(spark):
    max_amount = Decimal("9999999999999999.99")
    expenses = [
        *[make_expense("A", "00", amount=max_amount)] * 20,
        *[make_expense("A", "99.001", amount=-2)] * 2,
        make_expense("A", "10", amount=None),
        make_expense("A", "10.301", amount=5),
        make_expense("A", "12", amount=5),
        make_expense("A", "FU12", amount=None),
        *(
            make_expense("A", account)
            for account in ("15", "FU15", "4 - x", FUNCTIONS_TOTAL, "", None)
        ),
        make_expense("A", "16", amount=None),
        make_expense("A", "17", stage=None),
        make_expense(None, "17"),
    ]
    assert_same_rows(
        hierarchy_reconciliation(make_ledger(spark, expenses)),
        [
            ("A", 2024, PAID, "00", 20 * max_amount, 0, 20 * max_amount, "no_detail"),
            ("A", 2024, PAID, "99", 0, -4, 4, "no_function"),
            ("A", 2024, PAID, "10", 0, 5, -5, "mismatch"),
            ("A", 2024, PAID, "12", 5, 0, 5, "mismatch"),
        ],
    )
    assert hierarchy_reconciliation(make_ledger(spark, [])).isEmpty()


def test_shuffle_excludes_grand_totals_and_standard_stage_names(spark, tmp_path):
    accounts = ("10", "10.301", FUNCTIONS_TOTAL, INTRA_BUDGET_TOTAL)
    expenses = [
        make_expense("A", account, stage)
        for account in accounts
        for stage in MEASURE_STAGES.values()
    ]
    input_dir = write_input_tables(tmp_path, expenses=expenses)
    with recorded_costs(spark) as costs:
        assert not quality.hierarchy_reconciliation(spark, input_dir).collect()
    assert sum(costs.shuffles) == len(MEASURE_STAGES)
    (partition_keys,) = set(
        re.findall(r"hashpartitioning\(([^)]*)\)", "".join(costs.plans))
    )
    assert not re.search(r"\b(stage|function_code)#", partition_keys)
