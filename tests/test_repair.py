"""Test ledger repair and report version history."""

from collections import Counter
from datetime import datetime, timedelta

from outlay.plans.history import ledger_as_of, store_history, aggregate_version_totals
from outlay.plans.repair import repair_ledger
from outlay.queries import loading, quality
from outlay.sources.tables import read_table
from outlay.vocabulary import PAID
from tests.support import plain
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import (
    make_expense,
    make_filing_rows,
    make_dataframe,
    read_rows,
    run_duckdb,
    write_input_tables,
)


def test_repaired_ledger_matches_reference(spark, data_dir):
    expenses = read_rows(data_dir, "expenses")
    entity_map = {
        row[0]: row[1]
        for row in rows(run_duckdb(data_dir, quality.ENTITY_IDENTITY_SQL))
    }
    account_map = {
        raw_account: match
        for raw_account, _, match, _ in plain.brute_force_matches(expenses)
        if match
    }
    stage_counts = Counter(
        expense["stage"] for expense in expenses if expense["stage"] is not None
    )
    stage_map = {
        stage: min(
            (
                variant
                for variant in stage_counts
                if variant.strip().lower() == stage.strip().lower()
            ),
            key=lambda variant: (-stage_counts[variant], variant),
        )
        for stage in stage_counts
    }
    expected = []
    for (entity, _), report in plain.group_records(
        expenses, "entity", "fiscal_year"
    ).items():
        row_counts = Counter(tuple(expense.values()) for expense in report)
        is_duplicated = entity is not None and all(
            count % 2 == 0 for count in row_counts.values()
        )
        for (
            _,
            *entity_attrs,
            stage,
            account,
            amount,
            year,
        ), count in row_counts.items():
            repaired = (
                entity_map.get(entity),
                *entity_attrs,
                stage_map.get(stage),
                account_map.get(account, account),
            )
            expected += [(*repaired, amount, year, entity, stage, account)] * (
                count >> is_duplicated
            )
    assert_same_rows(loading.repair_ledger(spark, data_dir), expected)


def test_repairs_are_applied_and_counted_by_type(spark, tmp_path):
    expenses = [
        *[make_expense("Doubled", "10 - Saúde")] * 25_000,
        *[make_expense(None, "10 - Saúde")] * 2,
        make_expense(
            "Old", "10-Saúde", f"\xa0{PAID.upper()}", year=2023, entity_code=1
        ),
        *[make_expense("New", "10-Saúde", entity_code=1)] * 3,
    ]
    tables = repair_ledger(make_dataframe(spark, "expenses", expenses), str(tmp_path))
    expected_counts = {"account": 4, "doubled_report": 12_500, "entity": 1, "stage": 1}
    assert (
        dict(rows(tables["repairs"])) == expected_counts
        and tables["removed"].count() == 12_500
    )
    assert Counter(rows(tables["ledger"], "entity", "stage", "account")) == {
        (entity, PAID, "10 - Saúde"): count
        for entity, count in {"Doubled": 12_500, None: 2, "New": 4}.items()
    }


def test_filing_that_arrives_after_its_correction_never_takes_effect(spark, tmp_path):
    filings = [
        *make_filing_rows(1, 10, [make_expense("A", "10", amount=2)]) * 2,
        *make_filing_rows(
            2, 20, [make_expense("A", "10", amount=3)], delay=timedelta(days=9)
        ),
        *make_filing_rows(3, 25, [make_expense("A", "10", amount=4)]),
    ]
    input_dir = write_input_tables(
        tmp_path, expenses=[make_expense("A", "10")], late_filings=filings
    )
    tables = (
        read_table(spark, input_dir, name) for name in ("expenses", "late_filings")
    )
    history = store_history(*tables, f"{input_dir}/history")
    assert rows(
        aggregate_version_totals(history),
        "version_no",
        "superseded_at",
        "status",
        "paid",
    ) == [
        (1, datetime(2026, 1, 11, 1), "superseded", 1),
        (2, datetime(2026, 1, 26, 1), "superseded", 2),
        (3, datetime(2026, 1, 26, 1), "overtaken", 3),
        (4, None, "current", 4),
    ]
    for day, amount in {5: 1, 11: 2, 25: 2, 31: 4}.items():
        assert rows(ledger_as_of(history, datetime(2026, 1, day, 1)), "amount") == [
            (amount,)
        ]
