"""Tests for reloading a year and merging filings into the stored raw ledger."""

import shutil
from pathlib import Path

import pytest

from outlay.plans.corrections import YearlyLedger
from outlay.queries.loading import MERGE_LATE_FILINGS_SQL
from outlay.sources import versioned
from outlay.sources.partitioned import PartitionedTable
from outlay.sources.tables import read_table
from tests.support.compare import assert_same_rows, rows
from tests.support.stops import InjectedFailure, inject_failure_at
from tests.support.tables import (
    make_expense,
    make_filing_rows,
    make_dataframe,
    read_rows,
    count_rows_written,
    run_duckdb,
)


@pytest.fixture
def ledger(spark, tmp_path) -> YearlyLedger:
    yearly_ledger = YearlyLedger(spark, str(tmp_path))
    expenses = [
        make_expense(entity, "10", year=year)
        for entity in "AB"
        for year in (2023, 2024)
    ]
    yearly_ledger.store(make_dataframe(spark, "expenses", expenses))
    return yearly_ledger


def get_partition_mtimes(root: Path, year: int) -> dict[Path, int]:
    partition_dir = root / f"ledger/fiscal_year={year}"
    return {path: path.stat().st_mtime_ns for path in partition_dir.iterdir()}


def collect_amounts(ledger: YearlyLedger) -> list[tuple]:
    return rows(ledger.rows().filter("fiscal_year = 2024"), "entity", "amount")


def test_reload_overwrites_only_target_year_and_empty_reload_is_noop(
    spark, ledger, tmp_path
):
    mtimes_before = get_partition_mtimes(tmp_path, 2023)
    export = [
        {"fiscal_year": year, "entity": "C", "amount_text": "7,00"}
        for year in (2023, 2024)
    ]
    for batch in (export, export, []):
        ledger.reload_year(make_dataframe(spark, "report_lines", batch), 2024)
        assert collect_amounts(ledger) == [("C", 7)]
    assert get_partition_mtimes(tmp_path, 2023) == mtimes_before


def test_older_filing_does_not_overwrite_newer_filing(spark, ledger, tmp_path):
    mtimes_before = get_partition_mtimes(tmp_path, 2023)
    for filing_id, day in [(5, 20), (9, 10), (4, 20)]:
        filing_rows = make_filing_rows(
            filing_id, day, [make_expense("A", "10", amount=filing_id)]
        )
        ledger.merge(make_dataframe(spark, "late_filings", filing_rows))
        assert collect_amounts(ledger) == [("A", 5), ("B", 1)]
    assert get_partition_mtimes(tmp_path, 2023) == mtimes_before


@pytest.mark.usefixtures("as_on_a_cluster")
def test_filings_split_across_overlapping_batches_match_single_merge(
    spark, dirty_dir, tmp_path
):
    ledger = YearlyLedger(spark, str(tmp_path))
    ledger.store(read_table(spark, dirty_dir, "expenses"))
    filing_rows = read_rows(dirty_dir, "late_filings")
    for batch in (filing_rows[900:], filing_rows[:1000]):
        ledger.merge(make_dataframe(spark, "late_filings", batch))
    assert_same_rows(ledger.rows(), run_duckdb(dirty_dir, MERGE_LATE_FILINGS_SQL))
    null_entity_keys = {
        (row["filing_id"], row["line_no"])
        for row in filing_rows
        if row["entity"] is None
    }
    assert rows(ledger.quarantined(), "filing_id", "line_no") == sorted(
        null_entity_keys
    )


def test_timezone_aware_timestamps_match_stored_filing(spark, ledger, configure):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    for row in make_filing_rows(
        1, 1, [make_expense("A", "10", amount=5), make_expense("A", "12", amount=6)]
    ):
        batch = make_dataframe(spark, "late_filings", [row])
        ledger.merge(batch.withColumn("filed_at", batch.filed_at.cast("timestamp_ltz")))
    assert collect_amounts(ledger) == [("A", 5), ("A", 6), ("B", 1)]


def test_failure_during_partition_swap_loses_no_data(
    spark, ledger, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "UPSERTS_PER_COMPACTION", 1)
    filings = make_dataframe(
        spark,
        "late_filings",
        make_filing_rows(1, 1, [make_expense("A", "10", amount=5)]),
    )
    with pytest.raises(InjectedFailure), inject_failure_at(
        PartitionedTable, "replace_partitions"
    ):
        ledger.merge(filings)
    # Simulate the worst case: the old partition is deleted but the new one is not yet in place.
    shutil.rmtree(tmp_path / "ledger/fiscal_year=2024")
    ledger.merge(filings)
    assert collect_amounts(ledger) == [("A", 5), ("B", 1)]
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 4


@pytest.mark.parametrize("entities", [30, 300])
def test_merge_writes_only_filing_rows_and_one_tombstone(spark, tmp_path, entities):
    ledger = YearlyLedger(spark, str(tmp_path))
    ledger.store(
        make_dataframe(
            spark,
            "expenses",
            [make_expense(f"Town {i}", "10") for i in range(entities)],
        )
    )
    filings = make_dataframe(
        spark,
        "late_filings",
        make_filing_rows(1, 1, [make_expense("Town 7", "10", amount=5)] * 3),
    )
    assert count_rows_written(tmp_path, lambda: ledger.merge(filings)) == 4
    assert ledger.rows().count() == entities + 2
