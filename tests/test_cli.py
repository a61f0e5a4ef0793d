"""End-to-end tests of the CLI commands against the local filesystem."""

import re

import pyarrow.parquet as pq
import pytest

from outlay import cli
from outlay.sources.store import store_ledger
from outlay.vocabulary import COMMITTED
from tests.support.compare import rows
from tests.support.tables import (
    make_zip_archive,
    make_arrow_table,
    make_execution_rows,
    make_filing_rows,
    make_file_row,
    make_ledger,
    make_csv_record,
    report,
    write_files,
)

REPORT = report(
    make_csv_record("Alfa", stage=COMMITTED, amount="2.000,00"),
    make_csv_record("Alfa", amount="1500,00"),
    make_csv_record("Alfa", account="10.301 - Básica", amount="1.199,50"),
    make_csv_record("Beta", stage=COMMITTED, amount="100"),
    make_csv_record("Beta", amount="25"),
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command and returns its stdout without table cell padding."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args) -> str:
        assert cli.main([str(arg) for arg in args]) == 0
        return re.sub(r" +\|", "|", capsys.readouterr().out)

    return run_command


@pytest.fixture
def download(tmp_path) -> str:
    files = [
        make_file_row(f"{year}/a.zip", make_zip_archive(("r.csv", REPORT)))
        for year in (2023, 2024, 2025)
    ]
    return write_files(
        tmp_path / "download", [*files, make_file_row("2022/cut.zip", b"PK")]
    )


def test_pipeline_from_download_to_dashboard(run, download, tmp_path):
    ledger_path = tmp_path / "out/ledger"
    load_output = run("load", download, tmp_path / "out")
    assert (
        "|1|2024|Alfa|AA|10 - Saúde|2000.00|1500.00|75.0|" in load_output
        and "unreadable" in load_output
    )
    assert "|2025|2|2|100.0|" in run("check", ledger_path, tmp_path / "checks")
    query = "SELECT count(*) FROM ledger WHERE entity = :name"
    assert "|6|" in run("sql", ledger_path, query, "--values", '{"name": "Beta"}')
    assert "|75.0|100.0|1.5|50.0|" in run(
        "refresh", ledger_path, tmp_path / "dashboard"
    )
    view_output = run(
        "view", ledger_path, "--focus", "Alfa", "--compare", "Beta", "--function", "10"
    )
    assert (
        "|Alfa|10 - Saúde|75.0|50.0|25.0|" in view_output
        and "|comparison|" in view_output
    )
    explore_output = run(
        "explore", ledger_path, tmp_path / "study", "--focus", "Alf", "--partial-names"
    )
    assert "|execution_by_year|4|" in explore_output


def test_extract_then_consolidate(run, download, tmp_path):
    run("extract", download, tmp_path / "staging")
    assert "|2024|5|2|" in run(
        "consolidate", tmp_path / "staging/reports", tmp_path / "out"
    )


@pytest.mark.parametrize("command", ["resume", "watch"])
def test_incremental_commands_load_only_new_archives(
    spark, run, download, tmp_path, command
):
    run(command, download, tmp_path / "store")
    write_files(
        tmp_path / "download",
        [make_file_row("2025/b.zip", make_zip_archive(("r.csv", REPORT)))],
    )
    output = run(command, download, tmp_path / "store", "--ledger", tmp_path / "ledger")
    assert "|2024|5|2|" in output and "|2025|10|2|" in output
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 20


@pytest.fixture
def filings(tmp_path) -> str:
    folder = tmp_path / "filings"
    folder.mkdir()
    correction = make_filing_rows(1, 1, make_execution_rows("Alfa", "10", 100, 90))
    pq.write_table(make_arrow_table("late_filings", correction), folder / "1.parquet")
    return str(folder)


@pytest.fixture
def ledger(spark, tmp_path) -> str:
    expenses = make_execution_rows("Beta", "10", 100, 50) + make_execution_rows(
        "Beta", "10", 100, 50, year=2023
    )
    store_ledger(make_ledger(spark, expenses), f"{tmp_path}/ledger")
    return f"{tmp_path}/ledger"


def test_reload_year_then_merge_correction(spark, run, ledger, filings, tmp_path):
    reports_dir = write_files(
        tmp_path / "reports", [make_file_row("2024/r.csv", REPORT)]
    )
    assert "|2024|2|1|" in run("seed", ledger, tmp_path / "store")
    assert "|2024|5|2|" in run("reload", reports_dir, tmp_path / "store", 2024)
    assert "|2024|4|2|" in run("merge", filings, tmp_path / "store", "--ledger", ledger)
    assert spark.read.parquet(ledger).count() == 6


def test_follow_processes_filing_stream(run, ledger, filings, tmp_path):
    output = run("follow", filings, ledger, tmp_path / "live")
    assert (
        "|2024|1|1|2|100.0|" in output and "|1|Alfa|2024|10|90.0|50.0|40.0|" in output
    )


def test_report_writes_parquet_output(spark, run, empty_dir, tmp_path):
    run("report", empty_dir, "ledger_summary", "--output", tmp_path)
    assert rows(spark.read.parquet(str(tmp_path))) == [(0, 0)]


def test_load_fails_without_reports(run, tmp_path):
    with pytest.raises(SystemExit, match="No report"):
        run(
            "load",
            write_files(tmp_path, [make_file_row("2024/a.txt", b"x")]),
            tmp_path / "out",
        )
