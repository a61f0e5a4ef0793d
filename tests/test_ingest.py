"""Test full loads, line validation, and SQL queries on the stored ledger."""

import pytest
from pyspark.sql import functions as F

from outlay.plans import ingest
from outlay.queries import loading
from outlay.queries.catalog import FUNCTION_CASCADE_SQL
from outlay.queries.sql_parts import IS_EXECUTION, WITH_LEDGER, stage_totals_sql
from outlay.schemas import LEDGER_COLUMNS
from outlay.sources.store import open_ledger, run_sql, store_ledger
from outlay.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import (
    CSV_HEADER,
    make_zip_archive,
    make_expense,
    make_dataframe,
    make_file_row,
    make_ledger,
    read_rows,
    make_csv_record,
    report,
    run_duckdb,
    write_input_tables,
)

CLOSING_CHECK_SQL = f"""{WITH_LEDGER}
SELECT row_number() OVER (ORDER BY rate DESC, entity, state_code, function_label) AS position,
    fiscal_year, entity, state_code, function_label, committed, paid, rate::DOUBLE
FROM {stage_totals_sql("fiscal_year, entity, state_code, function_label", IS_EXECUTION)}
WHERE fiscal_year = (SELECT max(fiscal_year) - 1 FROM expenses) QUALIFY position <= 10
"""


def make_archives_df(spark, *years: int):
    files = [
        make_file_row(
            f"{year}/a.zip", make_zip_archive(("r.csv", report(make_csv_record())))
        )
        for year in years
    ]
    return make_dataframe(
        spark, "report_archives", [*files, make_file_row("2019/a.zip", b"PK")]
    )


def test_post_load_check_matches_reference_sql(spark, data_dir, tmp_path):
    records = list(plain.iter_archive_records(read_rows(data_dir, "report_archives")))
    expected = run_duckdb(
        write_input_tables(tmp_path, expenses=records), CLOSING_CHECK_SQL
    )
    assert_same_rows(loading.ingest_end_to_end(spark, data_dir), expected)


def test_consolidated_ledger_matches_reference_sql(spark, data_dir, tmp_path):
    records = list(
        plain.iter_yearly_report_records(read_rows(data_dir, "report_files"))
    )
    expected = run_duckdb(
        write_input_tables(tmp_path, expenses=records), FUNCTION_CASCADE_SQL
    )
    assert_same_rows(
        loading.consolidate_reports(spark, data_dir), expected.select(LEDGER_COLUMNS)
    )


def test_load_overwrites_ledger_unless_no_records_are_extracted(
    spark, configure, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    output_dir = tmp_path / "new" / "folder"
    ingest.load_archives(make_archives_df(spark, 2020), str(output_dir))
    load_result = ingest.load_archives(
        make_archives_df(spark, 2023, 2024), str(output_dir)
    )
    assert load_result.ledger.columns == list(LEDGER_COLUMNS)
    assert rows(spark.read.parquet(f"{output_dir}/year_counts")) == [
        (2023, 1, 1),
        (2024, 1, 1),
    ]

    paths_before = sorted(output_dir.rglob("*"))
    failed_load = ingest.load_archives(make_archives_df(spark), str(output_dir))
    assert failed_load.ledger is None and failed_load.check.isEmpty()
    assert rows(failed_load.log, "status", "reason") == [
        ("unreadable", "BadZipFile: File is not a zip file")
    ]
    assert sorted(output_dir.rglob("*")) == paths_before


def test_failed_write_leaves_existing_ledger_readable(spark, tmp_path):
    existing_ledger = make_ledger(
        spark, [make_expense("A", "10"), make_expense("A", "x", year=2023)]
    )
    store_ledger(existing_ledger, str(tmp_path))
    new_ledger = make_ledger(spark, [make_expense("B", "10")])
    failing_ledger = new_ledger.withColumn(
        "stage", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store_ledger(failing_ledger, str(tmp_path))
    assert rows(open_ledger(spark, str(tmp_path)), "entity") == [("A",), ("A",)]
    store_ledger(new_ledger, str(tmp_path))
    assert rows(open_ledger(spark, str(tmp_path)), "entity") == [("B",)]


def test_ledger_with_extra_columns_links_renamed_entity(spark, tmp_path):
    renamed_record = make_csv_record("New")
    reports = {
        2021: report(make_csv_record("Old"), make_csv_record("")),
        2022: report(
            f"1.234;{make_csv_record('Old')};late",
            header=f"Cod.Ente;{CSV_HEADER};Observação",
        ),
        2023: report(
            f"{renamed_record};1234;x",
            f"{renamed_record};?",
            header=f"{CSV_HEADER};Cod.Ente;N.º",
        ),
    }
    files = [
        make_file_row(f"{year}/a.zip", make_zip_archive(("r.csv", data)))
        for year, data in reports.items()
    ]
    archives = make_dataframe(spark, "report_archives", files)
    ingest.load_archives(archives, f"{tmp_path}/out", keep_extras=True)
    stored = open_ledger(spark, f"{tmp_path}/out/ledger").filter("entity = 'New'")
    assert rows(stored, "entity_code_text", "`extra_N.º`") == [
        ("1234", "x"),
        ("?", None),
    ]

    input_dir = write_input_tables(tmp_path, report_archives=files)
    assert rows(loading.ingest_linked_entities(spark, input_dir)) == [
        ("New", 2023, 2, 1, 0, 1234, "New", 2, 3),
        ("Old", 2021, 1, 0, 0, None, "New", 2, 3),
        ("Old", 2022, 1, 1, 1, 1234, "New", 2, 3),
        (None, 2021, 1, 0, 0, None, None, None, None),
    ]


def test_entity_linking_preserves_row_counts(spark, data_dir):
    records = plain.iter_archive_records(read_rows(data_dir, "report_archives"))
    reports = plain.group_records(records, "entity", "fiscal_year")
    actual = loading.ingest_linked_entities(spark, data_dir)[
        ["entity", "fiscal_year", "row_count"]
    ]
    assert_same_rows(
        actual, [(*key, len(report_rows)) for key, report_rows in reports.items()]
    )


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        store_ledger(make_ledger(spark, [make_expense("A", "10")]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_reports_outside_year_directories_are_skipped(spark, tmp_path):
    paths = ["2024/a.csv", "drafts/a.csv", "2024/a.txt"]
    files = [make_file_row(path, report(make_csv_record())) for path in paths]
    tables = ingest.consolidate_reports(
        make_dataframe(spark, "report_files", files), str(tmp_path)
    )
    assert rows(tables["year_counts"]) == [(2024, 1, 1)]
    assert rows(tables["set_aside"], "file_path", "status") == [
        ("drafts/a.csv", "bad_folder")
    ]


def test_each_line_is_either_accepted_or_quarantined(spark, dirty_dir, tmp_path):
    lines = read_table(spark, dirty_dir, "report_lines")
    tables = ingest.validate_and_store_lines(lines, str(tmp_path))
    accepted, quarantined = (
        rows(tables[name], "line_id") for name in ("accepted", "quarantined")
    )
    assert accepted and sorted(accepted + quarantined) == rows(lines, "line_id")
    assert rows(tables["counts"].groupBy().sum()) == [(len(accepted), len(quarantined))]
    assert tables["quarantined"].drop("reasons").exceptAll(lines).isEmpty()


@pytest.mark.parametrize(
    ("condition", "values", "count"),
    [
        ("entity = :name", {"name": "d'Além"}, 1),
        ("entity = ?", ["x' OR '1' = '1"], 0),
        ("array_contains(:codes, function_code)", {"codes": []}, 0),
        (
            "array_contains(:codes, function_code)",
            {"codes": [f"{i}" for i in range(300)]},
            2,
        ),
    ],
)
def test_run_sql_binds_scalar_and_list_parameters(
    spark, tmp_path, condition, values, count
):
    store_ledger(
        make_ledger(spark, [make_expense("d'Além", "10"), make_expense("B", "12")]),
        str(tmp_path),
    )
    open_ledger(spark, str(tmp_path))
    assert (
        run_sql(spark, f"SELECT * FROM ledger WHERE {condition}", values).count()
        == count
    )
