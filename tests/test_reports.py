"""Tests that report parsing matches Python's csv module."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from outlay.queries import loading
from outlay.sources import archives, reports
from outlay.vocabulary import REQUIRED_HEADERS
from tests.support import plain
from tests.support.compare import assert_same_rows, rows
from tests.support.dirty_tables import generate_report
from tests.support.tables import (
    CSV_HEADER,
    make_zip_archive,
    make_dataframe,
    make_file_row,
    read_rows,
    make_csv_record,
    report,
)

REQUIRED_COLUMNS = list(REQUIRED_HEADERS.values())


def read_csv_file_rows(data_dir: str) -> list[dict]:
    files = read_rows(data_dir, "report_files")
    return [file for file in files if file["file_path"].lower().endswith(".csv")]


def layout(file: dict) -> tuple:
    header, records = plain.split_report(file["file_bytes"])
    year_match = re.search(
        "[0-9]{4}", file["file_bytes"].decode("latin-1").split("\n")[0]
    )
    return (
        file["file_path"],
        year_match and int(year_match[0]),
        bool(year_match) and file["file_path"].startswith(f"{year_match[0]}/"),
        ";".join(sorted(set(REQUIRED_HEADERS) - set(header))),
        ";".join(sorted(set(header) - {"", *REQUIRED_HEADERS})),
        len(records),
        sum(len(fields) != len(header) for fields in records),
    )


def test_csv_scan_returns_typed_records_for_all_files(spark, data_dir):
    actual_df = loading.locale_csv_scan(spark, data_dir)
    expected = (
        record
        for file in read_csv_file_rows(data_dir)
        for record in plain.parse_report_records(
            file["file_bytes"], file_path=file["file_path"]
        )
    )
    assert_same_rows(actual_df, plain.select_columns(expected, actual_df.columns))


def test_union_years_aligns_columns_by_header_name(spark, data_dir):
    expected = plain.iter_yearly_report_records(read_csv_file_rows(data_dir))
    columns = ["fiscal_year", *REQUIRED_COLUMNS, "entity_code_text", "remark"]
    assert_same_rows(
        loading.union_years(spark, data_dir), plain.select_columns(expected, columns)
    )


def test_year_folder_scan_counts_files_records_and_entities(spark, data_dir):
    yearly_files = [
        file | {"year": int(file["file_path"][:4])}
        for file in read_csv_file_rows(data_dir)
        if plain.YEARLY_REPORT_PATTERN.fullmatch(file["file_path"])
    ]
    expected = []
    for (year,), files in plain.group_records(yearly_files, "year").items():
        entities = [
            record["entity"] for record in plain.iter_yearly_report_records(files)
        ]
        expected.append((year, len(files), len(entities), len(set(entities) - {None})))
    assert_same_rows(loading.year_folder_scan(spark, data_dir), expected)


def test_layout_audit(spark, data_dir):
    assert_same_rows(
        loading.report_header_audit(spark, data_dir),
        map(layout, read_csv_file_rows(data_dir)),
    )


@pytest.fixture(scope="module")
def awkward_reports() -> list[bytes]:
    """Return synthetic reports, some deliberately malformed with stray and unclosed quotes."""
    rng = Random(5)
    tokens = ["a", "é", " ", "\\", ";", ";", '"b', '"', '";', "\n", "\r\n", "\0"]
    fuzzed_bodies = ("".join(rng.choices(tokens, k=60)) for _ in range(150))
    return [
        *(generate_report(rng, 60) for _ in range(10)),
        *(report(body) for body in fuzzed_bodies),
        report(make_csv_record(), header="\r\n" * 40 + CSV_HEADER),
        report(make_csv_record(), header=f"Valor;;{CSV_HEADER};Extra;Extra"),
        report(
            make_csv_record(account='"' + 'x;""\n' * 20_000 + '"'), make_csv_record()
        ),
        b'Exerc\xedcio: "2024\n\n\n'
        + f"{CSV_HEADER}\n{make_csv_record()}".encode("latin-1"),
    ]


@pytest.mark.parametrize("block_records", [1, 7, reports.BLOCK_RECORDS])
def test_files_can_be_split_at_any_record_boundary(
    spark, awkward_reports, block_records
):
    files = [
        make_file_row(f"2024/{i}.csv", content)
        for i, content in enumerate(awkward_reports)
    ]
    files_df = make_dataframe(spark, "report_files", files)
    actual_df = reports.scan_reports(files_df, block_records=block_records).filter(
        "is_record"
    )
    assert_same_rows(
        actual_df.select(*REQUIRED_COLUMNS),
        plain.select_columns(plain.iter_yearly_report_records(files), REQUIRED_COLUMNS),
    )
    assert_same_rows(reports.audit_layouts(files_df, block_records), map(layout, files))


@pytest.mark.parametrize("block_bytes", [1, 50, 4096])
def test_archive_members_can_be_split_at_any_record_boundary(
    spark, awkward_reports, block_bytes
):
    members = ((f"{i}.csv", content) for i, content in enumerate(awkward_reports))
    files = [make_file_row("2024/a.zip", make_zip_archive(*members))]
    actual_df = archives.scan_archives(
        make_dataframe(spark, "report_files", files), block_bytes
    )
    expected = plain.select_columns(plain.iter_archive_records(files), REQUIRED_COLUMNS)
    assert_same_rows(actual_df.filter("is_record").select(*REQUIRED_COLUMNS), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_file_is_parsed_across_multiple_partitions(spark):
    files_df = make_dataframe(
        spark,
        "report_files",
        [make_file_row("2024/a.csv", report(*[make_csv_record()] * 4000))],
    )
    records_df = reports.scan_reports(files_df, block_records=50).filter("is_record")
    partition_sizes = [
        size for _, size in rows(records_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1200


def test_unknown_headers_become_separate_string_columns(spark):
    files = [
        make_file_row(
            "2023/a.csv", report("A;x;y", header="Instituição;Nota.1;entity")
        ),
        make_file_row("2024/b.csv", report("z;B", header="nota.1;Instituição")),
    ]
    combined_df = reports.union_years(make_dataframe(spark, "report_files", files))
    assert combined_df.columns[-3:] == ["extra_Nota.1", "extra_entity", "extra_nota.1_"]
    assert [(row[1], *row[-3:]) for row in rows(combined_df)] == [
        ("A", "x", "y", None),
        ("B", None, None, "z"),
    ]


def test_union_years_preserves_any_number_of_extra_columns(spark):
    files = [
        make_file_row(
            f"2024/{i}.csv",
            report(f"{make_csv_record()};cell {i}", header=f"{CSV_HEADER};Own {i}"),
        )
        for i in range(1001)
    ]
    combined_table = reports.union_years(
        make_dataframe(spark, "report_files", files)
    ).toArrow()
    extra_values = [
        combined_table[f"extra_Own {i}"].drop_null().to_pylist() for i in range(1001)
    ]
    assert len(combined_table) == 1001 and extra_values == [
        [f"cell {i}"] for i in range(1001)
    ]
