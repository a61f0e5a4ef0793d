"""Tests that archive scanning, ingest logging and extraction match a standard-library reference."""

import hashlib
import re
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from outlay.operators.downloads import duplicate_exports
from outlay.plans.extraction import extract_archives
from outlay.plans.ingest import consolidate_reports, load_archives
from outlay.queries import loading
from outlay.sources.archives import build_ingest_log, scan_archives
from outlay.sources.files import read_folder, stream_folder
from tests.support import plain
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import (
    make_zip_archive,
    make_dataframe,
    make_file_row,
    read_rows,
    make_csv_record,
    report,
    write_files,
)

ANY_ARCHIVE_PATTERN = re.compile(r"[^/]+/[^/]*\.zip")


def log_of(files):
    return build_ingest_log(files, scan_archives(files))


def get_ingest_outcomes(file: dict) -> list[tuple]:
    """Return the expected (path, member, status, row count) ingest log entries for an archive."""
    path = file["file_path"]
    members = plain.extract_csv_members(file["file_bytes"])
    if not plain.YEARLY_ARCHIVE_PATTERN.fullmatch(path):
        return [(path, None, "bad_folder", None)]
    if not members:
        return [(path, None, "unreadable" if members is None else "no_csv", None)]
    return [
        (path, name, "extracted", len(plain.parse_report_records(data)))
        for _, name, data in members
    ]


def test_yearly_archive_scan_matches_reference(spark, data_dir):
    actual = loading.zip_csv_scan(spark, data_dir)
    expected = plain.iter_archive_records(read_rows(data_dir, "report_archives"))
    assert_same_rows(actual, plain.select_columns(expected, actual.columns))


def test_ingest_report_covers_every_folder_archive_and_member(spark, data_dir):
    files = [
        file | {"folder": file["file_path"].split("/")[0]}
        for file in read_rows(data_dir, "report_archives")
        if "/" in file["file_path"]
    ]
    expected = []
    for (folder,), folder_files in plain.group_records(files, "folder").items():
        archives = [
            file
            for file in folder_files
            if ANY_ARCHIVE_PATTERN.fullmatch(file["file_path"])
        ]
        entries = [
            entry for file in archives for entry in get_ingest_outcomes(file)
        ] or [(None, None, "no_zip", None)]
        row_counts = [entry[-1] for entry in entries if entry[-1] is not None]
        expected += [
            (folder, *entry, len(row_counts), sum(row_counts)) for entry in entries
        ]
    assert_same_rows(loading.ingest_report(spark, data_dir), expected)


def test_duplicate_exports_match_reference(spark, data_dir):
    records = plain.iter_archive_records(read_rows(data_dir, "report_archives"))
    content_columns = ["stage", "account", "amount"]
    expected = []
    for (entity, year), lines in plain.group_records(
        records, "entity", "fiscal_year"
    ).items():
        exports = plain.group_records(lines, "archive_path", "member_no").values()
        versions = {
            frozenset(
                Counter(plain.select_columns(export, content_columns)).items()
            ): len(export)
            for export in exports
        }
        if entity is not None and len(exports) > 1:
            duplicate_row_count = len(lines) - sum(versions.values())
            expected.append(
                (
                    entity,
                    year,
                    len(exports),
                    len(versions),
                    len(lines),
                    duplicate_row_count,
                )
            )
    assert_same_rows(loading.repeated_exports(spark, data_dir), expected)


def test_export_versions_ignore_row_order_and_number_format_but_not_counts_or_null_position(
    spark,
):
    record_a = make_csv_record(amount="1.000,00")
    record_b = make_csv_record(account="x", stage="")
    members = [
        report(record_a, record_a, record_b),
        report(record_b, make_csv_record(amount="1000"), record_a),
        report(record_a, record_b, record_b),
        report(record_a, record_a, make_csv_record(account="", stage="x")),
    ]
    files = [
        make_file_row(f"2024/{i}.zip", make_zip_archive(("r.csv", data)))
        for i, data in enumerate(members)
    ]
    actual = duplicate_exports(
        scan_archives(make_dataframe(spark, "report_archives", files))
    )
    assert rows(actual) == [("Alfa", 2024, 4, 3, 12, 3)]


def test_corrupt_archive_yields_all_rows_or_none(spark):
    # Synthetic archives, each with one byte deliberately corrupted or the end truncated.
    valid_archive = make_zip_archive(("r.csv", report(*[make_csv_record()] * 5)))
    rng = Random(3)
    corrupted = [
        valid_archive[:i] + rng.randbytes(1) + valid_archive[i + 1 :]
        for i in range(len(valid_archive))
    ]
    corrupted += [valid_archive[:i] for i in range(len(valid_archive))]
    files = [
        make_file_row(f"2024/{i}.zip", content) for i, content in enumerate(corrupted)
    ]
    log = log_of(make_dataframe(spark, "report_archives", files))
    assert log.count() == len(files)
    assert set(rows(log, "status", "row_count")) == {
        ("extracted", 5),
        ("unreadable", None),
    }


def test_extracted_files_match_archive_members(spark, data_dir):
    members = {
        (file["file_path"], member_no): (name, data)
        for file in read_rows(data_dir, "report_archives")
        if ANY_ARCHIVE_PATTERN.fullmatch(file["file_path"])
        for member_no, name, data in plain.extract_csv_members(file["file_bytes"]) or []
    }
    extracted = loading.extract_archives(spark, data_dir).collect()
    assert len({row.output_path for row in extracted}) == len(extracted) == len(members)
    for row in extracted:
        name, data = members[row.archive_path, row.member_no]
        path = Path(row.output_path)
        assert (row.member_name, path.read_bytes(), path.parent.name) == (
            name,
            data,
            row.folder,
        )
        assert (row.size_bytes, row.sha256) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_extraction_is_idempotent_and_prevents_path_traversal(spark, tmp_path):
    # Synthetic malicious names that attempt file name collisions and path traversal.
    malicious_archive = make_zip_archive(
        ("r.csv", b"1"), ("r.csv", b"2"), ("../../../r.csv", b"3")
    )
    contents = {
        "2024/a.zip": malicious_archive,
        "../a.zip": malicious_archive,
        "2023/b.zip": b"PK",
        "2022/c.txt": b"",
    }
    files = make_dataframe(
        spark, "report_archives", [make_file_row(*item) for item in contents.items()]
    )
    for _ in range(2):
        log = extract_archives(files, str(tmp_path / "out"))
        extracted_paths = list(tmp_path.rglob("*.csv"))
        assert sorted(extracted_paths) == sorted(
            (tmp_path / "out/reports/2024").iterdir()
        )
        assert sorted(path.read_bytes() for path in extracted_paths) == [
            b"1",
            b"2",
            b"3",
        ]
    assert rows(log.filter("reason IS NOT NULL"), "folder", "status") == [
        ("..", "bad_folder"),
        ("2022", "no_zip"),
        ("2023", "unreadable"),
    ]


def test_read_folder_includes_empty_files_and_folders(spark, tmp_path):
    root = tmp_path / "down loads"
    valid_archive = make_zip_archive(("r.csv", report(make_csv_record())))
    write_files(
        root,
        [
            make_file_row("2024/ç (1)+%20.zip", valid_archive),
            make_file_row("2024/b.zip", b""),
        ],
    )
    (root / "2023").mkdir()
    log = log_of(read_folder(spark, f"{root}/"))
    assert rows(log, "folder", "archive_path", "status") == [
        ("2023", None, "no_zip"),
        ("2024", "2024/b.zip", "unreadable"),
        ("2024", "2024/ç (1)+%20.zip", "extracted"),
    ]


def test_files_spark_treats_as_hidden_are_loaded_once(spark, tmp_path, caplog):
    paths = ["2024/.c.zip", "2024/_b.zip", "2024/_d=1.zip", "2024/a.zip", "_old/a.zip"]
    files = [
        make_file_row(path, make_zip_archive(("r.csv", report(make_csv_record(path)))))
        for path in paths
    ]
    root = write_files(tmp_path / "in", [*files, make_file_row("2024/_SUCCESS", b"")])
    result = load_archives(read_folder(spark, root), str(tmp_path / "out"))
    assert rows(result.ledger, "entity") == [(path,) for path in paths[:4]]
    assert rows(result.log, "archive_path") == [(path,) for path in paths]
    stream_folder(spark, root)
    assert "skips 3 empty or hidden files, such as 2024/.c.zip" in caplog.text


def test_reextracting_changed_download_leaves_no_stale_files(spark, tmp_path):
    member = ("r.csv", report(make_csv_record(amount="100,00")))
    before = {
        f"2024/{name}.zip": make_zip_archive(member)
        for name in ("changed", "renamed", "withdrawn")
    }
    after = {
        "2024/changed.zip": make_zip_archive(("note.txt", b"x"), member),
        "2024/b.zip": make_zip_archive(member),
    }
    for download in (before, after):
        files = make_dataframe(
            spark,
            "report_archives",
            [make_file_row(*item) for item in download.items()],
        )
        log = extract_archives(files, str(tmp_path))
    staged = read_folder(spark, f"{tmp_path}/reports")
    assert rows(log, "output_path") == [
        (f"{tmp_path}/reports/{path}",) for (path,) in rows(staged, "file_path")
    ]
    ledger = consolidate_reports(staged, f"{tmp_path}/out")["ledger"]
    assert rows(ledger, "amount") == [(100,), (100,)]
