"""Tests that archives are loaded exactly once, regardless of run boundaries or failures."""

from datetime import datetime

import pytest

from outlay.plans.incremental import ArchiveLedger
from outlay.queries import loading
from outlay.sources.filesystem import MarkerFileCounter
from outlay.sources.tables import stream_table
from outlay.streaming.archives import ingest_archives
from tests.support import plain
from tests.support.compare import assert_same_rows, rows
from tests.support.stops import InjectedFailure, inject_failure_at
from tests.support.tables import (
    make_zip_archive,
    make_dataframe,
    make_file_row,
    read_rows,
    make_csv_record,
    report,
)


def make_entity_archive(entity: str) -> bytes:
    return make_zip_archive(("r.csv", report(make_csv_record(entity))))


def test_totals_per_archive_after_three_runs(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "report_archives"):
        path_match = plain.YEARLY_ARCHIVE_PATTERN.fullmatch(file["file_path"])
        if path_match and plain.extract_csv_members(file["file_bytes"]) is not None:
            records = list(plain.iter_archive_records([file]))
            run_no = 1 if file["modified_at"] < datetime(2024, 1, 1) else 2
            totals = (len(records), plain.sum_amounts(records))
            expected.append((path_match[0], int(path_match[1]), run_no, *totals))
    assert_same_rows(loading.ingest_resume(spark, data_dir), expected)


def test_run_failing_before_commit_marker_leaves_no_visible_rows(spark, tmp_path):
    ledger = ArchiveLedger(spark, str(tmp_path))
    first, second, third = (
        make_file_row(f"202{i}/a.zip", make_entity_archive("ABC"[i])) for i in range(3)
    )
    ledger.load_new(make_dataframe(spark, "report_archives", [first]))
    with pytest.raises(InjectedFailure), inject_failure_at(
        MarkerFileCounter, "advance"
    ):
        ledger.load_new(
            make_dataframe(spark, "report_archives", [first, second, third])
        )
    assert rows(ledger.rows(), "entity") == [("A",)]

    ledger.load_new(make_dataframe(spark, "report_archives", [first, second]))
    assert rows(ledger.rows(), "entity", "run_no") == [("A", 1), ("B", 2)]


def test_batch_and_streaming_loads_cannot_share_ledger(spark, empty_dir, tmp_path):
    ArchiveLedger(spark, str(tmp_path)).load_new(
        make_dataframe(spark, "report_archives", [])
    )
    with pytest.raises(ValueError, match="is loaded by runs"):
        ingest_archives(
            stream_table(spark, empty_dir, "report_archives"), str(tmp_path)
        )


def test_modified_archive_is_reprocessed_only_if_previously_rejected(spark, tmp_path):
    ledger = ArchiveLedger(spark, str(tmp_path))
    contents = {
        "2024/a.zip": make_entity_archive("A"),
        "2024/b.zip": b"PK",
        "x/c.zip": b"",
    }
    original_files = [
        make_file_row(path, content) for path, content in contents.items()
    ]
    modified_files = [
        make_file_row(f"2024/{name}.zip", make_entity_archive(f"new {name}"), year=2026)
        for name in "ab"
    ]
    ledger.load_new(make_dataframe(spark, "report_archives", original_files))
    ledger.load_new(
        make_dataframe(spark, "report_archives", [*modified_files, original_files[-1]])
    )
    assert rows(ledger.rows(), "entity") == [("A",), ("new b",)]
    assert rows(ledger.log(), "run_no", "status") == [
        (1, "bad_folder"),
        (1, "extracted"),
        (1, "unreadable"),
        (2, "extracted"),
    ]
