"""Reference implementations of the ingestion rules in pure Python, used to verify Spark results."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from decimal import ROUND_HALF_UP, Context, Decimal

from outlay.vocabulary import OPTIONAL_HEADERS, REQUIRED_HEADERS

YEARLY_ARCHIVE_PATTERN = re.compile(r"([0-9]{4})/[^/]*\.zip")
YEARLY_REPORT_PATTERN = re.compile(r"([0-9]{4})/[^/]*\.csv", re.IGNORECASE)


def parse_amount(text: str | None) -> Decimal | None:
    digits = (text or "").strip(" ").replace(".", "")
    if not re.fullmatch(r"[+-]?[0-9]+(,[0-9]+)?", digits):
        return None
    value = Decimal(digits.replace(",", "."))
    rounded = value.quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=len(digits) + 3)
    )
    return rounded if abs(rounded) < 10**16 else None


def count(text: str | None) -> int | None:
    digits = (text or "").strip(" ").replace(".", "")
    is_valid_long = (
        re.fullmatch(r"[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63
    )
    return int(digits) if is_valid_long else None


def split_report(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Return a report's header and records as lists of cells."""
    text = "".join(content.decode("latin-1").split("\n", 3)[3:])
    lines = [
        cells
        for cells in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if cells
    ]
    return (lines[0], lines[1:]) if lines else ([], [])


def parse_report_records(content: bytes, **metadata) -> list[dict]:
    """Parse a report into records with raw text fields, parsed numbers and source ``metadata``."""
    header, lines = split_report(content)
    column_indices = {name: header.index(name) for name in header}
    records = []
    for cells in lines:
        cells_by_header = {
            name: cells[i] for name, i in column_indices.items() if i < len(cells)
        }
        text_fields = {
            column: cells_by_header.get(name) or None
            for name, column in (REQUIRED_HEADERS | OPTIONAL_HEADERS).items()
        }
        numeric_fields = {
            "amount": parse_amount(text_fields["amount_text"]),
            "population": count(text_fields["population_text"]),
        }
        records.append(metadata | text_fields | numeric_fields)
    return records


def extract_csv_members(content: bytes) -> list[tuple[int, str, bytes]] | None:
    """Return each CSV member's 1-based position, name and bytes, or None for an unreadable archive."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except zipfile.BadZipFile:
        return None
    members = enumerate(entries, start=1)
    return [
        (member_no, name, data)
        for member_no, (name, data) in members
        if name.lower().endswith(".csv")
    ]


def iter_archive_records(files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        if path_match := YEARLY_ARCHIVE_PATTERN.fullmatch(file["file_path"]):
            metadata = {
                "archive_path": file["file_path"],
                "fiscal_year": int(path_match[1]),
            }
            for member_no, name, data in extract_csv_members(file["file_bytes"]) or []:
                yield from parse_report_records(
                    data, member_no=member_no, member_name=name, **metadata
                )


def iter_yearly_report_records(files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        if path_match := YEARLY_REPORT_PATTERN.fullmatch(file["file_path"]):
            yield from parse_report_records(
                file["file_bytes"], fiscal_year=int(path_match[1])
            )


def select_columns(records: Iterable[dict], columns: Iterable[str]) -> list[tuple]:
    return [tuple(record[column] for column in columns) for record in records]


def group_records(records: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return groups


def sum_amounts(records: Iterable[dict]) -> Decimal | None:
    amounts = [record["amount"] for record in records if record["amount"] is not None]
    return sum(amounts) if amounts else None


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_matches(lines: list[dict]) -> list[tuple]:
    counts = Counter(line["account"] for line in lines if line["account"] is not None)
    codes = {account: account.split(" - ")[0].strip() for account in counts}
    valid_accounts = {
        name
        for name, code in codes.items()
        if re.fullmatch(r"[0-9]{2}(\.[0-9]{3})?", code)
    }
    matches = []
    for account in {
        name for name, code in codes.items() if re.match("[0-9]", code)
    } - valid_accounts:
        candidates = (
            name for name in valid_accounts if abs(len(name) - len(account)) <= 3
        )
        scored = (
            (edit_distance(account, name), -counts[name], name) for name in candidates
        )
        distance, _, best_match = min(
            (entry for entry in scored if entry[0] <= 3), default=[None] * 3
        )
        matches.append((account, counts[account], best_match, distance))
    return matches
