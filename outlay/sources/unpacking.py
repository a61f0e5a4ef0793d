"""Extract reports block by block from ZIP archives, which Spark cannot read natively.

Everything here runs on executors and streams its input. A block holds consecutive complete records
plus the report's header, so any task can parse it independently, regardless of report size.
"""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa

from outlay.sources.grammar import HEADER_PATTERN, METADATA_LINES, RECORD_PATTERN
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 1 << 20

# Extraction statuses for a downloaded archive or folder.
EXTRACTED = "extracted"
NO_CSV = "no_csv"
NO_ZIP = "no_zip"
UNREADABLE = "unreadable"
BAD_FOLDER = "bad_folder"

_COMPLETE_LINES_RE = re.compile(rf"(?:(?:{RECORD_PATTERN})?+\r?\n)*+".encode())
_HEADER_RE = re.compile(HEADER_PATTERN.encode())

# Errors raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

MEMBER_FIELDS = [
    ("status", pa.string()),
    ("reason", pa.string()),
    ("member_no", pa.int32()),
    ("member_name", pa.string()),
]
BLOCK_FIELDS = [
    ("block_no", pa.int32()),
    ("header", pa.binary()),
    ("body", pa.binary()),
]

Rows = Iterator[dict]


def split_report_into_blocks(report: BinaryIO, block_bytes: int) -> Rows:
    """Yield one or more blocks of about ``block_bytes``, each with the ``header`` and a ``body``."""
    for _ in range(METADATA_LINES):
        report.readline()
    header = b""
    for block_no, body in enumerate(_iter_record_chunks(report, block_bytes)):
        if not header:
            header_match = _HEADER_RE.match(body)
            header = header_match[1]
            body = body[header_match.end() :]
        yield {"block_no": block_no, "header": header, "body": body}


def _iter_record_chunks(report: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    buffer, read_size = b"", block_bytes
    while len(chunk := report.read(read_size)) == read_size:
        buffer += chunk
        if end := _COMPLETE_LINES_RE.match(buffer).end():
            yield buffer[:end]
        buffer = buffer[end:]
        # Double the buffer when a record exceeds the block size, to keep total rescan time linear.
        read_size = max(block_bytes, len(buffer))
    yield buffer + chunk


def read_archive_members(
    archive: BinaryIO, read_member: Callable[[int, BinaryIO], Iterable[dict]]
) -> Rows:
    """Yield the rows from ``read_member`` for each CSV member, or one row with the failure reason.

    The whole archive is validated first, so a corrupt archive never yields partial results.
    """
    try:
        zip_file = zipfile.ZipFile(archive)
        for member in zip_file.infolist():
            with zip_file.open(member) as content:
                while content.read(BLOCK_BYTES):
                    pass
    except _ARCHIVE_ERRORS as error:
        yield {"status": UNREADABLE, "reason": f"{type(error).__name__}: {error}"}
        return
    members = enumerate(zip_file.infolist(), start=1)
    csv_members = [
        (member_no, member)
        for member_no, member in members
        if member.filename.lower().endswith(".csv")
    ]
    if not csv_members:
        yield {"status": NO_CSV, "reason": "the archive has no CSV member"}
    for member_no, member in csv_members:
        metadata = {
            "status": EXTRACTED,
            "member_no": member_no,
            "member_name": member.filename,
        }
        with zip_file.open(member) as content:
            for row in read_member(member_no, content):
                yield metadata | row


def expand_files(
    batches: Iterable[pa.RecordBatch],
    expand: Callable[[str, BinaryIO], Rows],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Replace each file's ``file_bytes`` with the rows yielded by ``expand(path, content)``."""
    for batch in batches:
        metadata_batch = batch.drop_columns(["file_bytes"])
        file_indices, rows, buffered_bytes = [], [], 0
        for file_index, (path, content) in enumerate(
            zip(batch["file_path"], batch["file_bytes"])
        ):
            for row in expand(path.as_py(), io.BytesIO(content.as_py())):
                file_indices.append(file_index)
                rows.append(row)
                buffered_bytes += len(row.get("body", b""))
                if buffered_bytes >= BLOCK_BYTES:
                    yield _append_columns(
                        metadata_batch.take(file_indices), rows, schema
                    )
                    file_indices, rows, buffered_bytes = [], [], 0
        if rows:
            yield _append_columns(metadata_batch.take(file_indices), rows, schema)


def _append_columns(
    left: pa.RecordBatch, rows: list[dict], schema: pa.Schema
) -> pa.RecordBatch:
    right = pa.RecordBatch.from_pylist(rows, schema)
    return pa.record_batch(
        left.columns + right.columns, left.schema.names + schema.names
    )
