"""Extract downloaded archives into one staging folder per year."""

import hashlib
import uuid
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.paths import is_archive, top_folder
from outlay.sources.archives import find_folders_without_archives
from outlay.sources.files import MANIFEST, map_files, open_in_task
from outlay.sources.filesystem import HadoopPath
from outlay.sources.store import write_table
from outlay.sources.unpacking import (
    BAD_FOLDER,
    BLOCK_BYTES,
    MEMBER_FIELDS,
    Rows,
    read_archive_members,
)
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

_FILE_FIELDS = [
    ("size_bytes", pa.int64()),
    ("sha256", pa.string()),
    ("output_path", pa.string()),
]


def extract_archives(files: DataFrame, output_dir: str) -> DataFrame:
    """Write every CSV member unchanged to ``reports/<folder>/`` and return the stored ``log``.

    The log has one row per extracted file, plus a row with the reason for each archive or folder
    that produced no files. File names derive from the archive path and member index, never the
    member name. This prevents name collisions and path traversal, and makes reruns and task
    retries idempotent.

    Finally, the run lists its files in the staging folder's manifest. Stale files from archives
    that have since changed or been deleted stay on disk, but ``read_folder`` ignores them.
    """
    staging = HadoopPath(files.sparkSession, f"{output_dir}/reports").qualified()
    archives = files.filter(is_archive()).select("file_path", "file_bytes")
    members = map_files(
        archives, partial(_extract_archive, staging), MEMBER_FIELDS + _FILE_FIELDS
    )
    log = members.withColumn("folder", top_folder()).unionByName(
        find_folders_without_archives(files), allowMissingColumns=True
    )
    log = write_table(
        log.withColumnRenamed("file_path", "archive_path"), f"{output_dir}/log"
    )
    manifest = log.select(
        F.substring_index("output_path", "/", -2).alias("file_path")
    ).dropna()
    write_table(manifest, f"{output_dir}/reports/{MANIFEST}")
    return log


def _extract_archive(staging: str, archive_path: str, archive: BinaryIO) -> Rows:
    folder = archive_path.partition("/")[0]
    if folder in (".", ".."):
        return iter(
            [{"status": BAD_FOLDER, "reason": "the folder lies outside the download"}]
        )
    path_hash = hashlib.sha256(archive_path.encode()).hexdigest()[:32]
    return read_archive_members(
        archive,
        lambda index, report: [
            _write_report_atomically(
                report, staging, folder, f"{path_hash}-{index}.csv"
            )
        ],
    )


def _write_report_atomically(
    report: BinaryIO, staging: str, folder: str, file_name: str
) -> dict:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    filesystem, root = open_in_task(staging)
    filesystem.create_dir(f"{root}/{folder}")
    temp_path = f"{root}/{folder}/.{uuid.uuid4().hex}"
    digest, size_bytes = hashlib.sha256(), 0
    with filesystem.open_output_stream(temp_path) as output:
        while chunk := report.read(BLOCK_BYTES):
            output.write(chunk)
            digest.update(chunk)
            size_bytes += len(chunk)
    filesystem.move(temp_path, f"{root}/{folder}/{file_name}")
    return {
        "size_bytes": size_bytes,
        "sha256": digest.hexdigest(),
        "output_path": f"{staging.removeprefix('file:')}/{folder}/{file_name}",
    }
