"""Read reports directly from downloaded ``<year>/<name>.zip`` archives."""

from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.paths import folder_year, is_archive, top_folder
from outlay.sources.files import map_files
from outlay.sources.grammar import ENCODING
from outlay.sources.reports import filter_year_folders, parse_blocks
from outlay.sources.unpacking import (
    BAD_FOLDER,
    BLOCK_BYTES,
    BLOCK_FIELDS,
    EXTRACTED,
    MEMBER_FIELDS,
    NO_ZIP,
    Rows,
    read_archive_members,
    split_report_into_blocks,
)
from outlay.vocabulary import REQUIRED_HEADERS


def find_files_outside_year_folders(files: DataFrame) -> DataFrame:
    """Return files that are not in a year folder, tagged with a ``status`` and ``reason``."""
    status_cols = {
        "status": F.lit(BAD_FOLDER),
        "reason": F.lit("the folder is not a four-digit year"),
    }
    return (
        files.filter(F.isnull(folder_year()))
        .drop("file_bytes")
        .withColumns(status_cols)
    )


def find_folders_without_archives(files: DataFrame) -> DataFrame:
    """Return top-level folders with no archives, tagged with a ``status`` and ``reason``."""
    folders = files.groupBy(top_folder().alias("folder")).agg(
        F.bool_or(is_archive()).alias("used")
    )
    return folders.filter("folder IS NOT NULL AND NOT used").select(
        "folder",
        F.lit(NO_ZIP).alias("status"),
        F.lit("the folder has no archive").alias("reason"),
    )


def scan_archives(
    files: DataFrame, block_bytes: int = BLOCK_BYTES, keep_extras: bool = False
) -> DataFrame:
    """Read all archive records as strings, with their ``file_path``, member and ``status``.

    Archives and members without records produce a row with ``is_record`` set to false, so a single
    pass over the bytes yields both the data and a log of skipped inputs.
    """

    def read_member_blocks(_: str, archive: BinaryIO) -> Rows:
        return read_archive_members(
            archive, lambda _, report: split_report_into_blocks(report, block_bytes)
        )

    archives = files.filter(is_archive())
    blocks = map_files(
        filter_year_folders(archives), read_member_blocks, MEMBER_FIELDS + BLOCK_FIELDS
    )
    decoded_df = blocks.withColumns(
        {column: F.decode(column, ENCODING) for column in ("header", "body")}
    )
    bad_folder_df = find_files_outside_year_folders(archives)
    return parse_blocks(decoded_df, keep_extras).unionByName(
        bad_folder_df, allowMissingColumns=True
    )


def read_archive_records(files: DataFrame) -> DataFrame:
    """Read records from the yearly archives as strings, excluding status-only rows."""
    records = scan_archives(files.select("file_path", "file_bytes")).filter("is_record")
    return records.selectExpr(
        "file_path AS archive_path",
        "member_name",
        "fiscal_year",
        *REQUIRED_HEADERS.values()
    )


def build_ingest_log(files: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Build an ingest log with one row per member read by ``scan_archives``.

    Archives and folders that yielded no members also get one row each.
    """
    status_df = scanned_df.groupBy(
        "file_path", "member_no", "member_name", "status", "reason"
    ).agg(
        F.when(F.col("status") == EXTRACTED, F.count_if("is_record")).alias("row_count")
    )
    with_folder_df = status_df.select(top_folder().alias("folder"), "*")
    log_df = with_folder_df.unionByName(
        find_folders_without_archives(files), allowMissingColumns=True
    )
    return log_df.withColumnRenamed("file_path", "archive_path")
