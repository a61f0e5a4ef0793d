"""File DataFrames: one row per file, with its root-relative ``file_path`` and its ``file_bytes``."""

import logging
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from outlay.sources.filesystem import HadoopPath
from outlay.sources.tables import file_stream
from outlay.sources.unpacking import Rows, expand_files
from outlay.workspace import broadcast_if_small, register_module_by_value

register_module_by_value(__name__)
logger = logging.getLogger(__name__)

# If a folder has a manifest table at this relative path, only the files listed in it are read.
MANIFEST = "_manifest/files"

_LISTING_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("modified_at", pa.timestamp("us", "UTC"))]
)
# Names that Spark treats as hidden. A ``_`` name containing ``=`` is a partition directory instead.
_HIDDEN_NAME_RE = re.compile(r"\.|_[^=]*\Z")
_INPUT_SUFFIXES = (".zip", ".csv")


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root`` with their ``modified_at``, filtered by ``MANIFEST`` if present.

    Spark's scan skips empty files, empty folders and names that start with ``_`` or ``.``. These
    are listed and read separately on executors. An empty folder yields a path ending in a slash.
    """
    root = HadoopPath(spark, root).qualified()
    binary_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    skipped_df = _find_skipped_files(spark, root).repartition(
        spark.sparkContext.defaultParallelism
    )
    schema = f"{skipped_df.schema.toDDL()}, file_bytes binary"
    files_df = _as_file_table(binary_df, root).union(
        skipped_df.mapInArrow(partial(_read_file_contents, root=root), schema)
    )
    if HadoopPath(spark, f"{root}/{MANIFEST}").exists():
        manifest_df = spark.read.schema("file_path string").parquet(
            f"{root}/{MANIFEST}"
        )
        return files_df.join(broadcast_if_small(manifest_df), "file_path", "left_semi")
    return files_df


def stream_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream the existing and newly arriving files under ``root``.

    The stream cannot read the empty or hidden files that Spark skips, so it logs them at startup.
    """
    root = HadoopPath(spark, root).qualified()
    skipped_df = _find_skipped_files(spark, root).where(
        ~F.col("file_path").endswith("/")
    )
    skipped_count, example_path = skipped_df.agg(
        F.count("*"), F.min("file_path")
    ).first()
    if skipped_count:
        logger.warning(
            "The stream skips %d empty or hidden files, such as %s.",
            skipped_count,
            example_path,
        )
    reader = (
        file_stream(spark).format("binaryFile").option("recursiveFileLookup", "true")
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _as_file_table(reader.schema(schema).load(root), root)


def map_files(
    files_df: DataFrame,
    expand: Callable[[str, BinaryIO], Rows],
    fields: Iterable[tuple],
) -> DataFrame:
    """Flat-map each file through ``expand``, replacing ``file_bytes`` with the given ``fields``."""
    added_schema = pa.schema(fields)
    output_schema = StructType(
        files_df.drop("file_bytes").schema.fields
        + from_arrow_schema(added_schema).fields
    )
    return files_df.mapInArrow(
        partial(expand_files, expand=expand, schema=added_schema), output_schema
    )


def open_in_task(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path (local, mounted, HDFS, S3, GCS, Azure) to an Arrow filesystem and path."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _as_file_table(binary_df: DataFrame, root: str) -> DataFrame:
    return binary_df.select(
        F.substr("path", F.lit(len(root.rstrip("/")) + 2)).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def _find_skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """List empty files and hidden ZIP or CSV files in ``root``'s subfolders, and empty subfolders."""
    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(partial(_list_folders, root=root), "folder string")
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(
            partial(_list_skipped_files, root=root), from_arrow_schema(_LISTING_SCHEMA)
        )
    )


def _list_folders(_: Iterable[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = open_in_task(root)
    entries = filesystem.get_file_info(fs.FileSelector(path))
    folder_names = [entry.base_name for entry in entries if not entry.is_file]
    yield pa.record_batch({"folder": pa.array(folder_names, pa.string())})


def _list_skipped_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = open_in_task(root)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            entries = filesystem.get_file_info(fs.FileSelector(f"{path}/{folder}"))
            rows = [
                {"file_path": f"{folder}/{entry.base_name}", "modified_at": entry.mtime}
                for entry in entries
                if entry.is_file and _is_skipped_by_spark(folder, entry)
            ]
            if not entries:
                rows = [{"file_path": f"{folder}/"}]
            yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def _is_skipped_by_spark(folder: str, entry: fs.FileInfo) -> bool:
    if _HIDDEN_NAME_RE.match(folder) or _HIDDEN_NAME_RE.match(entry.base_name):
        return entry.base_name.lower().endswith(_INPUT_SUFFIXES)
    return entry.size == 0


def _read_file_contents(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = open_in_task(root)
    for batch in batches:
        for row_index, file_path in enumerate(batch["file_path"].to_pylist()):
            content = b""
            if not file_path.endswith("/"):
                with filesystem.open_input_file(f"{path}/{file_path}") as file:
                    content = file.read()
            yield batch.slice(row_index, 1).append_column(
                "file_bytes", pa.array([content])
            )
