"""Store results and ledgers as plain Parquet tables that any tool can read."""

import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outlay.schemas import LEDGER_SCHEMA
from outlay.sources.filesystem import HadoopPath
from outlay.sources.writing import partitioned_writer

LEDGER_VIEW = "ledger"

_LEDGER_PARTITIONS = ("fiscal_year", "account_level")
_CONCURRENT_WRITES = 8
# Name prefixes of the files and folders that Spark's writers create.
_TABLE_ENTRY_RE = re.compile(r"part-|\w+=|_|\.spark-staging-|\..*\.crc$")


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    Raises ``FileExistsError`` if the folder holds anything other than a table, so a mistyped path
    cannot destroy data. A partitioned table is unchanged until all new rows are written, so it
    remains readable after a failed write.
    """
    spark = frame.sparkSession
    if unexpected_entries := _list_non_table_entries(spark, path):
        raise FileExistsError(
            f"{path} is not a table and will not be replaced: {unexpected_entries[:3]}"
        )
    if existing_folders := _list_partition_folders(spark, path, partition_by):
        _overwrite_partitions(frame, path, partition_by, existing_folders)
    elif partition_by:
        with partitioned_writer(frame, partition_by) as writer:
            writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
                path
            )
    else:
        frame.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path).to(frame.schema.toNullable())


def _list_partition_folders(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> list[str]:
    """List leaf partition folders. Intended for low-cardinality columns such as year and level."""
    folders = [path] if partition_by else []
    for column in partition_by:
        folders = [
            f"{folder}/{name}"
            for folder in folders
            for name in HadoopPath(spark, folder).children()
            if name.startswith(f"{column}=")
        ]
    return folders


def _overwrite_partitions(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    existing_folders: Sequence[str],
) -> None:
    """Run a dynamic partition overwrite, which commits on success, then truncate stale partitions."""
    markers = {
        folder: HadoopPath(frame.sparkSession, f"{folder}/_EARLIER")
        for folder in existing_folders
    }
    for marker in markers.values():
        marker.touch()
    with partitioned_writer(frame, partition_by) as writer:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    for folder, marker in markers.items():
        if marker.exists():
            write_table(frame.drop(*partition_by).limit(0), folder)


def _list_non_table_entries(spark: SparkSession, path: str) -> list[str]:
    if HadoopPath(spark, f"{path}/_SUCCESS").exists():
        return []
    return [
        name
        for name in HadoopPath(spark, path).children()
        if not _TABLE_ENTRY_RE.match(name)
    ]


def write_tables(
    tables: Iterable[tuple[str, DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Overwrite each named table under ``folder`` and return the stored tables by name.

    Writes run concurrently, and each is submitted as soon as ``tables`` yields it.
    """
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = {}
        for name, frame in tables:
            write = inheritable_thread_target(frame.sparkSession)(write_table)
            futures[name] = pool.submit(write, frame, f"{folder}/{name}")
        return {name: future.result() for name, future in futures.items()}


def store_ledger(ledger_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the cleaned ledger, partitioned by year and level as most indicators filter on both."""
    return write_table(ledger_df, path, _LEDGER_PARTITIONS)


def open_ledger(
    spark: SparkSession, path: str, view_name: str = LEDGER_VIEW
) -> DataFrame:
    """Register a stored ledger as a temporary view, without copying it, and return that view.

    Any extra columns preserved by the load come after the standard ones.
    """
    schema = StructType.fromDDL(LEDGER_SCHEMA)
    if _list_partition_folders(spark, path, _LEDGER_PARTITIONS[:1]):
        stored_schema = spark.read.parquet(path).schema
        schema = StructType(
            [*schema, *(f for f in stored_schema if f.name not in schema.names)]
        )
    spark.read.schema(schema).parquet(path).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def run_sql(
    spark: SparkSession,
    statement: str,
    params: Mapping[str, object] | Sequence[object] = (),
) -> DataFrame:
    """Run SQL against the registered views, binding ``params`` to ``:name`` or ``?`` markers.

    A list of any length binds as an array: ``WHERE array_contains(:codes, function_code)``.
    """
    return spark.sql(
        statement, args=dict(params) if isinstance(params, Mapping) else list(params)
    )
