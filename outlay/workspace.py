"""Scratch storage that is shared by all executors and survives executor loss."""

import itertools
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from outlay.sources.filesystem import HadoopPath

Materializer = Callable[[DataFrame], DataFrame]

_FOLDER_SETTING = "spark.checkpoint.dir"
_MAX_BROADCAST_SETTING = "spark.outlay.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_FOLDER_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="outlay-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_root(spark)}/outlay-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet; the files are deleted on exit.

    Unlike checkpoints, these tables are compressed, support column pruning, and give Spark size
    statistics for join planning.
    """
    staging_dir = new_scratch_path(spark, "staged")
    table_ids = itertools.count()

    def materialize(frame: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{next(table_ids)}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield materialize
    finally:
        HadoopPath(spark, staging_dir).delete()


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of ``frame`` for reuse within a job; it is deleted on exit."""
    with working_tables(frame.sparkSession) as materialize:
        yield materialize(frame)


@contextmanager
def held_results() -> Iterator[Materializer]:
    """Yield a function that eagerly persists a DataFrame to executor disks; unpersist on exit.

    Unlike ``working_tables``, this preserves partitioning, so bucketed data is still grouped and
    joined without a shuffle. Lost partitions are recomputed, so the source must outlive the context.
    """
    with ExitStack() as stack:

        def materialize(frame: DataFrame) -> DataFrame:
            stack.callback(frame.persist(StorageLevel.DISK_ONLY).unpersist)
            # Populate the cache now, or concurrent readers would each compute the DataFrame.
            frame.count()
            return frame

        yield materialize


def as_is(frame: DataFrame) -> DataFrame:
    """Return ``frame`` unchanged (a no-op ``Materializer``)."""
    return frame


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to reliable storage and return the result."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize one side of a join, hinting a broadcast only if its measured size is small.

    Adaptive query execution would also detect a small side, but only after shuffling the large one.
    A side too large to broadcast gets a sort-merge join in which Spark can split skewed partitions,
    which it cannot do while that side's plan still ends in an aggregation on the join key.
    """
    return broadcast_if_small(checkpointed(frame))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Like ``materialize_lookup``, for an already materialized table that is cheap to scan twice."""
    return materialized_df.hint(
        "broadcast" if fits_broadcast(materialized_df) else "merge"
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within the broadcast limit."""
    row_size_sql = " + ".join(
        _column_size_sql(name, dtype) for name, dtype in materialized_df.dtypes
    )
    size_bytes = materialized_df.selectExpr(
        f"coalesce(sum({row_size_sql}), 0)"
    ).first()[0]
    max_bytes = int(
        materialized_df.sparkSession.conf.get(
            _MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return size_bytes <= max_bytes


def _column_size_sql(name: str, dtype: str) -> str:
    if dtype.startswith(("array", "map", "struct")):
        return f"16L + 2L * coalesce(octet_length(to_json(`{name}`)), 0)"
    return (
        f"8L + coalesce(octet_length(`{name}`), 0)"
        if dtype in ("string", "binary")
        else "16L"
    )


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
