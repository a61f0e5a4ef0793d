"""Write partitioned or bucketed output without sorting the rows first."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers one row group (about a million ledger rows), for at most 512 MB per task.
_MAX_OPEN_FILES = 64
_ROW_GROUP_BYTES = 8 << 20

_lock = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()


@contextmanager
def partitioned_writer(
    frame: DataFrame, partition_by: Sequence[str]
) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer whose tasks keep one file open per partition. Use it inside ``with``.

    By default Spark sorts each task's rows by partition. Ledger rows are dozens of times larger in
    a sort than in Parquet, so the sort exhausts task memory and spills several times the table size.
    A task that exceeds the open file limit falls back to sorting its remaining rows.
    """
    writer = frame.write.format("parquet").option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    with _allow_concurrent_writers(frame.sparkSession):
        yield writer.partitionBy(*partition_by)


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Raise the open file limit until the session's last write ends, unless the user has set it."""
    with _lock:
        if is_overridden := spark in _running_writes or not spark.conf.get(
            _MAX_OPEN_FILES_SETTING, None
        ):
            spark.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_MAX_OPEN_FILES_SETTING)
