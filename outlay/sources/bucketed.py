"""Temporary bucketed tables for shuffle-free aggregations and joins on the bucket keys."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from outlay.sources.filesystem import HadoopPath
from outlay.sources.writing import partitioned_writer
from outlay.workspace import new_scratch_path


@contextmanager
def bucketed(
    frame: DataFrame,
    buckets: int,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield a Parquet copy of ``frame`` bucketed by ``keys`` and delete it on exit.

    Each task writes one file per bucket it has rows for, so the input should already be mostly
    partitioned to match the buckets. The table is temporarily registered in the catalog because
    Spark only supports bucketing for catalog tables.
    """
    spark = frame.sparkSession
    staging_dir = HadoopPath(spark, new_scratch_path(spark, "staged"))
    table_name = f"outlay_staged_{uuid.uuid4().hex}"
    try:
        with partitioned_writer(frame, partition_by) as writer:
            writer.bucketBy(buckets, *keys).option(
                "path", staging_dir.qualified()
            ).saveAsTable(table_name)
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        staging_dir.delete()
