"""Update a partitioned Parquet table without data loss if the job fails mid-write."""

import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay.sources.filesystem import HadoopPath
from outlay.sources.store import write_table
from outlay.sources.writing import partitioned_writer

# The values of a table's partition columns, which are non-null integers.
Partition = tuple[int, ...]

_KEY_RANGES = 16


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with partition-level updates. Supports a single writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty."""
        if not (folders := self._present(partitions)):
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        write_table(df, self.path, self.partition_by)

    def append(self, df: DataFrame, sort_by: str) -> None:
        """Append rows as a small number of files, sorted to enable data skipping in ``matching``."""
        writer = self._clustered(df, sort_by).write.mode("append")
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Retry the call if it is interrupted."""
        with partitioned_writer(df, self.partition_by) as writer:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
                self.path
            )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def matching(self, keys_df: DataFrame, key_column: str) -> DataFrame:
        """Return the rows that match ``keys_df`` on the partition columns and ``key_column``.

        A few range predicates covering the keys are pushed down so the scan can skip other pages.
        """
        if not self._present(None):
            return self.read()
        key_ranges = (
            keys_df.repartitionByRange(_KEY_RANGES, key_column)
            .groupBy(F.spark_partition_id())
            .agg(
                F.min(key_column),
                F.max(key_column),
                F.collect_set(F.struct(*self.partition_by)),
            )
            .collect()
        )
        range_predicate = reduce(
            or_,
            (F.col(key_column).between(*row[1:3]) for row in key_ranges),
            F.lit(False),
        )
        pruned_df = self.read(
            {tuple(partition) for row in key_ranges for partition in row[3]}
        )
        matched_df = pruned_df.filter(range_predicate).join(
            keys_df, [*self.partition_by, key_column], "left_semi"
        )
        return matched_df.select(*pruned_df.columns)

    def rewrite_partitions(
        self, df: DataFrame, partitions: Collection[Partition], sort_by: str
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from those same partitions.

        Spark replaces a partition by deleting it and then moving the new one in, so a crash in
        between would lose the only copy. The rows are therefore staged next to the table first,
        which lets ``recover`` complete an interrupted rewrite.
        """
        staging_table = replace(self, path=f"{self._pending}/{uuid.uuid4().hex}")
        staging_table.overwrite(self._clustered(df, sort_by))
        empty_partitions = [
            partition
            for partition in partitions
            if not staging_table._present([partition])
        ]
        for partition in empty_partitions:
            HadoopPath(
                self.spark,
                f"{staging_table.path}/_EMPTIED/{','.join(map(str, partition))}",
            ).touch()
        HadoopPath(self.spark, f"{staging_table.path}/_READY").touch()
        self._publish(staging_table)
        HadoopPath(self.spark, staging_table.path).delete()

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before reading the table for an update."""
        for name in HadoopPath(self.spark, self._pending).children():
            if HadoopPath(self.spark, f"{self._pending}/{name}/_READY").exists():
                self._publish(replace(self, path=f"{self._pending}/{name}"))

    @property
    def _pending(self) -> str:
        return f"{self.path.rstrip('/')}.pending"

    def _clustered(self, df: DataFrame, sort_by: str) -> DataFrame:
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        return rebalanced_df.sortWithinPartitions(*self.partition_by, sort_by)

    def _folder(self, values: Iterable[int | str]) -> str:
        segments = (f"{name}={value}" for name, value in zip(self.partition_by, values))
        return "/".join([self.path, *segments])

    def _present(self, partitions: Collection[Partition] | None) -> list[str]:
        folders = [self.path] if partitions is None else map(self._folder, partitions)
        return [folder for folder in folders if HadoopPath(self.spark, folder).exists()]

    def _publish(self, staging_table: Self) -> None:
        staged_df = staging_table.read()
        self.replace_partitions(staged_df)
        for name in HadoopPath(self.spark, f"{staging_table.path}/_EMPTIED").children():
            write_table(
                staged_df.drop(*self.partition_by).limit(0),
                self._folder(name.split(",")),
            )
        HadoopPath(self.spark, f"{staging_table.path}/_READY").rename("_PUBLISHED")
