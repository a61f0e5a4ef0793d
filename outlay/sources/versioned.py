"""Merge-on-read upserts: update a few keys in a large Parquet table without rewriting it."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outlay.sources.filesystem import MarkerFileCounter
from outlay.sources.partitioned import Partition, PartitionedTable
from outlay.workspace import materialize_lookup

UPSERTS_PER_COMPACTION = 50

# Compact a partition once appended rows reach this fraction of its total, which bounds write
# amplification to a constant per appended row.
_APPENDED_SHARE = 0.2


@dataclass(frozen=True)
class VersionedTable:
    """A table that exposes the rows of the latest ``version`` for each ``key`` in a partition.

    An upsert appends a tombstone per key and the new rows under a new version, so its cost scales
    with its input. Retrying an interrupted upsert supersedes the partial write. Version 0 holds the
    base data from the last overwrite, and is the only version left after a compaction.
    """

    plain: PartitionedTable
    key: str

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows of the whole table or of the given partitions."""
        stored_df = self._stored.read(partitions)
        tombstones_by_key = stored_df.filter("is_tombstone").groupBy(*self._keys)
        latest_versions_df = materialize_lookup(
            tombstones_by_key.agg(F.max("version").alias("newest"))
        )
        current_df = stored_df.join(latest_versions_df, self._keys, "left").filter(
            "version = coalesce(newest, 0)"
        )
        return self._rows(current_df)

    def every_version(self, keys: DataFrame) -> DataFrame:
        """Return all stored rows for ``keys``, including superseded versions."""
        return self._rows(self._stored.matching(keys, self.key))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._stored.overwrite(_with_version_columns(rows, 0))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self._stored.replace_partitions(_with_version_columns(rows, 0))

    def upsert(self, rows: DataFrame, keys: DataFrame) -> list[Partition]:
        """Replace all rows for ``keys`` with ``rows``, and return any partitions compacted."""
        version_counter = MarkerFileCounter(
            self.plain.spark, f"{self.plain.path.rstrip('/')}.version"
        )
        version = version_counter.value() + 1
        version_counter.advance(version)
        tombstones_df = _with_version_columns(
            keys.select(*self._keys), version, is_tombstone=True
        )
        changes_df = _with_version_columns(rows, version).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        self._stored.append(changes_df, sort_by=self.key)
        return self.compact() if version % UPSERTS_PER_COMPACTION == 0 else []

    def compact(self) -> list[Partition]:
        """Compact and return the partitions whose share of appended rows reaches the threshold."""
        appended_share = F.avg((F.col("version") > 0).cast("int")).alias("share")
        shares_df = (
            self._stored.read().groupBy(*self.plain.partition_by).agg(appended_share)
        )
        if partitions := self._stored.partitions_of(
            shares_df.filter(F.col("share") >= _APPENDED_SHARE)
        ):
            self._stored.rewrite_partitions(
                _with_version_columns(self.read(partitions), 0),
                partitions,
                sort_by=self.key,
            )
        return partitions

    def recover(self) -> None:
        """Complete any interrupted compaction. Call this before any update."""
        self._stored.recover()

    @property
    def _keys(self) -> list[str]:
        return [*self.plain.partition_by, self.key]

    @property
    def _schema(self) -> StructType:
        schema = self.plain.schema
        return StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def _stored(self) -> PartitionedTable:
        schema = (
            StructType([*self._schema])
            .add("version", "long")
            .add("is_tombstone", "boolean")
        )
        return replace(self.plain, schema=schema)

    def _rows(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("NOT is_tombstone").select(*self._schema.names)


def _with_version_columns(
    rows: DataFrame, version: int, is_tombstone: bool = False
) -> DataFrame:
    version_columns = {
        "version": F.lit(version).cast("bigint"),
        "is_tombstone": F.lit(is_tombstone),
    }
    return rows.withColumns(version_columns)
