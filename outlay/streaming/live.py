"""Incrementally maintain a table from a stream without dropping late data.

Without a watermark, Spark's state store would grow without bound. These jobs keep their state in
Parquet instead, and make each micro-batch's writes idempotent so it can be replayed after a restart.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from outlay.sources.partitioned import PartitionedTable
from outlay.sources.versioned import VersionedTable
from outlay.workspace import materialize_lookup, staged

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query and a ``read`` function for the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def await_results(tables: Mapping[str, StreamingTable]) -> dict[str, DataFrame]:
    """Wait for all queries to terminate and read their tables. If one fails, stop the rest."""
    active_queries = [table.query for table in tables.values()]
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
    return {name: table.read() for name, table in tables.items()}


def start(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered every ``interval``, or with ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def maintain_aggregate_table(
    facts_df: DataFrame,
    root: str,
    *,
    merge: Transform,
    summarise: Transform,
    key: str,
    partition_by: Sequence[str],
    columns: Sequence[str],
    interval: str | None,
) -> StreamingTable:
    """Incrementally maintain ``<root>/table`` as ``summarise(merge(all facts so far))``.

    ``merge`` compacts facts and must be unaffected by duplicates, so that redeliveries and replayed
    batches are idempotent. Both functions must process each ``key`` within a partition
    independently. Each micro-batch is read once: it recomputes the aggregates for its own keys
    only, upserts them as the latest version, and appends its facts to ``<root>/facts``.
    """
    spark = facts_df.sparkSession
    fact_table = PartitionedTable(spark, f"{root}/facts", facts_df.schema, partition_by)
    schema = summarise(merge(fact_table.read())).schema
    aggregate_table = VersionedTable(
        PartitionedTable(spark, f"{root}/table", schema, partition_by), key
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        fact_table.recover()
        aggregate_table.recover()
        with staged(batch_df) as new_facts_df:
            keys_df = materialize_lookup(
                new_facts_df.select(*partition_by, key).distinct()
            )
            history_df = fact_table.matching(keys_df, key).unionByName(new_facts_df)
            compacted = aggregate_table.upsert(summarise(merge(history_df)), keys_df)
            fact_table.append(merge(new_facts_df), sort_by=key)
        if compacted:
            fact_table.rewrite_partitions(
                merge(fact_table.read(compacted)), compacted, sort_by=key
            )

    return StreamingTable(
        start(facts_df, root, process_batch, interval),
        lambda: aggregate_table.read().select(*columns),
    )
