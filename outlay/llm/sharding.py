"""Balance shards by byte size using Karmarkar-Karp differencing, co-locating identical texts."""

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.operators.ranking import with_row_number
from outlay.workspace import Materializer, register_module_by_value, working_tables

register_module_by_value(__name__)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    record_overhead: int = 16,
    items_per_subset: int = 100,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id``, ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 byte length of ``text`` plus ``record_overhead``. Identical texts form a
    group that is never split, so a group larger than the average shard gets its own shard and the
    remaining shards are balanced. Null texts have zero length and form one group.

    Shards and slots are zero-based. Slots are consecutive within a shard and ordered by ``doc_id``,
    nulls first; duplicate rows get separate slots. Empty input produces empty output, and some
    shards stay empty if there are too few groups.

    Each task partitions about ``num_shards * items_per_subset`` groups at a time, regardless of the
    total. Texts are scanned once; the ``carried`` columns are computed in the same pass and
    appended to the output.
    """
    if num_shards < 1 or items_per_subset < 4:
        raise ValueError("shards must be at least 1 and items_per_subset at least 4")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + record_overhead
    row = F.struct("doc_id", size.alias("size"), *carried).alias("row")
    with working_tables(docs.sparkSession) as materialize:
        rows = materialize(docs.select(row, _text_group_key()))
        groups = materialize(rows.groupBy("item").agg(F.sum("row.size").alias("size")))
        items = groups.withColumn("is_spare", F.lit(False))
        assignments = materialize(
            _assign_items_to_shards(
                items, num_shards, num_shards * items_per_subset, materialize
            )
        )
        order_cols = [F.col("row.doc_id"), F.col("item")]
        ranked = with_row_number(rows.join(assignments, "item"), order_cols, ["shard"])
    fields = [
        ranked["row"][name].alias(name) for name in rows.schema["row"].dataType.names
    ]
    return ranked.select(
        *fields[:2], "shard", F.expr("position - 1 AS slot"), *fields[2:]
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write all rows and columns to ``shard=<n>`` partitions under ``path``, which must not exist.

    Shards come from ``assign_shards``, replacing any existing ``shard`` column. A shard may be
    written by multiple tasks; reading its files in filename order yields rows in slot order.
    """
    assignments = (
        assign_shards(docs, num_shards, carried=[_text_group_key()])
        .select("item", "shard")
        .distinct()
    )
    rows = docs.drop("shard").select(F.struct("*").alias("row"), _text_group_key())
    sharded = rows.join(assignments, "item").select("row.*", "shard")
    ordered = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(path)


def partition_by_differencing(sizes: Sequence[int], num_subsets: int) -> list[int]:
    """Return each item's subset index using the largest differencing method; subset 0 is largest.

    Each item starts as its own partial partition. The two partitions with the widest spread between
    their largest and smallest subset totals are merged, pairing largest with smallest, until only
    one partition remains.
    """
    # A partial partition lists its non-empty subsets as (total, representative), largest first.
    heap = [(-size, index, [(size, index)]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = len(first) + len(second) - num_subsets
        first_smallest = [first.pop() for _ in range(overlap)]
        second_smallest = [second.pop() for _ in range(overlap)]
        for (total, root), (other_total, other_root) in zip(
            first_smallest, reversed(second_smallest)
        ):
            first.append((total + other_total, root))
            merges.append((other_root, root))
        merged = sorted(first + second, reverse=True)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == num_subsets else 0)
        heapq.heappush(heap, (-spread, tiebreaker, merged))

    assignments = [0] * len(sizes)
    for subset, (_, root) in enumerate(heap[0][2] if heap else ()):
        assignments[root] = subset
    for other_root, root in reversed(merges):
        assignments[other_root] = assignments[root]
    return assignments


def _text_group_key() -> Column:
    """Hash the text into a grouping key. A collision only puts different texts in one shard."""
    return F.xxhash64("text").alias("item")


def _assign_items_to_shards(
    items: DataFrame, num_shards: int, items_per_block: int, materialize: Materializer
) -> DataFrame:
    """Assign each ``item`` a ``shard`` by partitioning blocks and recursing on their subsets.

    Subsets go to the next level individually, rather than as complete partitions, so that several
    can be combined to balance a very large group. One block per level is passed through unmerged to
    the final level, where its small items correct the imbalance left by the coarse subsets.
    """

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        subset_ids = partition_by_differencing(block["size"].to_pylist(), num_shards)
        return block.append_column("subset", pa.array(subset_ids, pa.int32()))

    num_blocks = max(1, items.filter("NOT is_spare").count() // items_per_block)
    block_id = F.expr(
        f"if(is_spare, 0, pmod(xxhash64(item, {num_blocks}), {num_blocks}))"
    )
    bucketed = items.select("item", "size", block_id.alias("block"))
    partitioned = bucketed.groupBy("block").applyInArrow(
        partition_block, f"{bucketed.schema.toDDL()}, subset int"
    )
    if num_blocks == 1:
        return partitioned.select("item", F.col("subset").alias("shard"))

    bundle_id = F.expr(f"if(block = 0, item, xxhash64({num_blocks}, block, subset))")
    bundled = materialize(partitioned.withColumn("bundle", bundle_id))
    totals = bundled.groupBy("bundle").agg(F.sum("size"), F.min("block") == 0)
    bundles = materialize(totals.toDF("item", "size", "is_spare"))
    assignments = _assign_items_to_shards(
        bundles, num_shards, items_per_block, materialize
    ).toDF("bundle", "shard")
    return bundled.join(assignments, "bundle").select("item", "shard")
