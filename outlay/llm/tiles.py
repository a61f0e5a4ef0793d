"""Compare items that share a hash bucket without materialising candidate pairs.

Items that share buckets are grouped into cells, and each cell is split into tiles that fit in a
task. A task compares items within one tile, or compares a tile's items (hosts) with one batch of
probe items (visitors) from other tiles. It emits one row per item rather than one per pair. This
spreads a skewed bucket across many small tasks.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.workspace import Materializer, broadcast_if_small, register_module_by_value

register_module_by_value(__name__)

# MEMBER rows are compared with each other. HOST rows are compared only with VISITOR rows and sort
# before them within a comparison group.
MEMBER, HOST, VISITOR = range(3)

ComparisonGroup = dict[str, np.ndarray]

_TILE = ["cell", "part"]
_MEETINGS_PER_BATCH = 256


def assign_cells(postings: DataFrame, keep: Materializer) -> DataFrame:
    """Assign each ``id`` sharing a ``token`` a ``cell``: the minimum id with any of its tokens."""
    token_stats = postings.groupBy("token").agg(
        F.min("id").alias("anchor"), F.count("*").alias("size")
    )
    anchors = keep(token_stats.filter("size > 1").drop("size"))
    return (
        postings.join(anchors, "token").groupBy("id").agg(F.min("anchor").alias("cell"))
    )


def split_into_tiles(items: DataFrame, keep: Materializer) -> DataFrame:
    """Split each ``cell``, adding the tile index ``part``, tile count ``parts`` and ``cell_size``.

    An item's ``load`` is the fraction of a tile's capacity that it uses.
    """
    cell_sizes = items.groupBy("cell").agg(
        F.least(F.ceil(F.sum("load")), F.count("*")).alias("parts"),
        F.count("*").alias("cell_size"),
    )
    joined = items.join(broadcast_if_small(keep(cell_sizes)), "cell")
    return keep(joined.withColumn("part", F.pmod(F.xxhash64("id"), "parts")))


def build_intra_tile_groups(tiles: DataFrame) -> DataFrame:
    """Build the group assignments for comparing items within each tile."""
    members = tiles.filter("cell_size > 1")
    return members.selectExpr("id", *_TILE, "-1L AS shift", f"{MEMBER} AS role")


def expand_probes_to_tiles(tiles: DataFrame, probes: DataFrame) -> DataFrame:
    """Expand each (``id``, ``cell``) probe to one row per tile in that cell, except the item's own.

    The probing item's tile is returned as ``own_cell`` and ``own_part``.
    """
    source_tiles = tiles.selectExpr(
        "id", "load", "cell AS own_cell", "part AS own_part"
    )
    return (
        probes.join(source_tiles, "id")
        .join(tiles.select("cell", "parts").distinct(), "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter("cell != own_cell OR part != own_part")
    )


def build_cross_tile_groups(
    tiles: DataFrame, probes: DataFrame, keep: Materializer
) -> DataFrame:
    """Build the group assignments for comparing each tile with tile-sized batches of ``probes``."""
    probes = keep(probes.select("id", *_TILE, "load"))
    batch_counts = broadcast_if_small(
        keep(probes.groupBy(*_TILE).agg(F.ceil(F.sum("load")).alias("shifts")))
    )
    host_rows = tiles.join(batch_counts, _TILE).selectExpr(
        "id", *_TILE, "explode(sequence(0, shifts - 1)) AS shift", f"{HOST} AS role"
    )
    probe_rows = probes.join(batch_counts, _TILE).selectExpr(
        "id",
        *_TILE,
        "pmod(xxhash64(shifts, id), shifts) AS shift",
        f"{VISITOR} AS role",
    )
    return host_rows.union(probe_rows)


def hold_meetings(
    seats: DataFrame,
    payloads: DataFrame,
    compare: Callable[[ComparisonGroup], Sequence[np.ndarray]],
    columns: Sequence[str],
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to the ``id``, ``role`` and payload columns of each comparison group.

    ``seats`` holds the group assignments. ``compare`` must return one integer array for each of
    ``columns``. The payload columns in ``apart_by`` are additional grouping keys, so items that
    differ in any of them are never compared.
    """
    keys = [*_TILE, "shift", *apart_by]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(compare, _iter_comparison_groups(batches, keys))
        for chunk in itertools.batched(results, _MEETINGS_PER_BATCH):
            yield pa.record_batch(
                [np.concatenate(arrays) for arrays in zip(*chunk)], list(columns)
            )

    partitioned = (
        seats.join(payloads, "id")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "role", "id")
    )
    return partitioned.mapInArrow(
        compare_partition, ", ".join(f"{column} long" for column in columns)
    )


def _iter_comparison_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[ComparisonGroup]:
    """Group consecutive rows by key. Most groups are too small to justify a separate UDF call."""

    def iter_group_slices() -> Iterator[ComparisonGroup]:
        for batch in filter(len, batches):
            arrays = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            columns = dict(zip(batch.schema.names, arrays))
            key_changed = np.any(
                [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
            )
            bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
            for start, stop in itertools.pairwise(bounds):
                yield {name: values[start:stop] for name, values in columns.items()}

    for _, group_slices in itertools.groupby(
        iter_group_slices(), lambda group_slice: [group_slice[key][0] for key in keys]
    ):
        group, *rest = group_slices
        for group_slice in rest:
            group = {
                name: np.concatenate([group[name], group_slice[name]]) for name in group
            }
        yield group
