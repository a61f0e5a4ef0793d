"""Approximate nearest-neighbour search over spending profiles, avoiding an all-pairs comparison.

Profiles are sorted by a random-hyperplane locality-sensitive hash (LSH), which places similar ones
close together, and split into equal-sized blocks. Searching within the blocks of several such
orderings takes linear time, and duplicate profiles cannot skew block sizes. Accuracy is measured
against an exact search for a few probe entities, and orderings are added until it meets the target.
When progress slows, each block also searches a growing radius of adjacent blocks. This eventually
becomes an exact search, so the target is always met.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.models.profiles import to_dense_matrix, sample_profiles, squared_distances
from outlay.operators.ranking import ascending, with_row_number, top_n_per_group
from outlay.workspace import checkpointed, register_module_by_value

register_module_by_value(__name__)

_PAIR_SCHEMA = "entity string, neighbour string, distance double"
_ORDERINGS_PER_WAVE = 4
# Widen the search radius when the miss rate stays above this fraction of its previous value.
_SLOW_PROGRESS = 0.7
_HYPERPLANES = 128
_SAMPLE_SIZE = 256
_NOISE_FLOOR = 1e-12


def find_similar_entities(
    profiles: DataFrame,
    k: int = 5,
    block_size: int = 1024,
    tolerance: float = 1.1,
    accuracy: float = 0.97,
) -> DataFrame:
    """Find each entity's ``k`` nearest neighbours, with exact ``distance`` and rank (``position``).

    The search repeats until at least the fraction ``accuracy`` of the probes' neighbours is within
    ``tolerance`` times the exact distance to the ``k``-th nearest neighbour.
    """
    if block_size <= 2 * k or tolerance < 1 or accuracy > 1:
        raise ValueError(
            "block_size must exceed twice k, and accuracy <= 1 <= tolerance"
        )
    profiles = checkpointed(profiles)
    max_distance = tolerance * F.col("limit") + _NOISE_FLOOR
    thresholds = checkpointed(
        _exact_kth_distances(profiles, k).withColumn("limit", max_distance)
    )
    neighbours, miss_rate, radius = None, 1.0, 0
    for iteration in itertools.count(1):
        candidates = _search_blocks(profiles, k, block_size, radius, iteration)
        if neighbours is not None:
            candidates = candidates.union(neighbours.drop("position"))
        # Each entity has k candidates per searched block, so per-entity groups stay small.
        neighbours = checkpointed(
            _select_nearest_pairs(candidates.repartition("entity").distinct(), k)
        )
        probe_pairs = neighbours.join(F.broadcast(thresholds), "entity")
        hit_rate = probe_pairs.selectExpr(
            "coalesce(avg(int(distance <= limit)), 1)"
        ).first()[0]
        if hit_rate >= accuracy:
            return neighbours.select("entity", "position", "neighbour", "distance")
        if 1 - hit_rate > _SLOW_PROGRESS * miss_rate:
            radius = 2 * radius + 1
        miss_rate = 1 - hit_rate


def _select_nearest_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs, ["entity"], ascending("distance", "neighbour"), k)


def _exact_kth_distances(profiles: DataFrame, k: int) -> DataFrame:
    """Compute the exact ``k``-th nearest-neighbour distance for a fixed number of probe entities."""
    probes = sample_profiles(profiles, _SAMPLE_SIZE, salt=0)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_in_pool(probes, batch, k).to_batches()

    nearest = _select_nearest_pairs(
        profiles.mapInArrow(search_batches, _PAIR_SCHEMA), k
    )
    return nearest.groupBy("entity").agg(F.max("distance").alias("limit"))


def _search_blocks(
    profiles: DataFrame, k: int, block_size: int, radius: int, iteration: int
) -> DataFrame:
    """Find each entity's nearest neighbours in its own block and ``radius`` blocks on either side."""
    pivots = to_dense_matrix(
        sample_profiles(profiles, _SAMPLE_SIZE, salt=iteration)["profile"]
    )
    schema = f"{profiles.schema.toDDL()}, ordering int, sides binary, projection double"
    keyed = profiles.mapInArrow(
        partial(_with_sort_keys, pivots=pivots, seed=iteration), schema
    )
    ranked = with_row_number(
        keyed, ascending("sides", "projection", "entity"), within=["ordering"]
    )
    # Size blocks evenly so that the last one is not left with too few neighbours.
    block_id = F.expr(
        f"(1BD * (position - 1) * ceil(group_size / {block_size})) div group_size"
    )
    last_block_sql = f"ceil(group_size / {block_size}) - 1"
    adjacent_sql = f"explode(sequence(greatest(home - {radius}, 0), least(home + {radius}, {last_block_sql})))"
    queries = ranked.withColumn("home", block_id).selectExpr(
        "ordering", "home", f"{adjacent_sql} AS other", "entity", "profile"
    )

    def search_block_pair(group: pa.Table) -> pa.Table:
        block_ids = group["home"]
        blocks = [
            group.filter(pc.equal(block_ids, value)) for value in block_ids.unique()
        ]
        return pa.concat_tables(
            _find_nearest_in_pool(*pair, k) for pair in zip(blocks, reversed(blocks))
        )

    # Each group holds one block, or two searched against each other, regardless of the radius.
    pair_key = {"low": F.least("home", "other"), "high": F.greatest("home", "other")}
    block_pairs = queries.withColumns(pair_key).groupBy("ordering", *pair_key)
    return block_pairs.applyInArrow(search_block_pair, _PAIR_SCHEMA)


def _with_sort_keys(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, seed: int
) -> Iterator[pa.RecordBatch]:
    """Add LSH sort keys. Each hyperplane bisects two sampled profiles, so splits adapt to the data."""
    for batch in batches:
        points = to_dense_matrix(batch["profile"])
        for ordering in range(_ORDERINGS_PER_WAVE):
            rng = np.random.default_rng([seed, ordering])
            left, right = pivots[rng.integers(len(pivots), size=(2, _HYPERPLANES))]
            normals = left - right
            hash_bits = points @ normals.T > (normals * (left + right) / 2).sum(axis=1)
            keys = {
                "ordering": np.full(len(points), ordering, np.int32),
                "sides": [row.tobytes() for row in np.packbits(hash_bits, axis=1)],
                "projection": (points * rng.normal(size=points.shape[1])).sum(axis=1),
            }
            yield pa.record_batch(
                {"entity": batch["entity"], "profile": batch["profile"], **keys}
            )


def _find_nearest_in_pool(
    queries: pa.Table, pool: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return at least ``k`` nearest neighbours per query, excluding itself, if ``pool`` has enough."""
    query_points = to_dense_matrix(queries["profile"])
    pool_points = to_dense_matrix(pool["profile"])
    nonzero_columns = query_points.any(axis=0) | pool_points.any(axis=0)
    query_points = query_points[:, nonzero_columns]
    pool_points = pool_points[:, nonzero_columns]
    num_nearest = min(k + 1, len(pool_points))

    sq_distances = squared_distances(query_points, pool_points)
    indices = np.argpartition(sq_distances, num_nearest - 1, axis=1)[:, :num_nearest]
    distances = np.linalg.norm(query_points[:, None] - pool_points[indices], axis=2)
    # The matrix product is too imprecise to rank near-duplicate profiles, so subtract them directly.
    max_distances = distances.max(axis=1)
    for row in np.flatnonzero((max_distances > 0) & (max_distances**2 < _NOISE_FLOOR)):
        exact_distances = np.linalg.norm(pool_points - query_points[row], axis=1)
        indices[row] = np.argpartition(exact_distances, num_nearest - 1)[:num_nearest]
        distances[row] = exact_distances[indices[row]]

    pairs = pa.table(
        {
            "entity": queries["entity"].take(
                np.repeat(np.arange(len(query_points)), num_nearest)
            ),
            "neighbour": pool["entity"].take(indices.ravel()),
            "distance": distances.ravel(),
        }
    )
    return pairs.filter(pc.not_equal(pairs["entity"], pairs["neighbour"]))
