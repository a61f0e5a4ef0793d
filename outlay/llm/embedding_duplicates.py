"""Find near-duplicate vectors with multiprobe cross-polytope LSH and exact cosine similarity.

Identical vectors are deduplicated first. Each unique vector is indexed in one bucket per hash table
and probes a few more. Compact sketches filter out chance collisions before vectors are shuffled for
comparison. Each vector is then sent once to every tile that its remaining probes hit, where a matrix
product verifies the candidates. Tasks emit only link counts and spanning edges.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.llm import tiles
from outlay.llm.cross_polytope import CrossPolytopeLSH, padded_width
from outlay.llm.sign_sketch import (
    SKETCH_TYPE,
    hamming_distance,
    max_hamming_distance,
    compute_sign_sketches,
)
from outlay.llm.texts import to_list_array
from outlay.llm.tiles import HOST, VISITOR, ComparisonGroup
from outlay.operators.components import connected_components
from outlay.workspace import (
    Materializer,
    checkpointed,
    broadcast_if_small,
    register_module_by_value,
    working_tables,
)

register_module_by_value(__name__)

_MAX_VALUES_PER_CHUNK = 1 << 16
# Fraction of the miss probability allocated to the sketch filter; the hash tables get the rest.
_SKETCH_MISS_RATE = 0.1
_VALID_VECTOR_PREDICATE = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    Two vectors are linked if their cosine similarity is at least ``threshold``. Hash tables are
    added until a pair exactly at the threshold is missed with ``miss_probability``, regardless of
    the number of vectors. ``tile_vectors`` bounds memory use per task.
    """

    threshold: float = 0.9
    miss_probability: float = 1e-4
    probes: int = 8
    tile_vectors: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    ``n_links`` counts the other directly linked rows, using double-precision cosine similarity.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and that vector is kept.
    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, is
    never linked, nor are vectors of different lengths. Duplicate rows link to each other. Rows with
    a null id are never linked and are kept, with a null component. Empty input produces no rows.
    """
    digest = "unhex(lpad(hex(xxhash64(1, embedding)), 16, '0') || hex(xxhash64(2, embedding)))"
    rows = embeddings.selectExpr(
        "vec_id",
        "embedding",
        f"if({_VALID_VECTOR_PREDICATE}, {digest}, NULL) AS digest",
    )
    with working_tables(embeddings.sparkSession) as materialize:
        unique_vectors = materialize(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
            .withColumns(
                {"id": F.monotonically_increasing_id(), "length": F.size("embedding")}
            )
        )
        links = materialize(_find_links(unique_vectors, config, materialize))
        components = connected_components(links.select("id", "peer")).toDF(
            "id", "component"
        )
        members = materialize(
            unique_vectors.join(
                links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(components, "id", "left")
            .selectExpr(
                "digest",
                "first_id",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "coalesce(component, id) AS component",
            )
        )
        canonical_ids = materialize(
            members.groupBy("component").agg(F.min("first_id").alias("leader"))
        )
        digest_lookup = members.join(
            broadcast_if_small(canonical_ids), "component"
        ).select("digest", "n_links", "leader")
        return checkpointed(
            rows.join(
                broadcast_if_small(materialize(digest_lookup)), "digest", "left"
            ).selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(leader, vec_id) AS component_id",
                "vec_id <=> coalesce(leader, vec_id) AS kept",
            )
        )


def _find_links(
    unique_vectors: DataFrame, config: SearchConfig, materialize: Materializer
) -> DataFrame:
    """Return rows of an ``id``, a partial count of its ``links`` and a ``peer`` in its component."""
    hash_fn = partial(_hash_batches, _tune_lsh_by_width(unique_vectors, config))
    schema = f"id long, own array<long>, nearby array<long>, sketch {SKETCH_TYPE}"
    hashed = materialize(
        unique_vectors.select("id", "length", "embedding").mapInArrow(hash_fn, schema)
    )
    postings = hashed.select("id", F.explode("own").alias("token"))
    cells = materialize(tiles.assign_cells(postings, materialize))
    cores = materialize(_find_dense_cores(cells, unique_vectors, config, materialize))
    # Give each dense core its own cell, with a negative id.
    cell_expr = "if(peer IS NULL, coalesce(cell, id), -1 - cell) AS cell"
    cell_assignments = (
        unique_vectors.join(cells, "id", "left")
        .join(cores.select("id", "peer"), "id", "left")
        .selectExpr("id", cell_expr, f"1d / {config.tile_vectors} AS load")
    )
    tiled = tiles.split_into_tiles(cell_assignments, materialize)

    # Probe only from higher-numbered to lower-numbered tiles to avoid counting a pair twice.
    non_core = tiled.filter("cell >= 0")
    probes = _find_probe_requests(hashed, tiled, config).union(
        non_core.filter("part > 0").select("id", "cell")
    )
    tile_probes = tiles.expand_probes_to_tiles(tiled, probes).filter(
        "cell < own_cell OR part < own_part"
    )

    verified = tiles.hold_meetings(
        tiles.build_intra_tile_groups(non_core).union(
            tiles.build_cross_tile_groups(tiled, tile_probes, materialize)
        ),
        unique_vectors.select("id", "copies", "length", "embedding"),
        partial(_verify_candidates, config.threshold),
        columns=["id", "links", "peer"],
        apart_by=["length"],
    )
    core_sizes = materialize(cores.groupBy("peer").agg(F.sum("copies").alias("total")))
    return verified.union(
        cores.join(core_sizes, "peer").selectExpr("id", "total - copies", "peer")
    )


def _find_probe_requests(
    hashed: DataFrame, tiled: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each lower-numbered ``cell`` in which the probes of an ``id`` find a candidate.

    If a cell has a single unique vector in the probed bucket, the two sketches must be close. If it
    has several, the cell is requested without checking them individually.
    """
    hashed_with_cell = hashed.join(broadcast_if_small(tiled.select("id", "cell")), "id")
    bucket_index = (
        hashed_with_cell.select("id", "cell", F.explode("own").alias("token"))
        .groupBy("token", "cell")
        .agg(F.min("id").alias("host"), (F.count("*") > 1).alias("has_company"))
    )
    probes = hashed_with_cell.selectExpr(
        "id", "cell AS home", "explode(concat(own, nearby)) AS token"
    )
    # Most probes hit an empty bucket, so sorting them for a sort-merge join would be wasted work.
    hits = probes.join(bucket_index.hint("shuffle_hash"), "token").filter("cell < home")

    sketches = broadcast_if_small(hashed.select("id", "sketch"))
    max_distance = max_hamming_distance(
        config.threshold, config.miss_probability * _SKETCH_MISS_RATE
    )
    sketch_pairs = hits.join(sketches.toDF("host", "host_sketch"), "host").join(
        sketches, "id"
    )
    is_candidate = F.col("has_company") | (
        hamming_distance("sketch", "host_sketch") <= max_distance
    )
    return sketch_pairs.filter(is_candidate).select("id", "cell").distinct()


def _tune_lsh_by_width(
    unique_vectors: DataFrame, config: SearchConfig
) -> dict[int, CrossPolytopeLSH]:
    """Return a tuned LSH for each padded width in the data (at most 31)."""
    exponent_counts = (
        unique_vectors.groupBy(F.length(F.bin(F.col("length") - 1))).count().collect()
    )
    n_vectors = sum(count for _, count in exponent_counts)
    miss_probability = config.miss_probability * (1 - _SKETCH_MISS_RATE)
    settings = config.threshold, miss_probability, config.probes, config.seed
    widths = {padded_width(1 << exponent) for exponent, _ in exponent_counts}
    return {
        width: CrossPolytopeLSH.tuned(width, n_vectors, *settings) for width in widths
    }


def _find_dense_cores(
    cells: DataFrame,
    unique_vectors: DataFrame,
    config: SearchConfig,
    materialize: Materializer,
) -> DataFrame:
    """In each multi-tile cell, find vectors within half the threshold angle of a random ``peer``.

    By the triangle inequality these vectors are all linked to each other, so links in a very large
    cluster of near-duplicates can be counted without pairwise comparisons.
    """
    oversized_cells = materialize(
        cells.groupBy("cell").count().filter(F.col("count") > config.tile_vectors)
    )
    members = materialize(
        unique_vectors.join(
            broadcast_if_small(cells.join(oversized_cells, "cell", "semi")), "id"
        )
    )
    centre = F.min_by(F.struct("id", "embedding"), F.xxhash64("digest")).alias("centre")
    centres = materialize(members.groupBy("cell").agg(centre))
    min_similarity = math.cos(math.acos(config.threshold) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_close(vectors: pa.Array, centre_vectors: pa.Array) -> pa.Array:
        pairs = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (vectors, centre_vectors)
            )
        )
        mask = [
            len(a) == len(b) and _cosine_similarities([a], [b])[0, 0] >= min_similarity
            for a, b in pairs
        ]
        return pa.array(mask, pa.bool_())

    core_members = members.join(centres, "cell").filter(
        is_close("embedding", "centre.embedding")
    )
    return core_members.selectExpr("id", "copies", "centre.id AS peer")


def _scale_vectors(
    vectors: np.ndarray | list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 rows and their norms, scaled by powers of two so squaring cannot overflow."""
    rows = np.stack(vectors).astype(np.float64)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows, np.sqrt(np.square(rows).sum(axis=1, keepdims=True))


def _cosine_similarities(
    left: np.ndarray | list, right: np.ndarray | list
) -> np.ndarray:
    (left, left_norms), (right, right_norms) = _scale_vectors(left), _scale_vectors(
        right
    )
    return left @ right.T / (left_norms * right_norms.T)


def _hash_batches(
    hashings: Mapping[int, CrossPolytopeLSH], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_bucket_lists(buckets: np.ndarray) -> pa.Array:
        return to_list_array(
            buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size
        )

    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            lsh, same_length = hashings[padded_width(length)], batch.filter(
                lengths == length
            )
            chunk_size = max(1, _MAX_VALUES_PER_CHUNK // lsh.width)
            for chunk in (
                same_length.slice(i, chunk_size)
                for i in range(0, len(same_length), chunk_size)
            ):
                rows, norms = _scale_vectors(
                    chunk["embedding"].to_numpy(zero_copy_only=False)
                )
                buckets = lsh.buckets(rows / norms)
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        "own": to_bucket_lists(buckets[:, :, 0]),
                        "nearby": to_bucket_lists(buckets[:, :, 1:]),
                        "sketch": compute_sign_sketches(rows, lsh.seed),
                    }
                )


def _verify_candidates(
    threshold: float, meeting: ComparisonGroup
) -> tuple[np.ndarray, ...]:
    """Return the ids, link counts and peers of the linked vectors in one comparison group."""
    ids = meeting["id"]
    copies = meeting["copies"]
    vectors = meeting["embedding"]
    build_rows = np.flatnonzero(meeting["role"] != VISITOR)
    probe_rows = np.flatnonzero(meeting["role"] != HOST)
    is_linked = (
        _cosine_similarities(vectors[build_rows], vectors[probe_rows]) >= threshold
    ) & (build_rows[:, None] < probe_rows)
    if not is_linked.any():
        return ids[:0], ids[:0], ids[:0]
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[build_rows] += is_linked @ copies[probe_rows]
    link_counts[probe_rows] += copies[build_rows] @ is_linked
    build_idx, probe_idx = np.nonzero(is_linked)
    peers = ids[
        _label_local_components(build_rows[build_idx], probe_rows[probe_idx], len(ids))
    ]
    return ids[link_counts > 0], link_counts[link_counts > 0], peers[link_counts > 0]


def _label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges ``src`` to ``dst``."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src][unmerged]
        dst = labels[dst][unmerged]
    return labels
