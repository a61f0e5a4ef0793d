"""Find near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents by shingle set, so exact duplicates add no further work.
2. Index each unique document by every (coordinate, value) token of its signature. Two documents
   with enough collisions must collide in their rarest few tokens, their prefix, so only prefixes
   are joined. This prefix filtering keeps common boilerplate out of the join.
3. Within a tile, merge the posting lists of each document's prefix and skip candidates already in
   its component. Count collisions by signature lookup instead of scanning the long posting lists,
   then verify candidates that meet the collision threshold against the full shingle sets.
4. Resolve posting lists that still span several tiles and components with cross-tile probes. Only
   documents outside a list's largest component probe, so work stays linear for any dense cluster.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.llm import tiles
from outlay.llm.shingles import mix64, build_shingle_sets
from outlay.llm.texts import to_list_array, sizes_to_offsets, make_text_udf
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

# Bytes of text per batch, sized so its shingles stay in CPU cache across all coordinates.
_SKETCH_BYTES = 256 << 10


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for MinHash deduplication.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``threshold``. A pair exactly at the threshold is missed with probability at most
    ``miss_probability``, and more similar pairs far less often. The tile limits bound memory use
    per task and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_probability: float = 1e-6
    tile_documents: int = 512
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        if self.min_collisions() < 1:
            raise ValueError("So low a threshold needs more coordinates")

    def min_collisions(self) -> int:
        """Return the highest threshold on matching coordinates that ``miss_probability`` allows."""
        n, p, cdf = self.coordinates, self.threshold, 0.0
        for count in range(n):
            cdf += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if cdf > self.miss_probability:
                return count
        return n


def find_near_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Words are split on ASCII whitespace, with A-Z lowercased; a short text forms one shingle.
    Texts that are null or have no words are never linked. Duplicate rows get the same result. Rows
    with a null id are never linked and are kept, with a null component. Empty input produces no rows.
    """
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity),
        "n_shingles long, digest binary, signature array<long>",
        _SKETCH_BYTES,
    )
    with working_tables(docs.sparkSession) as materialize:
        sketches = materialize(
            docs.select("doc_id", sketch_udf("text").alias("s")).select("doc_id", "s.*")
        )
        unique_docs = materialize(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.first("signature").alias("signature"),
            )
            .withColumn("id", F.monotonically_increasing_id())
        )
        candidates = materialize(_with_prefixes(unique_docs, similarity, materialize))
        payloads = materialize(_with_shingles(candidates, docs, similarity))
        components = _find_components(payloads, similarity, materialize)
        members = materialize(
            components.join(candidates, "id").select("digest", "first_id", "component")
        )
        canonical_ids = materialize(
            members.groupBy("component").agg(F.min("first_id").alias("leader"))
        )
        digest_lookup = materialize(
            unique_docs.join(
                members.join(canonical_ids, "component")[["digest", "leader"]],
                "digest",
                "left",
            ).select("digest", F.coalesce("leader", "first_id").alias("leader"))
        )
        component_expr = (
            "if(doc_id IS NULL, NULL, coalesce(leader, doc_id)) AS component_id"
        )
        return checkpointed(
            sketches.join(digest_lookup, "digest", "left")
            .selectExpr("doc_id", "n_shingles", component_expr)
            .withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row from each near-duplicate group.

    A ``doc_id`` identifies one document, so at most one row per id is kept. All rows with a null id
    are kept.
    """
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_ids = checkpointed(
        groups.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("copies"))
        .filter("NOT kept OR copies > 1")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    duplicate_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "semi",
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.expr("min_by(row, xxhash64(to_json(row)))")
    )
    return unique_rows.union(deduplicated).select("row.*")


def _compute_sketches(similarity: MinHashConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    multipliers = mix64(np.arange(1, similarity.coordinates + 1, dtype=np.uint64)) | 1
    min_hashes = np.empty((len(multipliers), len(starts)), np.uint64)
    permuted = np.empty_like(shingles)
    for multiplier, hash_row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=hash_row
        )
    # Encode each (coordinate, value) pair as a single token.
    tokens = (min_hashes.T + multipliers).ravel().view(np.int64)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    signatures = to_list_array(tokens, sizes_to_offsets((sizes > 0) * len(multipliers)))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(digests, pa.binary()), signatures],
        ["n_shingles", "digest", "signature"],
    )


def _with_prefixes(
    unique_docs: DataFrame, similarity: MinHashConfig, materialize: Materializer
) -> DataFrame:
    """Keep documents with enough shared tokens to match, and add the shared part of their prefix."""
    postings = unique_docs.select("id", F.explode("signature").alias("token"))
    shared_tokens = materialize(postings.groupBy("token").count().filter("count > 1"))
    min_collisions = similarity.min_collisions()
    prefixes = (
        postings.join(shared_tokens, "token")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("rarest"))
        .filter(F.size("rarest") >= min_collisions)
        .select(
            "id",
            F.slice("rarest.token", 1, F.size("rarest") - min_collisions + 1).alias(
                "prefix"
            ),
        )
    )
    return unique_docs.join(prefixes, "id")


def _with_shingles(
    candidates: DataFrame, docs: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Recompute shingle sets for candidates only; storing them all would exceed the corpus size."""

    def pack_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
        packed = [
            shingles[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])
        ]
        columns = [list(map(xxhash.xxh3_128_digest, packed)), packed]
        arrays = [pa.array(column, pa.binary()) for column in columns]
        return pa.StructArray.from_arrays(arrays, ["digest", "shingles"])

    candidate_ids = broadcast_if_small(
        candidates.select(F.col("first_id").alias("doc_id"))
    )
    texts = docs.select("doc_id", "text").join(candidate_ids, "doc_id", "semi")
    shingle_sets = texts.select(
        make_text_udf(pack_shingle_sets, "digest binary, shingles binary")(
            "text"
        ).alias("s")
    )
    joined = candidates.join(
        shingle_sets.select("s.*").dropDuplicates(["digest"]), "digest"
    )
    size_expr = "length(shingles) div 8 AS size"
    return joined.selectExpr("id", "signature", "prefix", "shingles", size_expr)


def _find_components(
    payloads: DataFrame, similarity: MinHashConfig, materialize: Materializer
) -> DataFrame:
    """Return the connected ``component`` of each candidate ``id``."""
    find_edges = partial(
        _find_spanning_edges,
        similarity.min_collisions(),
        _as_fraction(similarity.threshold),
    )

    def merge_components(items: DataFrame, groups: DataFrame) -> DataFrame:
        """Merge the components of ``items`` using links verified in the comparison ``groups``."""
        groups = groups.join(items.select("id", "component"), "id")
        edges = tiles.hold_meetings(groups, payloads, find_edges, ["a", "b"])
        component_map = broadcast_if_small(
            connected_components(edges).toDF("component", "united")
        )
        joined = items.join(component_map, "component", "left")
        return joined.withColumn("component", F.coalesce("united", "component")).drop(
            "united"
        )

    min_load = F.lit(1 / similarity.tile_documents)
    load = F.greatest(F.col("size") / similarity.tile_shingles, min_load)
    cells = tiles.assign_cells(
        payloads.select("id", F.explode("prefix").alias("token")), materialize
    )
    items = payloads.select(
        "id", "prefix", load.alias("load"), F.col("id").alias("component")
    )
    tiled = tiles.split_into_tiles(materialize(items.join(cells, "id")), materialize)

    # Partition oversized cells a second way to connect components found in separate tiles.
    second_part = F.col("parts") + F.pmod(F.xxhash64("cell", "id"), "parts")
    retiled = tiled.filter("parts > 1").withColumn("part", second_part)
    tiled = materialize(
        merge_components(tiled, tiles.build_intra_tile_groups(tiled.union(retiled)))
    )

    tile_probes = tiles.expand_probes_to_tiles(
        tiled, _find_pending_probes(tiled, materialize)
    )
    return merge_components(
        tiled, tiles.build_cross_tile_groups(tiled, tile_probes, materialize)
    ).select("id", "component")


def _find_pending_probes(tiled: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the cells that each ``id`` still needs to probe.

    If two documents in a posting list are in different components, at least one is outside the
    list's largest component, so only documents outside that component need to probe.
    """
    postings = tiled.select(
        "id", "cell", "part", "component", F.explode("prefix").alias("token")
    )
    tile_key = F.xxhash64("cell", "part")
    unresolved_tokens = (
        postings.groupBy("token", "component")
        .agg(
            F.count("*").alias("size"),
            F.min(tile_key).alias("low"),
            F.max(tile_key).alias("high"),
        )
        .groupBy("token")
        .agg(
            F.max_by("component", "size").alias("largest"),
            F.expr("count(*) > 1 AND min(low) < max(high)").alias("is_open"),
        )
        .filter("is_open")
    )
    unresolved_postings = postings.join(
        broadcast_if_small(materialize(unresolved_tokens)), "token"
    )
    token_cells = materialize(unresolved_postings.select("token", "cell").distinct())
    probes = unresolved_postings.filter("component != largest").select("id", "token")
    return probes.join(token_cells, "token").select("id", "cell").distinct()


def _find_spanning_edges(
    needed: int, threshold: Fraction, meeting: ComparisonGroup
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges between components that span all verified links in one comparison group."""
    signatures = np.stack(meeting["signature"])
    sizes = meeting["size"]
    shingle_sets = [np.frombuffer(packed, np.uint64) for packed in meeting["shingles"]]
    labels = meeting["component"].copy()
    # Store posting lists as bitsets of row indices so they can be merged with a bitwise OR.
    posting_lists: dict[int, int] = defaultdict(int)

    for row_idx, (role, prefix) in enumerate(zip(meeting["role"], meeting["prefix"])):
        candidate_bits = 0
        for token in prefix.tolist():
            candidate_bits |= posting_lists[token]
            if role != VISITOR:
                posting_lists[token] |= 1 << row_idx
        if role == HOST or not candidate_bits:
            continue

        candidates = _set_bit_indices(candidate_bits)
        smaller, larger = (
            bound(sizes[candidates], sizes[row_idx])
            for bound in (np.minimum, np.maximum)
        )
        candidates = candidates[
            (labels[candidates] != labels[row_idx])
            & _meets_threshold(smaller, larger, threshold)
        ]
        collisions = np.count_nonzero(
            signatures[candidates] == signatures[row_idx], axis=1
        )
        candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= needed)]
        ]

        # Verify the likeliest candidates first, since one link prunes the rest of that component.
        batch_size = 1
        while len(candidates):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            n_common = _count_common_shingles(
                shingle_sets[row_idx], [shingle_sets[i] for i in batch]
            )
            linked = batch[
                _meets_threshold(
                    n_common, sizes[row_idx] + sizes[batch] - n_common, threshold
                )
            ]
            if len(linked):
                in_component = np.isin(labels, labels[[row_idx, *linked]])
                labels[in_component] = labels[in_component].min()
                candidates = candidates[~in_component[candidates]]

    changed = labels != meeting["component"]
    return meeting["component"][changed], labels[changed]


def _set_bit_indices(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _count_common_shingles(
    query_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    shingles = np.concatenate(candidate_sets)
    is_common = (
        query_set.take(np.searchsorted(query_set, shingles), mode="clip") == shingles
    )
    return np.add.reduceat(
        is_common, sizes_to_offsets(list(map(len, candidate_sets)))[:-1], dtype=np.int64
    )


def _as_fraction(threshold: float) -> Fraction:
    """Convert to the intended ratio (e.g. 0.85 to 17/20) so ties use exact integer arithmetic."""
    return Fraction(threshold).limit_denominator(1_000_000)
