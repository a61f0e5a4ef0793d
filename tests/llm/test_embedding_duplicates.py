"""Tests that near-duplicate vector pairs and groups match a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from outlay.llm import queries, tiles
from outlay.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    select_k_smallest,
)
from outlay.llm.embedding_duplicates import SearchConfig, find_near_duplicate_vectors
from tests.llm.corpus import reference_components, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = np.random.default_rng(seed).standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * np.sum(noise * vectors, axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count: int, dim: int, seed: int) -> np.ndarray:
    return l2_normalize(np.random.default_rng(seed).standard_normal((count, dim)))


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), components[n], n == components[n])
        for n in range(len(vectors))
    ]


def test_hadamard_transform_matches_matrix_product():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    columns = random_unit_vectors(5, 16, seed=1).T
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


@pytest.mark.parametrize("width", [1, 5, 64])
def test_select_k_smallest_matches_stable_sort(width):
    costs = (
        np.random.default_rng(width).integers(0, 20, (50, width)).astype(np.float32) / 7
    )
    smallest, indices = select_k_smallest(costs, 8)
    assert (indices == np.argsort(costs, axis=1, kind="stable")[:, :8]).all()
    assert smallest == pytest.approx(np.sort(costs, axis=1)[:, :8], rel=1e-5)


@pytest.mark.parametrize("count", [1000, 10**9])
def test_recall_at_threshold_holds_across_dataset_sizes(count):
    lsh = CrossPolytopeLSH.tuned(
        64, count, 0.9, miss_probability=0.01, probes=8, seed=0
    )
    vectors = random_unit_vectors(1000, 64, seed=5)
    primary = lsh.buckets(vectors)[:, :, :1]
    probed = lsh.buckets(rotate_to_cosine(vectors, 0.9, seed=6))
    assert (primary == probed).any(axis=(1, 2)).mean() >= 0.98
    assert (primary == np.roll(probed, 1, axis=0)).any(axis=(1, 2)).mean() <= 0.01


def test_pairs_exact_duplicates_and_clusters_across_tiles_match_brute_force(
    spark, as_on_a_cluster
):
    originals = random_unit_vectors(200, 48, seed=1)
    duplicates = np.tile(originals[0], (100, 1))
    clusters = [
        rotate_to_cosine(duplicates, cosine, seed)
        for seed, cosine in enumerate([1, 0.995, 0.97, 0.945], 2)
    ]
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(originals, 0.901, 8),
            3 * rotate_to_cosine(originals, 0.899, 9),
            *clusters,
        ]
    )
    np.random.default_rng(1).shuffle(vectors)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df, SearchConfig(tile_vectors=25))
    assert sorted(result_df.collect()) == reference_duplicate_groups(vectors)


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of vectors shuffled by each call to ``tiles.hold_meetings``."""
    row_counts, original_fn = [], tiles.hold_meetings

    def record_row_count(assignments_df, *args, **kwargs):
        row_counts.append(assignments_df.count())
        return original_fn(assignments_df, *args, **kwargs)

    monkeypatch.setattr(tiles, "hold_meetings", record_row_count)
    return row_counts


def test_finds_pairs_at_threshold_with_bounded_shuffle(spark, seats):
    originals = random_unit_vectors(2500, 64, seed=1)
    vectors = np.vstack([originals, rotate_to_cosine(originals[:500], 0.9001, seed=2)])
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    assert sorted(result_df.collect()) == reference_duplicate_groups(vectors) and sum(
        seats
    ) <= 3 * len(vectors)


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, seats):
    vectors = rotate_to_cosine(
        np.tile(random_unit_vectors(1, 64, seed=1), (3000, 1)), 0.997, seed=2
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df, SearchConfig(tile_vectors=50))
    assert {row[1:3] for row in result_df.collect()} == {(2999, 0)} and sum(
        seats
    ) <= 2 * 3000


def test_search_supports_single_probe(spark):
    vectors_df = table(
        spark, enumerate([[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]]), VECTORS_SCHEMA
    )
    result_df = find_near_duplicate_vectors(vectors_df, SearchConfig(probes=1))
    assert sorted(result_df.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e-200, 0.0]),
        (21, [1e200, 1.0]),
        (21, [1e200, 1.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [1.0] * 100), (None, [1.0, 0.0])]
    assert Counter(
        find_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA)).collect()
    ) == Counter(
        [(n, 0, n, True) for n in [*range(12), 22, 23, None]]
        + [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    expected = reference_duplicate_groups(np.array([row.embedding for row in rows]))
    assert sorted(queries.embedding_duplicates(spark, small_dir).collect()) == expected
