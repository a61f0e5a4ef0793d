"""Test nearest-neighbour search and peer clustering against NumPy reference implementations."""

import numpy as np
import pytest

from outlay.models import clusters
from outlay.models.clusters import peer_groups
from outlay.models.neighbours import find_similar_entities
from outlay.queries import models
from outlay.queries.sql_parts import IN_YEAR, SHARES, WITH_LEDGER
from tests.support.compare import rows
from tests.support.tables import run_duckdb

PAYMENTS_SQL = f"""{WITH_LEDGER}
SELECT entity, function_code, paid::DOUBLE AS paid FROM {SHARES} WHERE {IN_YEAR} AND paid > 0
"""


def load_spending_profiles(data_dir: str) -> tuple[list[str], np.ndarray]:
    payments = run_duckdb(data_dir, PAYMENTS_SQL).to_pandas()
    pivoted = payments.pivot(
        index="entity", columns="function_code", values="paid"
    ).fillna(0)
    return list(pivoted.index), pivoted.div(pivoted.sum(axis=1), axis=0).to_numpy()


def make_profiles(spark, points: np.ndarray):
    names = [f"Town {i:05d}" for i in range(len(points))]
    entries = [list(enumerate(point.tolist())) for point in points]
    schema = "entity string, profile array<struct<code int, share double>>"
    return names, spark.createDataFrame(list(zip(names, entries)), schema)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(other_points - point, axis=1) for point in points])


def assert_neighbour_quality(result, names: list[str], points: np.ndarray) -> None:
    k = min(5, len(names) - 1)
    actual = rows(result)
    assert [row[:2] for row in actual] == [
        (name, i + 1) for name in names for i in range(k)
    ]
    if not actual:
        return
    exact_distances = pairwise_distances(points, points) + np.diag(
        [np.inf] * len(names)
    )
    index_by_name = {name: i for i, name in enumerate(names)}
    neighbour_indices = np.array([index_by_name[row[2]] for row in actual]).reshape(
        -1, k
    )
    distances = np.array([row[3] for row in actual]).reshape(-1, k)
    assert all(len(set(indices)) == k for indices in neighbour_indices)
    assert distances == pytest.approx(
        np.take_along_axis(exact_distances, neighbour_indices, axis=1), abs=1e-14
    )
    assert (np.diff(distances) >= 0).all()
    assert (
        distances <= 1.1 * np.sort(exact_distances)[:, [k - 1]] + 1e-15
    ).mean() >= 0.93


def reference_kmeans_cost(points: np.ndarray) -> float:
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(60):
            squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def assert_cluster_quality(result, names: list[str], points: np.ndarray) -> None:
    actual = rows(result)
    assert [row[0] for row in actual] == names
    if not actual:
        return
    labels, distances = (np.array([row[i] for row in actual]) for i in (1, 2))
    k = min(5, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(k))
    exact_distances = pairwise_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(k)])
    )
    assert distances == pytest.approx(
        exact_distances[np.arange(len(names)), labels], abs=1e-10
    )
    assert (distances <= exact_distances.min(axis=1) + 1e-10).mean() >= 0.99
    if len(points) >= 5:
        assert np.square(distances).sum() <= 1.1 * reference_kmeans_cost(points) + 1e-12


def test_neighbour_quality_on_ledger_data(spark, data_dir):
    assert_neighbour_quality(
        models.similar_entities(spark, data_dir), *load_spending_profiles(data_dir)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_neighbour_search_handles_many_blocks_and_duplicate_profiles(spark):
    points = np.random.default_rng(1).dirichlet(np.ones(10), 2400)
    points[:800] = points[0]
    points[800:820] = points[800] + np.arange(20)[:, None] * 1e-11
    names, profiles = make_profiles(spark, points)
    assert_neighbour_quality(
        find_similar_entities(profiles, block_size=64), names, points
    )


def test_neighbour_search_expands_until_accuracy_target_is_met(spark):
    """Require full recall even though tiny blocks of random profiles contain few true neighbours."""
    points = np.random.default_rng(5).dirichlet(np.full(100, 50), 250)
    names, profiles = make_profiles(spark, points)
    actual = rows(
        find_similar_entities(profiles, k=1, block_size=3, tolerance=1, accuracy=1)
    )
    nearest_indices = np.argsort(pairwise_distances(points, points))[:, 1]
    assert [row[2] for row in actual] == [names[i] for i in nearest_indices]


@pytest.mark.parametrize("count", [1, 3])
def test_small_input_yields_all_neighbours_and_singleton_clusters(
    spark, tmp_path, count
):
    points = np.eye(count)
    names, profiles = make_profiles(spark, points)
    assert_neighbour_quality(find_similar_entities(profiles), names, points)
    assert_cluster_quality(peer_groups(profiles, str(tmp_path)), names, points)


def test_cluster_quality_on_ledger_data(spark, data_dir):
    actual = models.spending_profile_clusters(spark, data_dir)
    assert_cluster_quality(actual, *load_spending_profiles(data_dir))


def test_clustering_is_independent_of_partitioning_and_stores_centroids(
    spark, tmp_path
):
    points = np.random.default_rng(2).dirichlet([6, 4, 2, 1, 1, 0.5, 0.2], 4000)
    names, profiles = make_profiles(spark, points)
    result = peer_groups(profiles, str(tmp_path))
    assert_cluster_quality(result, names, points)
    assert rows(peer_groups(profiles.repartition(3), str(tmp_path))) == rows(result)
    totals = (
        spark.read.parquet(f"{tmp_path}/mean_profiles")
        .groupBy("peer_group")
        .sum("share")
    )
    assert dict(rows(totals)) == pytest.approx(dict.fromkeys(range(5), 1.0))


def test_rare_profiles_among_duplicates_get_separate_clusters(spark, tmp_path):
    points = np.eye(5)[[0] * 8000 + [1, 2, 3, 4]]
    names, profiles = make_profiles(spark, points)
    assert_cluster_quality(peer_groups(profiles, str(tmp_path)), names, points)


def test_clustering_detects_small_distant_clusters(spark, tmp_path):
    dense_cluster = np.random.default_rng(3).dirichlet([20_000] * 6, 12_000)
    points = np.vstack([dense_cluster, np.eye(6)[[0, 0, 1, 1, 2]]])
    names, profiles = make_profiles(spark, points)
    assert max(row[-1] for row in rows(peer_groups(profiles, str(tmp_path)))) < 0.01


def test_kmeans_restarts_are_evaluated_on_full_dataset(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clusters, "_SAMPLE_SIZE", 16)
    rng = np.random.default_rng(4)
    cluster_specs = zip(
        rng.dirichlet(np.ones(8), 9), [900, 700, 500, 300, 200, 100, 100, 50, 50]
    )
    points = np.vstack(
        [rng.dirichlet(200 * centroid, count) for centroid, count in cluster_specs]
    )
    names, profiles = make_profiles(spark, points)
    assert_cluster_quality(peer_groups(profiles, str(tmp_path)), names, points)
