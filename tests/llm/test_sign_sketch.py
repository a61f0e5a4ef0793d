"""Tests that sign sketches meet the target recall for similar pairs and reject dissimilar ones."""

import math

import numpy as np
import pyarrow as pa
import pytest

from outlay.llm.sign_sketch import (
    hamming_distance,
    max_hamming_distance,
    compute_sign_sketches,
)

NUM_PAIRS = 20_000


def measure_sketch_recall(spark, cosine, dim, max_distance):
    """Return the fraction of random pairs at similarity ``cosine`` with sketches within ``max_distance``."""
    first, orthogonal = np.random.default_rng(dim).standard_normal((2, NUM_PAIRS, dim))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    orthogonal -= first * np.sum(first * orthogonal, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
    pairs = pa.table(
        {"a": compute_sign_sketches(first, 0), "b": compute_sign_sketches(second, 0)}
    )
    return (
        spark.createDataFrame(pairs)
        .filter(hamming_distance("a", "b") <= max_distance)
        .count()
        / NUM_PAIRS
    )


@pytest.mark.parametrize("length", [8, 64, 300])
def test_meets_target_recall_at_similarity_threshold(spark, length):
    assert (
        measure_sketch_recall(spark, 0.9, length, max_hamming_distance(0.9, 0.01))
        >= 0.985
    )


def test_rejects_dissimilar_pairs(spark):
    assert measure_sketch_recall(spark, 0.3, 64, max_hamming_distance(0.9, 1e-5)) < 0.02


def test_identical_directions_have_zero_hamming_distance(spark):
    assert max_hamming_distance(1.0, 1e-5) == 0
    assert measure_sketch_recall(spark, 1.0, 64, 0) == 1
