"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt 2015)."""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

# Below this width, three Hadamard transforms approximate a random rotation poorly.
_MIN_WIDTH = 32
_BUCKETS_PER_VECTOR = 32
_TRIAL_VALUES = 1 << 18


def padded_width(length: int) -> int:
    """Return the power-of-two width to which vectors of this length are zero-padded."""
    return max(_MIN_WIDTH, 1 << (length - 1).bit_length())


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled fast Walsh-Hadamard transform to each column."""
    width, num_columns = columns.shape
    columns = np.array(columns, order="C")
    for level in range(width.bit_length() - 1):
        pairs = columns.reshape(width >> (level + 1), 2, num_columns << level)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
    return columns


def select_k_smallest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` smallest values in each row, in ascending order, and their indices.

    Values must be non-negative 32-bit floats, which sort like their bit patterns. Packing the index
    into the low bits lets a plain sort replace ``argsort`` and run several times faster. Values
    that differ only in those bits tie, and ties are broken by lowest index.
    """
    index_mask = (1 << (values.shape[1] - 1).bit_length()) - 1
    keys = values.view(np.int32) & ~index_mask
    keys |= np.arange(values.shape[1], dtype=np.int32)
    keys.sort(axis=1)
    smallest = np.ascontiguousarray(keys[:, :k])
    return (smallest & ~index_mask).view(np.float32), smallest & index_mask


def _take_along_rows(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return rows.take(indices + np.arange(0, rows.size, rows.shape[1])[:, None])


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH: ``tables`` tables of ``2 ** bits`` buckets for vectors padded to ``width``.

    Each hash rotates a vector and returns the nearest cross-polytope vertex: the coordinate with
    the largest magnitude, and its sign. A table concatenates enough hashes to produce ``bits``
    bits; the last hash may use only a subset of the coordinates.
    """

    width: int
    bits: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        width: int,
        num_vectors: int,
        cosine: float,
        miss_probability: float,
        probes: int,
        seed: int,
    ) -> Self:
        """Tune the bucket count for ``num_vectors`` and the table count for ``miss_probability``.

        Rotations are random, so a pair's collision probability in one table depends only on its
        ``cosine`` and is estimated from random pairs.
        """
        lsh = cls(
            width,
            math.ceil(math.log2(num_vectors * _BUCKETS_PER_VECTOR)),
            probes,
            1,
            seed,
        )
        trials = max(1000, _TRIAL_VALUES // width)
        first, orthogonal = np.random.default_rng(seed).standard_normal(
            (2, trials, width)
        )
        first /= np.linalg.norm(first, axis=1, keepdims=True)
        orthogonal -= first * np.sum(first * orthogonal, axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        collisions = np.count_nonzero(
            lsh.buckets(first)[:, :, :1] == lsh.buckets(second)
        )
        collision_probability = max(collisions - 2 * math.sqrt(collisions), 1) / trials
        return replace(
            lsh,
            tables=math.ceil(
                math.log(miss_probability) / math.log1p(-collision_probability)
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per row of unit ``vectors`` and table, home bucket first."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        bucket_ids = [
            self._probe(columns, table) * self.tables + table
            for table in range(self.tables)
        ]
        return np.stack(bucket_ids, axis=1)

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Return the likeliest buckets; vertex cost is the squared gap to the max coordinate."""
        rng = np.random.default_rng([self.seed, table, 1])
        num_vectors = columns.shape[1]
        costs, buckets = np.zeros((num_vectors, 1), np.float32), np.zeros(
            (num_vectors, 1), np.int64
        )
        for bits_left in range(self.bits, 0, -self.width.bit_length()):
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (3, self.width, 1)):
                rotated = hadamard_transform(rotated * signs)
            num_dims = min(self.width, 1 << (bits_left - 1))
            coords = np.ascontiguousarray(rotated[:num_dims].T)
            magnitudes = np.abs(coords)
            gaps, nearest = select_k_smallest(
                magnitudes.max(axis=1, keepdims=True) - magnitudes, self.probes
            )
            vertices = 2 * nearest + (_take_along_rows(coords, nearest) < 0)

            # Each rank pair is dominated by all pairs of lower ranks, so most can be pruned.
            ranks = (
                np.arange(1, candidates.shape[1] + 1) for candidates in (costs, gaps)
            )
            prefix_indices, vertex_indices = np.nonzero(np.outer(*ranks) <= self.probes)
            pair_costs = (
                costs.take(prefix_indices, axis=1)
                + gaps.take(vertex_indices, axis=1) ** 2
            )
            costs, best = select_k_smallest(pair_costs, self.probes)
            buckets = _take_along_rows(
                buckets, prefix_indices[best]
            ) * 2 * num_dims + _take_along_rows(vertices, vertex_indices[best])
        return buckets
