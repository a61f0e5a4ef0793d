"""128-bit SimHash sketches for estimating the angle between vectors (Charikar, 2002).

Each bit records which side of a random hyperplane a vector lies on. For two vectors, each bit
differs independently with probability equal to their angle divided by pi.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

SKETCH_TYPE = "struct<low: long, high: long>"

_BITS = 128


def compute_sign_sketches(vectors: np.ndarray, seed: int) -> pa.Array:
    """Compute the sign sketch of each row of ``vectors``."""
    normals = np.random.default_rng([seed, 0, 2]).standard_normal(
        (vectors.shape[1], _BITS)
    )
    low, high = np.packbits(vectors @ normals < 0, axis=1).view(np.int64).T
    return pa.StructArray.from_arrays([low, high], ["low", "high"])


def hamming_distance(left: str, right: str) -> Column:
    """Return the Hamming distance between two sketch columns."""
    return F.expr(
        f"bit_count({left}.low ^ {right}.low) + bit_count({left}.high ^ {right}.high)"
    )


def max_hamming_distance(cosine: float, miss_probability: float) -> int:
    """Return the smallest Hamming threshold that meets the false negative limit.

    A pair with similarity ``cosine`` exceeds it with probability at most ``miss_probability``.
    """
    p = math.acos(cosine) / math.pi
    tail_probability = 0.0
    for distance in range(_BITS, 0, -1):
        tail_probability += (
            math.comb(_BITS, distance) * p**distance * (1 - p) ** (_BITS - distance)
        )
        if tail_probability > miss_probability:
            return distance
    return 0
