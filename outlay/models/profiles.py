"""Spending profiles: each entity's payments as a feature vector with one dimension per function."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.ratios import ratio
from outlay.operators.ledger import aggregate_function_totals, filter_named_entities
from outlay.operators.shares import with_total_paid
from outlay.schemas import REPORT_KEY
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

# Function codes have two digits.
NUM_FUNCTION_CODES = 100


def spending_profiles(ledger: DataFrame, year: int) -> DataFrame:
    """Build a sparse ``profile`` per ``entity``: its ``share`` of payments by function ``code``.

    Only positive payments are included, and each entity's shares sum to one.
    """
    totals = aggregate_function_totals(
        filter_named_entities(ledger), [*REPORT_KEY, "function_code"], ["paid"], year
    )
    profile_entry = F.struct(
        F.col("function_code").cast("int").alias("code"),
        ratio("paid", "total_paid").alias("share"),
    )
    positive_totals = with_total_paid(totals.filter("paid > 0"))
    profiles = positive_totals.groupBy(*REPORT_KEY).agg(
        F.collect_list(profile_entry).alias("profile")
    )
    return profiles.drop("fiscal_year")


def to_dense_matrix(
    sparse: pa.Array | pa.ChunkedArray, field: str = "share"
) -> np.ndarray:
    """Convert lists of structs to a dense matrix of ``field`` values, one column per ``code``."""
    entries = pc.list_flatten(sparse)
    rows = pc.list_parent_indices(sparse)
    columns = pc.struct_field(entries, "code")
    matrix = np.zeros((len(sparse), NUM_FUNCTION_CODES))
    matrix[rows.to_numpy(), columns.to_numpy()] = pc.struct_field(
        entries, field
    ).to_numpy()
    return matrix


def indices_to_function_codes(indices: np.ndarray) -> pa.Array:
    """Convert ``to_dense_matrix`` column indices to two-digit function codes."""
    return pa.array([f"{index:02d}" for index in indices], pa.string())


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, accurate to about 1e-15."""
    sq_distances = points @ (-2 * other_points.T)
    sq_distances += np.square(points).sum(axis=1)[:, None]
    sq_distances += np.square(other_points).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def sample_profiles(profiles: DataFrame, size: int, salt: int) -> pa.Table:
    """Sample up to ``size`` rows by entity name hash, so the result is independent of partitioning."""
    return (
        profiles.orderBy(F.xxhash64(F.lit(salt), "entity"), "entity")
        .limit(size)
        .toArrow()
    )
