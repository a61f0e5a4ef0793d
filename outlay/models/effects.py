"""Decompose execution rates into entity effects and spending function effects.

The model is ``rate = grand mean + entity effect + function effect``, fitted by least squares with
a ridge penalty. Given the function effects, each entity's effect has a closed form. Substituting it
leaves one equation per function, whose coefficients are sums over entities: one pass gives the
exact solution, with no iteration.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.models.profiles import (
    NUM_FUNCTION_CODES,
    to_dense_matrix,
    indices_to_function_codes,
)
from outlay.operators.execution import unrounded_rates
from outlay.operators.ledger import Years
from outlay.workspace import checkpointed, register_module_by_value

register_module_by_value(__name__)


def entity_function_effects(
    ledger: DataFrame, years: Years, penalty: float = 1.0
) -> DataFrame:
    """Estimate each entity and function ``effect``, in percentage points from the ``grand_mean``."""
    cell = F.expr(
        "struct(int(function_code) AS code, count(*) AS count, sum(rate) AS sum)"
    )
    entity_stats = checkpointed(
        unrounded_rates(ledger, years)
        .filter("committed > 0")
        .groupBy("entity", "function_code")
        .agg(cell.alias("cell"))
        .groupBy("entity")
        .agg(
            F.collect_list("cell").alias("cells"),
            F.sum("cell.count").alias("observations"),
        )
    )
    grand_mean, counts, effects = _solve_effects(entity_stats, penalty)

    fitted_sql = (
        f"array({', '.join(f'{rate}D' for rate in (grand_mean + effects).tolist())})"
    )
    residual_sql = f"aggregate(cells, 0D, (rest, c) -> rest + c.sum - c.count * {fitted_sql}[c.code])"
    entity_effects = entity_stats.selectExpr(
        "'entity' AS kind",
        "entity AS member",
        "observations",
        f"{residual_sql} / (observations + {penalty}D) AS effect",
    )
    codes = np.flatnonzero(counts)
    function_effects = pa.table(
        {
            "kind": pa.repeat("function", len(codes)),
            "member": indices_to_function_codes(codes),
            "observations": counts[codes].astype(np.int64),
            "effect": effects[codes],
        }
    )
    all_effects = entity_effects.union(
        ledger.sparkSession.createDataFrame(function_effects)
    )
    return all_effects.select(
        *all_effects.columns[:-1], F.lit(grand_mean).alias("grand_mean"), "effect"
    )


def _solve_effects(
    entity_stats: DataFrame, penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the grand mean, and the observation count and effect for each function code."""
    partials = entity_stats.select("cells").mapInArrow(
        partial(_partial_sums, penalty=penalty), "cell bigint, value double"
    )
    sums = np.zeros((NUM_FUNCTION_CODES + 4, NUM_FUNCTION_CODES))
    # Collects at most one row per element of the matrix above.
    for flat_index, value in partials.groupBy("cell").sum("value").collect():
        sums.flat[flat_index] = value
    cross_terms, (counts, rate_sums, absorbed_counts, absorbed_rates) = (
        sums[:-4],
        sums[-4:],
    )

    grand_mean = float(rate_sums.sum() / max(counts.sum(), 1))
    residuals = (rate_sums - absorbed_rates) - grand_mean * (counts - absorbed_counts)
    return (
        grand_mean,
        counts,
        np.linalg.solve(np.diag(counts + penalty) - cross_terms, residuals),
    )


def _partial_sums(
    batches: Iterable[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch normal equation terms: function totals and parts absorbed by entity effects."""
    for batch in batches:
        counts = to_dense_matrix(batch["cells"], "count")
        rate_sums = to_dense_matrix(batch["cells"], "sum")
        entity_counts = counts.sum(axis=1)
        entity_rates = rate_sums.sum(axis=1)
        weights = counts.T / (entity_counts + penalty)
        function_sums = [counts.sum(axis=0), rate_sums.sum(axis=0)]
        sums = np.vstack(
            [
                weights @ counts,
                *function_sums,
                weights @ entity_counts,
                weights @ entity_rates,
            ]
        )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_indices, "value": sums.flat[flat_indices]})
