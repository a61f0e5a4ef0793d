"""Compare any per-entity indicator with the mean of all entities.

A peer mean is the unweighted mean of the per-entity values, including the entity being compared.
It is never a ratio of sums, which the largest cities would dominate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.operators.reshaping import unpivot_to_series, aggregate_by_grain


def with_peer_statistics(
    indicator: DataFrame, group_keys: Sequence[str], **statistics: Column
) -> DataFrame:
    """Add ``statistics``, aggregated by ``group_keys``, to each named entity's row.

    Rows with a null entity contribute to the statistics but are not returned. ``group_keys`` must
    be fiscal year or function columns, which limits the broadcast to 100 rows per year. A window
    would give the same result but put all of a function's entities in a single partition.
    """
    peer_keys = {key: f"_peer_{key}" for key in group_keys}
    peer_stats = indicator.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in statistics.items())
    )
    # The join condition drops rows with a null entity. A filter or plain equality would be pushed
    # down to only one side's scan, preventing both sides from reusing that scan and its shuffle.
    join_conditions = [
        F.expr(f"if(entity IS NULL, NULL, {key}) <=> {peer_key}")
        for key, peer_key in peer_keys.items()
    ]
    joined = indicator.join(
        F.broadcast(peer_stats.withColumnsRenamed(peer_keys)), join_conditions
    )
    return joined.drop(*peer_keys.values())


def means_by_grain(indicator: DataFrame, value_column: str) -> DataFrame:
    """Count and average ``value_column`` by function and year, by each alone, and overall."""
    grains = {
        "function_year": ["function_code", "fiscal_year"],
        "function": ["function_code"],
        "year": ["fiscal_year"],
        "overall": [],
    }
    partial_aggregates = indicator.groupBy(grains["function_year"]).agg(
        F.count(value_column).alias("count"), F.sum(value_column).alias("sum")
    )
    return aggregate_by_grain(
        partial_aggregates,
        grains,
        F.expr("coalesce(sum(count), 0)").alias("value_count"),
        F.expr("try_divide(sum(sum), sum(count))").alias(f"mean_{value_column}"),
    )


def compare_focus_to_peer_mean(
    indicator: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    mean: Column,
    is_focus: Column,
) -> DataFrame:
    """Return the ``focus`` value and ``peer_mean`` as columns, grouped by ``group_keys``.

    Multiple focus entities are averaged. ``has_focus`` distinguishes a null value from a missing
    focus entity.
    """
    return indicator.groupBy(*group_keys).agg(
        F.avg(F.when(is_focus, F.col(value_column))).alias("focus"),
        mean.alias("peer_mean"),
        (F.count_if(is_focus) > 0).alias("has_focus"),
    )


def build_focus_series(
    indicator: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    mean: Column,
    is_focus: Column,
) -> DataFrame:
    """Return the ``focus`` and ``peer_mean`` series in long format.

    Groups without a focus entity have only a ``peer_mean`` row.
    """
    wide = compare_focus_to_peer_mean(
        indicator, group_keys, value_column, mean, is_focus
    )
    labels = {"focus": "focus", "peer_mean": "peer_mean"}
    series = unpivot_to_series(wide, [*group_keys, "has_focus"], labels, value_column)
    return series.filter("has_focus OR series = 'peer_mean'").select(
        "series", *group_keys, value_column
    )
