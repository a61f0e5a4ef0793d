"""Reshape results by unioning aggregates at several grains or unpivoting columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_grain(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate a small summary at each grain and union the results with a ``grain`` label.

    List ``grains`` finest first. Unlike a rollup, the grand total returns a row even for empty
    input. Spark computes the input once and reuses its shuffle output.
    """
    result, *coarser_summaries = (
        df.groupBy(*keys).agg(*aggregates).select(F.lit(name).alias("grain"), "*")
        for name, keys in grains.items()
    )
    for summary in coarser_summaries:
        result = result.unionByName(summary, allowMissingColumns=True)
    return result


def unpivot_to_series(
    df: DataFrame, keys: Sequence[str], labels: Mapping[str, str], value_column: str
) -> DataFrame:
    """Unpivot into ``value_column``, keeping nulls; ``labels`` maps columns to ``series`` names."""
    columns = [F.col(column).alias(label) for column, label in labels.items()]
    return df.unpivot(list(keys), columns, "series", value_column)
