"""Sigma-clipped peer mean of execution rates, robust to extreme reporting errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.operators.execution import unrounded_rates
from outlay.workspace import checkpointed

# Groups are keyed by year and two-digit code, so per-group tables are small enough to broadcast.
_GROUP_KEY = ["fiscal_year", "function_code"]

# Keeps rates exactly on the clipping bound despite rounding error in the standard deviation.
_TOLERANCE_FACTOR = 1 + 1e-12


def clipped_peer_mean(ledger: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute the unclipped and sigma-clipped mean rate per year and function.

    Each iteration drops rates more than ``deviations`` sample standard deviations from the mean
    of the remaining rates, until no more are dropped.
    """
    rates = checkpointed(unrounded_rates(ledger).select(*_GROUP_KEY, "rate"))
    initial_stats = checkpointed(_compute_group_stats(rates))
    clipped = _drop_outliers(rates, initial_stats, deviations * _TOLERANCE_FACTOR)
    unclipped = initial_stats.selectExpr(
        *_GROUP_KEY, "count AS entity_count", "mean AS plain_mean_pct"
    )
    return F.broadcast(unclipped).join(clipped, _GROUP_KEY)


def _compute_group_stats(rates: DataFrame) -> DataFrame:
    return rates.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("count"),
        F.avg("rate").alias("mean"),
        F.stddev_samp("rate").alias("deviation"),
        F.min("rate").alias("lowest"),
        F.max("rate").alias("highest"),
    )


def _drop_outliers(rates: DataFrame, stats: DataFrame, num_stddevs: float) -> DataFrame:
    """Clip until convergence. Retained rates form an interval: one scan per pass, no large shuffle."""
    low = F.greatest("lowest", F.col("mean") - num_stddevs * F.col("deviation"))
    high = F.least("highest", F.col("mean") + num_stddevs * F.col("deviation"))
    is_converged = F.expr("lowest = highest") | (low == F.col("lowest")) & (
        high == F.col("highest")
    )
    while not stats.filter(~is_converged).isEmpty():
        bounds = stats.filter(~is_converged).select(
            *_GROUP_KEY, low.alias("low"), high.alias("high")
        )
        inliers = rates.join(F.broadcast(bounds), _GROUP_KEY).filter(
            "rate BETWEEN low AND high"
        )
        updated_stats = stats.filter(is_converged).union(_compute_group_stats(inliers))
        stats = checkpointed(updated_stats.hint("rebalance"))
    return stats.selectExpr(
        *_GROUP_KEY, "count AS kept_count", "mean AS clipped_mean_pct"
    )
