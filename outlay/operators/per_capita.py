"""Per capita spending metrics for comparing cities of different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.names import Match, matches_entity
from outlay.functions.ratios import ratio, total
from outlay.operators.ledger import Texts, Years, filter_named_entities, filter_ledger
from outlay.operators.peers import (
    with_peer_statistics,
    build_focus_series,
    means_by_grain,
)
from outlay.operators.ranking import ascending, descending, with_row_number
from outlay.vocabulary import FUNCTION, PAID
from outlay.workspace import Materializer, as_is, checkpointed

BY_YEAR_AND_LABEL = ("entity", "fiscal_year", "function_label")
BY_YEAR_AND_CODE = ("entity", "fiscal_year", "function_code")


def per_capita(
    ledger: DataFrame,
    years: Years = None,
    functions: Texts = None,
    keys: Sequence[str] = ("entity", "state_code", "function_label"),
) -> DataFrame:
    """Compute ``population``, ``paid`` and unrounded ``per_capita``, grouped by ``keys``.

    Reports repeat the population on every line, so it is aggregated with max instead of sum.
    """
    payments = filter_ledger(
        ledger, years=years, stages=PAID, levels=FUNCTION, functions=functions
    )
    totals = payments.groupBy(*keys).agg(
        F.max("population").alias("population"), total().alias("paid")
    )
    return totals.withColumn("per_capita", ratio("paid", "population"))


def per_capita_rank(
    ledger: DataFrame, year: int, functions: Texts, lowest_first: bool = True
) -> DataFrame:
    """Rank entities by per capita spending within each function.

    ``position`` is the rank and ``entity_count`` is the number of entities with payments for it.
    """
    keys = ["function_label", "entity"]
    spending = per_capita(ledger, year, functions, keys).select(*keys, "per_capita")
    direction = ascending if lowest_first else descending
    ranked = with_row_number(
        spending, direction("per_capita", "entity"), within=["function_label"]
    )
    return ranked.withColumnRenamed("group_size", "entity_count")


def rank_per_capita(
    ledger: DataFrame, keep: Materializer = checkpointed, hold: Materializer = as_is
) -> DataFrame:
    """Rank entities by ascending per capita spending within each year and function.

    The result includes ``position`` and ``entity_count``. The range sort samples its input first.
    A bucketed ledger produces no shuffle output to reuse, so the aggregation runs twice unless
    ``hold`` materializes it.
    """
    spending = hold(
        per_capita(ledger, keys=BY_YEAR_AND_CODE).drop("population", "paid")
    )
    order_by = ascending("per_capita", "entity")
    ranked = with_row_number(spending, order_by, ["fiscal_year", "function_code"], keep)
    return ranked.withColumnRenamed("group_size", "entity_count")


def compute_per_capita_means(ledger: DataFrame, years: Years) -> DataFrame:
    """Compute the peer mean of per capita spending by function, by year, by both and overall."""
    return means_by_grain(
        per_capita(ledger, years, keys=BY_YEAR_AND_CODE), "per_capita"
    )


def per_capita_series(
    ledger: DataFrame,
    years: Years,
    functions: Texts,
    focus: str,
    match: Match = "exact",
) -> DataFrame:
    """Return yearly per capita spending for the focus entity and the peer mean, in long format."""
    spending = per_capita(ledger, years, functions, BY_YEAR_AND_LABEL)
    keys = ["function_label", "fiscal_year"]
    return build_focus_series(
        spending, keys, "per_capita", F.avg("per_capita"), matches_entity(focus, match)
    )


def per_capita_gap(ledger: DataFrame, years: Years, functions: Texts) -> DataFrame:
    """Compute each entity's yearly percentage difference from the per capita peer mean."""
    spending = per_capita(ledger, years, functions, BY_YEAR_AND_LABEL).drop(
        "population", "paid"
    )
    with_peer_mean = with_peer_statistics(
        spending, ["fiscal_year", "function_label"], peer_per_capita=F.avg("per_capita")
    )
    gap = F.expr("try_divide(100 * (per_capita - peer_per_capita), peer_per_capita)")
    return with_peer_mean.withColumn("gap_pct", gap)


def _get_non_null_per_capita(ledger: DataFrame, years: Years) -> DataFrame:
    return per_capita(
        filter_named_entities(ledger), years, keys=BY_YEAR_AND_CODE
    ).filter("per_capita IS NOT NULL")


def per_capita_trend(ledger: DataFrame, years: Years, min_years: int = 3) -> DataFrame:
    """Compute the yearly least-squares ``slope`` per entity and function, with its peer mean."""
    slopes = (
        _get_non_null_per_capita(ledger, years)
        .groupBy("entity", "function_code")
        .agg(
            F.count("*").alias("year_count"),
            F.regr_slope("per_capita", "fiscal_year").alias("slope"),
        )
        .filter(F.col("year_count") >= min_years)
    )
    return with_peer_statistics(slopes, ["function_code"], peer_slope=F.avg("slope"))


def compute_per_capita_quantiles(
    ledger: DataFrame, years: Years = None, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate p10, p50 and p90 of per capita spending by year and function.

    The quantiles use mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = (
        _get_non_null_per_capita(ledger, years)
        .groupBy("fiscal_year", "function_code")
        .agg(
            F.count("*").alias("entity_count"),
            F.percentile_approx("per_capita", [0.1, 0.5, 0.9], accuracy).alias("band"),
        )
    )
    return quantiles.selectExpr(
        "* EXCEPT (band)", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
    )
