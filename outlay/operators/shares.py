"""Budget shares: each function's percentage of an entity's total payments in a year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.accounts import subfunction_code
from outlay.functions.names import Match, matches_entity
from outlay.functions.ratios import (
    SHARE_PLACES,
    mean_of_rounded,
    percent,
    rounded_percent,
    total,
    total_or_zero,
)
from outlay.operators.ledger import (
    Years,
    build_entity_year_grid,
    aggregate_function_totals,
    filter_named_entities,
    filter_ledger,
)
from outlay.operators.peers import (
    with_peer_statistics,
    compare_focus_to_peer_mean,
    build_focus_series,
)
from outlay.operators.reshaping import unpivot_to_series
from outlay.schemas import REPORT_KEY, TOTAL_TYPE
from outlay.vocabulary import ADMINISTRATION, FUNCTION, GENERAL_MANAGEMENT, PAID


def mean_share() -> Column:
    """Return an aggregate expression for the peer mean of the rounded ``share_pct``."""
    return mean_of_rounded("share_pct", SHARE_PLACES)


def with_total_paid(totals: DataFrame) -> DataFrame:
    """Add each report's ``total_paid`` to its function totals (at most 100 rows per report)."""
    report_total = F.sum("paid").over(Window.partitionBy(*REPORT_KEY))
    return totals.withColumn("total_paid", report_total.cast(TOTAL_TYPE))


def spend_composition(ledger: DataFrame, year: int) -> DataFrame:
    """Break down each entity's payments by function, with unrounded shares."""
    totals = aggregate_function_totals(
        filter_named_entities(ledger), [*REPORT_KEY, "function_label"], ["paid"], year
    )
    return with_total_paid(totals).select(
        "entity",
        "function_label",
        "paid",
        percent("paid", "total_paid").alias("share_pct"),
    )


def compute_all_shares(ledger: DataFrame, years: Years = None) -> DataFrame:
    """Compute the rounded ``share_pct`` per report and function, omitting undefined shares."""
    keys = [*REPORT_KEY, "function_code"]
    totals = with_total_paid(
        aggregate_function_totals(filter_named_entities(ledger), keys, ["paid"], years)
    )
    share = rounded_percent("paid", "total_paid", SHARE_PLACES)
    valid_totals = totals.filter("paid IS NOT NULL AND total_paid != 0")
    return valid_totals.select(*keys, share.alias("share_pct"))


def compute_function_share(ledger: DataFrame, years: Years, function: str) -> DataFrame:
    """Compute one function's rounded share in each report that lists a payment for it.

    The numerator and denominator come from one aggregation, so no join or window is needed.
    """
    payments = filter_ledger(
        filter_named_entities(ledger), years=years, stages=PAID, levels=FUNCTION
    )
    totals = (
        payments.withColumn("is_part", F.col("function_code") == function)
        .groupBy(*REPORT_KEY)
        .agg(
            total().alias("total_paid"),
            total(where="is_part").alias("function_paid"),
            F.bool_or("is_part").alias("is_listed"),
        )
    )
    share = rounded_percent("function_paid", "total_paid", SHARE_PLACES)
    return totals.filter("is_listed").drop("is_listed").withColumn("share_pct", share)


def budget_share(ledger: DataFrame, year: int, function: str) -> DataFrame:
    """Compute one function's share of each entity's payments in a year, with the peer mean."""
    shares = compute_function_share(ledger, year, function)
    return with_peer_statistics(
        shares, ["fiscal_year"], mean_share_pct=mean_share()
    ).drop("fiscal_year")


def with_share_difference(share_pairs: DataFrame) -> DataFrame:
    """Drop share pairs with nulls, and add the absolute ``difference_pp`` and its ``direction``."""
    difference = F.expr("focus_share_pct - compare_share_pct")
    return share_pairs.dropna().withColumns(
        {
            "difference_pp": F.round(F.abs(difference), SHARE_PLACES),
            "direction": F.when(difference > 0, "more")
            .when(difference < 0, "less")
            .otherwise("same"),
        }
    )


def compare_share_to_peers_by_year(
    ledger: DataFrame, years: Years, function: str, focus: str, match: Match = "exact"
) -> DataFrame:
    """Return the focus entity's yearly share of a function and the peer mean, in wide format."""
    shares = compute_function_share(ledger, years, function)
    is_focus = matches_entity(focus, match)
    wide_df = compare_focus_to_peer_mean(
        shares, ["fiscal_year"], "share_pct", mean_share(), is_focus
    )
    return wide_df.selectExpr(
        "fiscal_year", "focus AS focus_pct", "peer_mean AS peer_mean_pct"
    )


def build_budget_share_series(
    ledger: DataFrame, years: Years, function: str, focus: str, match: Match = "exact"
) -> DataFrame:
    """Return the focus entity's yearly share of a function and the peer mean, in long format."""
    shares = compute_function_share(ledger, years, function)
    return build_focus_series(
        shares, ["fiscal_year"], "share_pct", mean_share(), matches_entity(focus, match)
    )


def build_share_series_per_entity(
    ledger: DataFrame, years: Years, function: str
) -> DataFrame:
    """Build yearly share and peer mean series for every entity, keeping missing values as nulls."""
    shares = compute_function_share(ledger, years, function)
    yearly_means = shares.groupBy("fiscal_year").agg(mean_share().alias("mean_pct"))
    wide_df = (
        build_entity_year_grid(ledger, yearly_means)
        .join(shares, list(REPORT_KEY), "left")
        .join(F.broadcast(yearly_means), "fiscal_year")
    )
    return unpivot_to_series(
        wide_df,
        REPORT_KEY,
        {"share_pct": "focus", "mean_pct": "peer_mean"},
        "share_pct",
    )


def persistent_share_gap(ledger: DataFrame, years: Sequence[int]) -> DataFrame:
    """Find function shares that stay above, or stay below, the peer mean in all of ``years``."""
    with_peer_mean = with_peer_statistics(
        compute_all_shares(ledger, years),
        ["fiscal_year", "function_code"],
        mean_pct=mean_share(),
    )
    gaps = (
        with_peer_mean.withColumn("gap", F.expr("share_pct - mean_pct"))
        .groupBy("entity", "function_code")
        .agg(
            F.count("*").alias("year_count"),
            F.when(F.min("gap") > 0, "above")
            .when(F.max("gap") < 0, "below")
            .alias("direction"),
            F.min("gap").alias("min_gap_pp"),
            F.max("gap").alias("max_gap_pp"),
            F.avg("gap").alias("mean_gap_pp"),
        )
    )
    full_period_gaps = gaps.filter(F.col("year_count") == len(set(years))).drop(
        "year_count"
    )
    return full_period_gaps.filter("direction IS NOT NULL")


def compute_adjusted_administration_share(ledger: DataFrame, years: Years) -> DataFrame:
    """Compute administration's share with and without management booked under other functions.

    Cities book overhead under different functions; the adjusted share makes them comparable.
    """
    is_function = F.col("account_level") == FUNCTION
    is_administration = F.col("function_code") == ADMINISTRATION
    role = F.when(
        is_function, F.when(is_administration, "direct").otherwise("other")
    ).when((subfunction_code() == GENERAL_MANAGEMENT) & ~is_administration, "spread")
    payments = filter_ledger(
        filter_named_entities(ledger), years=years, stages=PAID
    ).withColumn("role", role)
    totals = payments.groupBy(*REPORT_KEY).agg(
        F.expr("bool_or(role != 'spread')").alias("has_functions"),
        total_or_zero(where="role != 'spread'").alias("total_paid"),
        total_or_zero(where="role = 'direct'").alias("direct_paid"),
        total_or_zero(where="role = 'spread'").alias("spread_paid"),
    )
    share_columns = {
        "direct_pct": percent("direct_paid", "total_paid"),
        "adjusted_pct": percent("direct_paid + spread_paid", "total_paid"),
    }
    return (
        totals.filter("has_functions").drop("has_functions").withColumns(share_columns)
    )
