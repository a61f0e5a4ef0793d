"""Ledger metadata and profiling: row counts, years, entity names, accounts and labels."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.accounts import function_code
from outlay.functions.names import plain_name, short_name
from outlay.operators.ledger import (
    Years,
    classify_accounts,
    clean_ledger,
    function_labels,
    filter_named_entities,
    aggregate_by_account,
    filter_ledger,
)
from outlay.operators.ranking import ascending, with_row_number
from outlay.operators.reshaping import aggregate_by_grain
from outlay.vocabulary import AGGREGATE, FUNCTION, SUBFUNCTION
from outlay.workspace import checkpointed

# 2**14 hashes per sketch: exact up to that many values, a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Return a single row with the row count and distinct year count."""
    return ledger.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("fiscal_year").alias("year_count"),
    )


def latest_year(ledger: DataFrame) -> int | None:
    """Return the latest fiscal year, or None for an empty ledger."""
    return ledger.agg(F.max("fiscal_year")).first()[0]


def complete_years(ledger: DataFrame) -> list[int]:
    """List fiscal years, excluding the latest (usually incomplete) unless it is the only one."""
    years = sorted(
        row.fiscal_year for row in ledger.select("fiscal_year").distinct().collect()
    )
    return years[:-1] or years


def default_years(ledger: DataFrame, selectable_years: Sequence[int]) -> DataFrame:
    """Return one row with the ``check_year`` for load validation and the default ``dashboard_year``.

    The latest year is usually still being filed, so loads are validated on the previous year.
    """
    year = F.col("fiscal_year")
    return ledger.agg(
        (F.max(year) - 1).alias("check_year"),
        F.max(F.when(year.isin(list(selectable_years)), year)).alias("dashboard_year"),
    )


class LedgerOutline(NamedTuple):
    """The distinct ``reports`` (entity and year), ``accounts`` (with year) and ``stages``.

    ``report_sizes`` holds the ``row_count`` of each report.
    """

    reports: DataFrame
    accounts: DataFrame
    stages: DataFrame
    report_sizes: DataFrame


def ledger_outline(ledger: DataFrame) -> LedgerOutline:
    """Compute the ledger's distinct dimension values and report sizes in a single scan."""
    grouping_sets = [["entity", "fiscal_year"], ["account", "fiscal_year"], ["stage"]]
    kind = F.coalesce(
        *(F.when(F.grouping(column) == 0, column) for column, *_ in grouping_sets)
    )
    grouped = ledger.groupingSets(
        grouping_sets, "entity", "account", "fiscal_year", "stage"
    )
    counts = checkpointed(
        grouped.agg(kind.alias("kind"), F.count("*").alias("row_count"))
    )
    projections = [*grouping_sets, [*grouping_sets[0], "row_count"]]
    return LedgerOutline(
        *(
            counts.filter(counts.kind == columns[0]).select(columns)
            for columns in projections
        )
    )


def dimension_values(ledger: DataFrame, years: Years = None) -> DataFrame:
    """Return the distinct years, entities, functions and stages with their sort positions.

    ``years`` filters only the year dimension; the other dimensions cover the whole ledger.
    """
    return dimension_values_from_outline(ledger_outline(ledger), years)


def dimension_values_from_outline(outline: LedgerOutline, years: Years) -> DataFrame:
    """Build ``dimension_values`` from a precomputed outline."""
    dimensions = [
        ("year", filter_ledger(outline.reports, years=years), "fiscal_year"),
        ("entity", outline.reports, "entity"),
        ("function", function_labels(outline.accounts), "function_label"),
        ("stage", outline.stages, "stage"),
    ]
    dimension_dfs = (
        df.selectExpr(f"'{name}' AS dimension", f"string({column}) AS value").distinct()
        for name, df, column in dimensions
    )
    ranked = with_row_number(
        reduce(DataFrame.union, dimension_dfs), ascending("value"), within=["dimension"]
    )
    return ranked.select("dimension", "position", "value")


def display_names(ledger: DataFrame) -> DataFrame:
    """Return the plain and short display names of each entity."""
    entities = filter_named_entities(ledger).select("entity").distinct()
    return entities.withColumns(
        {"plain_name": plain_name(), "short_name": short_name()}
    )


def account_catalog(ledger: DataFrame) -> DataFrame:
    """Return each distinct account with its classification and ``row_count``."""
    accounts = classify_accounts(
        aggregate_by_account(ledger, F.count("*").alias("row_count"))
    )
    return accounts.select(
        "account", "account_level", "function_code", "subfunction_label", "row_count"
    )


def hierarchy_pairs(ledger: DataFrame) -> DataFrame:
    """Return each distinct subfunction with its parent function, which is null for orphans."""
    accounts = clean_ledger(
        aggregate_by_account(ledger, F.min("fiscal_year").alias("fiscal_year"))
    )
    return filter_ledger(accounts, levels=SUBFUNCTION).select(
        "subfunction_label", "function_label"
    )


def aggregate_accounts(ledger: DataFrame) -> DataFrame:
    """Return the aggregate-level accounts excluded from function sums, with their count."""
    accounts = filter_ledger(
        classify_accounts(aggregate_by_account(ledger)), levels=AGGREGATE
    ).select("account")
    return accounts.withColumn("account_count", accounts.agg(F.count("*")).scalar())


def function_label_history(ledger: DataFrame) -> DataFrame:
    """Return each function label's year range, entity count and whether it is the canonical one."""
    labels = (
        filter_ledger(ledger, levels=FUNCTION)
        .groupBy("account")
        .agg(
            function_code().alias("function_code"),
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            F.count_distinct("entity").alias("entity_count"),
        )
    )
    return labels.join(F.broadcast(function_labels(ledger)), "function_code").select(
        *labels.columns, F.expr("account = function_label").alias("adopted")
    )


def _build_theta_sketch(column: str) -> Column:
    """Build a theta sketch of hashed values, so that empty strings are counted instead of skipped."""
    hashes = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.theta_sketch_agg(hashes, _SKETCH_BITS).alias(column)


def _estimate_distinct_count(column: str) -> Column:
    merged = F.theta_union_agg(column, _SKETCH_BITS)
    return F.theta_sketch_estimate(merged).alias(f"{column}_estimate")


def approximate_profile(ledger: DataFrame) -> DataFrame:
    """Count rows and estimate distinct entities and accounts by year and state, year, and overall.

    Each row is added to one pair of sketches, which are merged for the coarser grains. A theta
    sketch keeps the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    grains = {
        "year_state": ["fiscal_year", "state_code"],
        "year": ["fiscal_year"],
        "overall": [],
    }
    sketches = ledger.groupBy(grains["year_state"]).agg(
        F.count("*").alias("row_count"),
        _build_theta_sketch("entity"),
        _build_theta_sketch("account"),
    )
    row_count = F.expr("coalesce(sum(row_count), 0)").alias("row_count")
    return aggregate_by_grain(
        sketches,
        grains,
        row_count,
        _estimate_distinct_count("entity"),
        _estimate_distinct_count("account"),
    )
