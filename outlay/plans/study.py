"""The exploratory study: fifteen analyses over one stored ledger."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.operators import (
    audits,
    catalog,
    coverage,
    execution,
    per_capita,
    shares,
    unprocessed,
)
from outlay.operators.ledger import clean_ledger
from outlay.plans.selection import Selection
from outlay.sources.store import store_ledger, write_tables
from outlay.workspace import Materializer, as_is, held_results


def build_study_analyses(
    ledger: DataFrame, selection: Selection, materialize: Materializer = as_is
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each analysis with its name, from data quality checks to peer comparisons.

    The report and account lists share one scan. The other analyses read only the years they need.
    """
    year, years = selection.year, selection.years
    focus_args = (selection.focus, selection.match)
    per_capita_functions = selection.per_capita_functions
    share_function = selection.share_function
    drilldown_function = selection.drilldown_function
    min_entities = selection.min_entities

    outline = catalog.ledger_outline(ledger)
    yield "completeness_by_year", coverage.completeness_by_year(outline.reports)
    yield "hierarchy_pairs", catalog.hierarchy_pairs(outline.accounts)
    yield "aggregate_accounts", catalog.aggregate_accounts(outline.accounts)
    yield "top_intra_budget", audits.top_intra_budget(ledger, year)
    yield "intra_budget_split", audits.intra_budget_split(ledger, year)

    # The lag ranking below uses these same rates twice, and Spark reuses the cached result.
    yield "execution_rate", materialize(execution.execution_rates(ledger, year))
    yield "execution_by_year", execution.execution_by_year(ledger, years)
    yield "function_drilldown", execution.function_drilldown(
        ledger, year, drilldown_function
    )
    yield "unprocessed_ratio", unprocessed.unprocessed_ratio(ledger, year)
    yield "per_capita", per_capita.per_capita(ledger, year, per_capita_functions)

    yield "execution_dispersion", execution.execution_dispersion(
        ledger, year, min_entities
    )
    yield "budget_share", shares.budget_share(ledger, year, share_function)
    yield "per_capita_gap", per_capita.per_capita_gap(
        ledger, years, per_capita_functions
    )
    yield "share_vs_peers_by_year", shares.compare_share_to_peers_by_year(
        ledger, years, share_function, *focus_args
    )
    yield "execution_vs_peers_all", execution.focus_lag_ranking(
        ledger, year, *focus_args
    )


def write_study(ledger: DataFrame, output_dir: str, selection: Selection) -> DataFrame:
    """Overwrite one table per analysis and return their names, row counts and output paths."""
    with held_results() as materialize:
        tables = write_tables(
            build_study_analyses(ledger, selection, materialize), output_dir
        )
    summaries = (
        table.select(
            F.lit(name).alias("result_name"),
            F.count("*").alias("row_count"),
            F.lit(f"{output_dir}/{name}").alias("output_path"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, summaries)


def run_study(raw: DataFrame, output_dir: str, selection: Selection) -> DataFrame:
    """Clean and store a raw ledger once, then run ``write_study`` on the stored copy."""
    return write_study(
        store_ledger(clean_ledger(raw), f"{output_dir}/ledger"), output_dir, selection
    )
