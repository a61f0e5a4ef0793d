"""Default settings and input helpers for the standard reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.ledger import clean_ledger, run_with_deferred_labels
from outlay.sources.tables import read_table

FOCUS = "Prefeitura Municipal de Valdoçu - VX"
FOCUS_TOWN = "Valdoçu"

# Years with complete filings, the latest complete year, and the year still receiving filings.
YEARS = range(2020, 2025)
YEAR = 2024
OPEN_YEAR = 2025


def load_cleaned_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load expenses as a cleaned ledger with account level, function label and subfunction label."""
    return clean_ledger(read_table(spark, data_dir, "expenses"))


def compute_function_indicator(
    spark: SparkSession, data_dir: str, indicator: Callable[..., DataFrame], *args
) -> DataFrame:
    """Compute an indicator on function-level expenses, aggregating by code before adding labels."""
    return run_with_deferred_labels(
        read_table(spark, data_dir, "expenses"), indicator, *args
    )
