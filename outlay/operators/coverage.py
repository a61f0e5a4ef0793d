"""Reporting coverage, and comparisons for years whose filings are incomplete."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.ratios import percent, rounded_percent, total
from outlay.operators.catalog import latest_year
from outlay.operators.ledger import filter_named_entities, filter_ledger
from outlay.schemas import REPORT_KEY
from outlay.vocabulary import FUNCTION, PAID


def year_counts(ledger: DataFrame) -> DataFrame:
    """Count rows and distinct entities per year."""
    return ledger.groupBy("fiscal_year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("entity").alias("entity_count"),
    )


def reports_with_first_year_flag(ledger: DataFrame) -> DataFrame:
    """Return one row per entity and year; ``is_debut`` flags each named entity's first year."""
    first_year = F.min("fiscal_year").over(Window.partitionBy("entity"))
    reports = ledger.select(*REPORT_KEY).distinct()
    is_first_year = F.isnotnull("entity") & (F.col("fiscal_year") == first_year)
    return reports.withColumn("is_debut", is_first_year)


def completeness_by_year(ledger: DataFrame, expected: int | None = None) -> DataFrame:
    """Compare the number of reporting entities per year with ``expected``.

    ``expected`` defaults to the number of distinct entities across all years.
    """
    yearly_counts = (
        reports_with_first_year_flag(ledger)
        .groupBy("fiscal_year")
        .agg(
            F.count("entity").alias("reported_entities"),
            F.count_if("is_debut").alias("debuts"),
        )
    )
    expected_count = (
        yearly_counts.agg(F.sum("debuts")).scalar()
        if expected is None
        else F.lit(expected)
    )
    return (
        yearly_counts.drop("debuts")
        .withColumn("expected_entities", expected_count.cast("bigint"))
        .withColumn(
            "completeness_pct",
            rounded_percent("reported_entities", "expected_entities"),
        )
    )


def missing_entities(ledger: DataFrame, year: int) -> DataFrame:
    """Return the entities, with their states, that have no exact name match in ``year``."""
    reporting_entities = filter_ledger(ledger, years=year).select("entity").distinct()
    return (
        ledger.select("entity", "state_code")
        .distinct()
        .join(reporting_entities, "entity", "left_anti")
    )


def partial_year_comparison(ledger: DataFrame, year: int | None = None) -> DataFrame:
    """Compute year-over-year payment growth per function for ``year`` (default: the latest).

    ``panel_growth_pct`` includes only entities that reported in both years. ``naive_growth_pct``
    includes all entities, so missing reports appear as a drop in spending.
    """
    year = latest_year(ledger) if year is None else year
    years = [] if year is None else [year - 1, year]
    payments = filter_ledger(
        filter_named_entities(ledger), years=years, stages=PAID, levels=FUNCTION
    )
    entity_totals = (
        payments.withColumn("is_latest", F.col("fiscal_year") == year)
        .groupBy("entity", "function_code")
        .agg(
            total(where="NOT is_latest").alias("before"),
            total(where="is_latest").alias("after"),
        )
        .withColumn("in_panel", F.expr("before IS NOT NULL AND after IS NOT NULL"))
    )
    function_totals = entity_totals.groupBy("function_code").agg(
        F.count_if("in_panel").alias("panel_entities"),
        total("before", where="in_panel").alias("previous_paid"),
        total("after", where="in_panel").alias("latest_paid"),
        total("before").alias("all_before"),
        total("after").alias("all_after"),
    )
    growth_columns = {
        "panel_growth_pct": percent("latest_paid - previous_paid", "previous_paid"),
        "naive_growth_pct": percent("all_after - all_before", "all_before"),
    }
    return function_totals.withColumns(growth_columns).drop("all_before", "all_after")
