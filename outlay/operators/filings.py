"""Filings: late reports and corrections, each replacing all rows for one entity and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.ratios import total
from outlay.operators.ledger import classify_accounts, filter_named_entities
from outlay.schemas import REPORT_KEY, TOTAL_TYPE
from outlay.vocabulary import FUNCTION
from outlay.workspace import materialize_lookup

# When a report has multiple filings, the one that sorts last by these columns takes precedence.
FILING_ORDER = ("filed_at", "filing_id")


def newest_lines(filings: DataFrame) -> DataFrame:
    """Return the deduplicated rows of the latest filing for each named entity and year.

    The join key includes the filing to avoid skew from entities that file very often.
    """
    join_keys = [*REPORT_KEY, *FILING_ORDER]
    latest_filings = (
        filter_named_entities(filings)
        .select(*join_keys)
        .distinct()
        .groupBy(*REPORT_KEY)
        .agg(F.max(F.struct(*FILING_ORDER)).alias("newest"))
        .select(*REPORT_KEY, "newest.*")
    )
    return filings.distinct().join(latest_filings, join_keys).select(*filings.columns)


def filed_reports(filings: DataFrame) -> DataFrame:
    """Return the distinct entity and year keys in ``filings`` as a lookup for ledger joins."""
    return materialize_lookup(
        filter_named_entities(filings).select(*REPORT_KEY).distinct()
    )


def restatement_impact(ledger: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the function amounts added, removed or changed by each report's latest correction."""
    columns = [*REPORT_KEY, "stage", "account", "amount"]
    refiled = ledger.join(filed_reports(filings), list(REPORT_KEY), "left_semi")
    old_rows = refiled.selectExpr(*columns, "true AS is_old")
    new_rows = newest_lines(filings.select(*columns, *FILING_ORDER, "line_no"))
    combined = classify_accounts(
        old_rows.union(new_rows.selectExpr(*columns, "false AS is_old"))
    )

    # A report's other rows are grouped under null keys, only to record that the report exists.
    is_function_amount = (F.col("account_level") == FUNCTION) & F.isnotnull("stage")
    group_keys = [
        F.when(is_function_amount, F.col(key)).alias(key)
        for key in ("function_code", "stage")
    ]
    totals = combined.groupBy(*REPORT_KEY, *group_keys).agg(
        total(where="is_old").alias("old_amount"),
        total(where="NOT is_old").alias("new_amount"),
        F.bool_or("is_old").alias("is_old"),
    )
    is_correction = F.bool_or("is_old").over(Window.partitionBy(*REPORT_KEY))
    changed = totals.withColumn("is_correction", is_correction).filter(
        "is_correction AND function_code IS NOT NULL AND old_amount IS DISTINCT FROM new_amount"
    )
    change_kind = (
        F.when(F.isnull("old_amount"), "added")
        .when(F.isnull("new_amount"), "removed")
        .otherwise("changed")
    )
    difference = F.expr("coalesce(new_amount, 0) - coalesce(old_amount, 0)").cast(
        TOTAL_TYPE
    )
    return changed.drop("is_old", "is_correction").withColumns(
        {"difference": difference, "change_kind": change_kind}
    )
