"""Queries for unprocessed commitments (not verified within their year) and payment carryovers."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import requests, unprocessed
from outlay.queries.defaults import (
    YEAR,
    YEARS,
    compute_function_indicator,
    load_cleaned_expenses,
)
from outlay.queries.sql_parts import (
    IN_YEAR,
    IN_YEARS,
    WITH_LEDGER,
    sum_amount_sql,
    stage_totals_sql,
)
from outlay.sources.tables import read_table
from outlay.vocabulary import COMMITTED, PAID, UNPROCESSED, VERIFIED, VERIFIED_UNPAID


def unprocessed_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unprocessed share of commitments per entity and function."""
    return compute_function_indicator(
        spark, data_dir, unprocessed.unprocessed_ratio, YEAR
    )


UNPROCESSED_RATIO_SQL = f"""{WITH_LEDGER}
SELECT entity, state_code, function_label, committed, unprocessed,
    stalled::DOUBLE AS unprocessed_pct
FROM {stage_totals_sql("entity, state_code, function_label", IN_YEAR)} WHERE committed > 0
"""


def top_unprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unprocessed shares among functions with at least one million committed."""
    return unprocessed.rank_unprocessed_shares(
        load_cleaned_expenses(spark, data_dir), YEAR
    )


TOP_UNPROCESSED_SQL = f"""{WITH_LEDGER}
SELECT (row_number() OVER (ORDER BY stalled DESC, entity, function_label))::INT AS position,
    entity, function_label, committed, unprocessed, stalled::DOUBLE AS unprocessed_pct
FROM {stage_totals_sql("entity, function_label", IN_YEAR)}
WHERE committed >= 1000000 AND stalled IS NOT NULL QUALIFY position <= 20
"""


def requested_unprocessed_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unprocessed shares for each requested year and commitment threshold."""
    return requests.rank_unprocessed_for_requests(
        load_cleaned_expenses(spark, data_dir),
        read_table(spark, data_dir, "view_requests"),
    )


REQUESTED_UNPROCESSED_RANKINGS_SQL = f"""{WITH_LEDGER}
SELECT fiscal_year, min_committed,
    (row_number() OVER (
        PARTITION BY fiscal_year, min_committed ORDER BY stalled DESC, entity, function_code
    ))::INT AS position,
    entity, function_code, committed, unprocessed, stalled::DOUBLE AS unprocessed_pct
FROM (SELECT DISTINCT fiscal_year, min_committed FROM view_requests)
JOIN {stage_totals_sql("entity, fiscal_year, function_code", "true")} USING (fiscal_year)
WHERE committed >= min_committed AND stalled IS NOT NULL QUALIFY position <= 20
"""


def unprocessed_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities appearing more than once in their state's yearly top 20 unprocessed shares."""
    return unprocessed.find_recurring_unprocessed(
        load_cleaned_expenses(spark, data_dir), YEARS
    )


UNPROCESSED_RECURRENCE_SQL = f"""{WITH_LEDGER},
listed AS (
    SELECT * FROM {stage_totals_sql("entity, state_code, fiscal_year, function_code", IN_YEARS)}
    WHERE entity IS NOT NULL AND state_code IS NOT NULL
        AND committed >= 1000000 AND stalled IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state_code, fiscal_year ORDER BY stalled DESC, entity, function_code
    ) <= 20
)
SELECT entity, state_code, count(*) AS appearances,
    count(DISTINCT function_code) AS function_count, count(DISTINCT fiscal_year) AS year_count
FROM listed GROUP BY entity, state_code HAVING appearances >= 2
"""


def converging_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions with an execution rate below and an unprocessed share above the peer mean."""
    return unprocessed.converging_warnings(load_cleaned_expenses(spark, data_dir), YEAR)


CONVERGING_WARNINGS_SQL = f"""{WITH_LEDGER}
SELECT entity, function_code, committed,
    rate::DOUBLE AS rate_pct, avg(rate) OVER peers AS peer_rate_pct,
    stalled::DOUBLE AS unprocessed_pct, avg(stalled) OVER peers AS peer_unprocessed_pct
FROM {stage_totals_sql("entity, function_code", IN_YEAR)}
WINDOW peers AS (PARTITION BY function_code)
QUALIFY entity IS NOT NULL AND committed >= 1000000
    AND rate * count(rate) OVER peers < sum(rate) OVER peers
    AND stalled * count(stalled) OVER peers > sum(stalled) OVER peers
"""


def overpayment_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the prior year's carryover covers payments in excess of commitments."""
    return unprocessed.check_overpayment_carryover(
        load_cleaned_expenses(spark, data_dir)
    )


OVERPAYMENT_CARRYOVER_SQL = f"""{WITH_LEDGER},
arrears AS (
    SELECT entity, fiscal_year + 1 AS fiscal_year, function_code, {sum_amount_sql()} AS carried_over
    FROM functions WHERE stage IN ('{UNPROCESSED}', '{VERIFIED_UNPAID}') GROUP BY 1, 2, 3
)
SELECT entity, fiscal_year, function_code, committed, paid,
    (paid - committed)::DECIMAL(28,2) AS excess, carried_over,
    CASE WHEN carried_over IS NULL THEN 'unknown' WHEN carried_over >= excess THEN 'covered'
         ELSE 'uncovered' END AS verdict
FROM {stage_totals_sql("entity, fiscal_year, function_code", "entity IS NOT NULL")}
LEFT JOIN arrears USING (entity, fiscal_year, function_code)
WHERE committed > 0 AND paid > committed
"""


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile differences between spending stages with carryovers and identify the bottleneck."""
    return unprocessed.reconcile_stages(load_cleaned_expenses(spark, data_dir))


STAGE_RECONCILIATION_SQL = f"""{WITH_LEDGER}
SELECT entity, fiscal_year, function_code,
    coalesce({sum_amount_sql(f"stage = '{COMMITTED}'")}, 0) AS committed,
    coalesce({sum_amount_sql(f"stage = '{VERIFIED}'")}, 0) AS verified,
    coalesce({sum_amount_sql(f"stage = '{PAID}'")}, 0) AS paid,
    coalesce({sum_amount_sql(f"stage = '{UNPROCESSED}'")}, 0) AS unprocessed,
    coalesce({sum_amount_sql(f"stage = '{VERIFIED_UNPAID}'")}, 0) AS processed,
    (committed - verified - unprocessed)::DECIMAL(28,2) AS verification_residual,
    (verified - paid - processed)::DECIMAL(28,2) AS payment_residual,
    CASE WHEN paid >= committed THEN 'none'
         WHEN committed - verified >= verified - paid THEN 'verification'
         ELSE 'payment' END AS bottleneck
FROM functions
WHERE entity IS NOT NULL
    AND stage IN ('{COMMITTED}', '{VERIFIED}', '{PAID}', '{UNPROCESSED}', '{VERIFIED_UNPAID}')
GROUP BY entity, fiscal_year, function_code
"""
