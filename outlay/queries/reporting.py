"""Reporting queries on the stored ledger: smoke checks, SQL, dashboard, study and summary."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import findings
from outlay.plans.dashboard import refresh_dashboard
from outlay.plans.ingest import check_ledger
from outlay.plans.selection import Selection
from outlay.plans.study import run_study
from outlay.plans.views import publish_views
from outlay.queries.catalog import FUNCTION_CASCADE_SQL
from outlay.queries.defaults import FOCUS_TOWN, YEAR, YEARS, load_cleaned_expenses
from outlay.queries.sql_parts import (
    IN_YEAR,
    IN_YEARS,
    IS_EXECUTION,
    IS_PAID,
    SHARES,
    WITH_LEDGER,
    sum_amount_sql,
    per_capita_sql,
    stage_totals_sql,
)
from outlay.sources.store import open_ledger, run_sql, store_ledger
from outlay.sources.tables import read_table
from outlay.vocabulary import PAID
from outlay.workspace import new_scratch_path

_CHECKED_YEAR = 2023

_PAYMENTS_BY_STATE = """
SELECT state_code, function_label, count(DISTINCT entity) AS entity_count, sum(amount) AS paid
FROM ledger
WHERE account_level = 'function' AND fiscal_year = :year AND stage = :stage
    AND array_contains(:codes, function_code)
GROUP BY state_code, function_label
"""


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ledger as partitioned Parquet and read it back through its named view."""
    path = new_scratch_path(spark, "ledger")
    written_df = store_ledger(load_cleaned_expenses(spark, data_dir), path)
    return open_ledger(spark, path).select(*written_df.columns)


STORED_LEDGER_SQL = FUNCTION_CASCADE_SQL


def ledger_smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, run smoke checks on its view and return the top 2023 execution rates."""
    output_dir = new_scratch_path(spark, "check")
    store_ledger(load_cleaned_expenses(spark, data_dir), f"{output_dir}/ledger")
    return check_ledger(spark, f"{output_dir}/ledger", output_dir, _CHECKED_YEAR)[
        "best_rates"
    ]


LEDGER_SMOKE_CHECK_SQL = f"""{WITH_LEDGER}
SELECT row_number() OVER (ORDER BY rate DESC, entity, state_code, function_label)::INT AS position,
    fiscal_year, entity, state_code, function_label, committed, paid, rate::DOUBLE AS rate_pct
FROM {stage_totals_sql("fiscal_year, entity, state_code, function_label", IS_EXECUTION)}
WHERE fiscal_year = 2023 QUALIFY position <= 20
"""


def payments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger and sum watched functions' payments by state using parameterized SQL."""
    stored_ledger(spark, data_dir)
    params = {"year": YEAR, "stage": PAID, "codes": list(Selection.watched_functions)}
    return run_sql(spark, _PAYMENTS_BY_STATE, params)


PAYMENTS_BY_STATE_SQL = f"""{WITH_LEDGER}
SELECT state_code, function_label, count(DISTINCT entity) AS entity_count, {sum_amount_sql()} AS paid
FROM functions WHERE {IN_YEAR} AND {IS_PAID} AND function_code IN ('16', '06', '14', '15', '12')
GROUP BY state_code, function_label
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables and return the indicators with their peer means."""
    ledger = read_table(spark, data_dir, "expenses")
    return refresh_dashboard(ledger, new_scratch_path(spark, "dashboard"), YEARS)[
        "indicators"
    ]


DASHBOARD_REFRESH_SQL = f"""{WITH_LEDGER},
rates AS {stage_totals_sql("entity, fiscal_year, function_label", f"{IN_YEARS} AND {IS_EXECUTION}")},
heads AS {per_capita_sql("entity, fiscal_year, function_label", IN_YEARS)}
SELECT r.entity, r.fiscal_year, r.function_label, committed, r.paid,
    rate::DOUBLE AS rate_pct, share::DOUBLE AS share_pct, per_capita,
    avg(rate) OVER peers AS peer_rate_pct, avg(share) OVER peers AS peer_share_pct,
    avg(per_capita) OVER peers AS peer_per_capita
FROM rates r
LEFT JOIN {SHARES} USING (entity, fiscal_year, function_label)
LEFT JOIN heads h ON h.entity IS NOT DISTINCT FROM r.entity
    AND h.fiscal_year = r.fiscal_year AND h.function_label = r.function_label
WINDOW peers AS (PARTITION BY r.fiscal_year, r.function_label)
QUALIFY r.entity IS NOT NULL
"""


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard panels for each view request and return its captions and comparison."""
    ledger, requests = (
        read_table(spark, data_dir, name) for name in ("expenses", "view_requests")
    )
    return publish_views(ledger, requests, new_scratch_path(spark, "views"))


def exploratory_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on a single stored ledger and list its output tables."""
    selection = Selection(FOCUS_TOWN, YEAR, YEARS, match="contains")
    raw_df = read_table(spark, data_dir, "expenses")
    return run_study(raw_df, new_scratch_path(spark, "study"), selection)


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize housing execution rate, education spending and administration share per entity."""
    return findings.findings_summary(load_cleaned_expenses(spark, data_dir), YEAR)


FINDINGS_SUMMARY_SQL = f"""{WITH_LEDGER},
housing AS (
    SELECT entity, rate::DOUBLE AS housing_rate_pct, rate - avg(rate) OVER () AS housing_gap
    FROM {stage_totals_sql("entity", f"{IN_YEAR} AND function_code = '16'")}
),
education AS (
    SELECT entity, per_capita AS education_per_capita,
        row_number() OVER (ORDER BY per_capita DESC, entity) AS education_position
    FROM {per_capita_sql("entity", f"{IN_YEAR} AND function_code = '12'")} WHERE per_capita IS NOT NULL
),
administration AS (
    SELECT entity, share::DOUBLE AS admin_share_pct, share - avg(share) OVER () AS admin_gap
    FROM {SHARES} WHERE {IN_YEAR} AND function_code = '04'
)
SELECT entity, housing_rate_pct, housing_gap, education_per_capita, education_position,
    (SELECT count(*) FROM education) AS education_count, admin_share_pct, admin_gap
FROM (SELECT DISTINCT entity FROM functions WHERE {IN_YEAR} AND {IS_EXECUTION})
LEFT JOIN housing USING (entity)
LEFT JOIN education USING (entity)
LEFT JOIN administration USING (entity)
WHERE entity IS NOT NULL
"""
