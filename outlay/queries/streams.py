"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from outlay.queries.defaults import load_cleaned_expenses
from outlay.queries.sql_parts import (
    CODE,
    IS_EXECUTION,
    IS_FUNCTION,
    LATEST_FILING_LINES,
    WITH_LEDGER,
    rounded_percent_sql,
    stage_totals_sql,
)
from outlay.sources.tables import read_table, stream_table
from outlay.streaming.activity import filing_activity
from outlay.streaming.archives import ingest_archives
from outlay.streaming.completeness import track_completeness
from outlay.streaming.rates import benchmark_filings, current_rates
from outlay.workspace import new_scratch_path

_FILING_KEYS = "filing_id, entity, fiscal_year, code"


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest archives into the raw ledger and return totals per report."""
    files = stream_table(spark, data_dir, "report_archives")
    return ingest_archives(files, new_scratch_path(spark, "archives")).result()


def stream_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting completeness per year, including late filings."""
    filings = stream_table(spark, data_dir, "late_filings")
    ledger = read_table(spark, data_dir, "expenses")
    return track_completeness(
        filings, ledger, new_scratch_path(spark, "completeness")
    ).result()


STREAM_COMPLETENESS_SQL = f"""
WITH lines AS (
    SELECT entity, fiscal_year, true AS is_stored FROM expenses
    UNION ALL SELECT entity, fiscal_year, false FROM late_filings
)
SELECT *,
    {rounded_percent_sql("stored_entities + late_entities", "expected_entities")}::DOUBLE AS completeness_pct
FROM (
    SELECT fiscal_year, count(DISTINCT entity) FILTER (WHERE is_stored) AS stored_entities,
        count(DISTINCT entity) - stored_entities AS late_entities,
        (SELECT count(DISTINCT entity) FROM lines) AS expected_entities
    FROM lines GROUP BY fiscal_year
)
"""


def stream_execution_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the execution rates from each report's latest filing."""
    filings = stream_table(spark, data_dir, "late_filings")
    return current_rates(filings, new_scratch_path(spark, "rates")).result()


STREAM_EXECUTION_UPSERT_SQL = f"""
SELECT entity, fiscal_year, code AS function_code, filing_id, committed, paid,
    rate::DOUBLE AS rate_pct
FROM {stage_totals_sql(_FILING_KEYS, f"{IS_FUNCTION} AND {IS_EXECUTION}", LATEST_FILING_LINES)}
"""


def stream_filing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings and lines by filing date, deduplicating redeliveries and keeping late data."""
    filings = stream_table(spark, data_dir, "late_filings")
    return filing_activity(filings, new_scratch_path(spark, "activity")).result()


STREAM_FILING_ACTIVITY_SQL = """
SELECT filed_at::DATE AS filed_day, fiscal_year, count(DISTINCT filing_id) AS filing_count,
    count(*) AS line_count,
    count(*) FILTER (WHERE received_at > filed_at + INTERVAL 24 HOURS) AS late_lines,
    count(*) FILTER (WHERE entity IS NULL OR stage IS NULL OR account IS NULL OR amount IS NULL)
        AS faulty_lines
FROM (SELECT DISTINCT * FROM late_filings) GROUP BY 1, 2
"""


def stream_filing_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each filing's execution rates with the peer means from the stored expenses."""
    filings = stream_table(spark, data_dir, "late_filings")
    ledger = load_cleaned_expenses(spark, data_dir)
    return benchmark_filings(
        filings, ledger, new_scratch_path(spark, "benchmark")
    ).result()


STREAM_FILING_BENCHMARK_SQL = f"""{WITH_LEDGER},
lines AS (SELECT DISTINCT *, {CODE} AS code FROM late_filings),
means AS (
    SELECT fiscal_year, code, avg(rate) AS peer_mean_pct
    FROM {stage_totals_sql("entity, fiscal_year, code", "true")} GROUP BY fiscal_year, code
)
SELECT filing_id, entity, fiscal_year, code AS function_code, rate::DOUBLE AS rate_pct,
    peer_mean_pct, rate_pct - peer_mean_pct AS difference_pp
FROM {stage_totals_sql(_FILING_KEYS, IS_FUNCTION, "lines")} LEFT JOIN means USING (fiscal_year, code)
WHERE rate IS NOT NULL
"""
