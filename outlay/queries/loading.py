"""Read downloaded source files and ingest them into a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.numbers import with_parsed_numbers
from outlay.operators import downloads, identity
from outlay.plans import extraction, history, ingest, repair
from outlay.plans.corrections import YearlyLedger
from outlay.plans.incremental import ArchiveLedger
from outlay.queries.defaults import OPEN_YEAR
from outlay.queries.sql_parts import (
    CODE,
    IS_FUNCTION,
    IS_MALFORMED,
    IS_SUBFUNCTION,
    LATEST_FILING_LINES,
    PARSED_LINES,
    sum_amount_sql,
)
from outlay.schemas import LEDGER_SCHEMA
from outlay.sources import archives, reports
from outlay.sources.tables import read_table
from outlay.sources.unpacking import EXTRACTED
from outlay.vocabulary import COMMITTED, PAID
from outlay.workspace import new_scratch_path


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all yearly archives as strings."""
    return archives.read_archive_records(read_table(spark, data_dir, "report_archives"))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloaded folders, archives and archive members were read or skipped."""
    files = read_table(spark, data_dir, "report_archives")
    ingest_log = archives.build_ingest_log(files, archives.scan_archives(files))
    return downloads.with_folder_totals(ingest_log.drop("member_no", "reason"))


def repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports present in multiple files, distinguishing exact duplicates from differing versions."""
    files = read_table(spark, data_dir, "report_archives")
    return downloads.duplicate_exports(archives.scan_archives(files))


def locale_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all extracted reports as typed records."""
    return reports.read_typed_reports(read_table(spark, data_dir, "report_files"))


def year_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, records and entities in each year's folder."""
    files = reports.filter_year_folders(read_table(spark, data_dir, "report_files"))
    return downloads.year_folder_counts(reports.scan_reports(files))


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly reports by column name, keeping duplicates and dropping unknown columns."""
    combined_df = reports.union_years(
        read_table(spark, data_dir, "report_files"), widen=False
    )
    return combined_df.drop("extras")


def report_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each report for missing or extra columns, inconsistent field counts and year mismatches."""
    return reports.audit_layouts(read_table(spark, data_dir, "report_files"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's amount and population as numbers, returning null for invalid values."""
    lines = with_parsed_numbers(read_table(spark, data_dir, "report_lines"))
    return lines.select("line_id", "amount", "population")


PARSE_AMOUNTS_SQL = f"SELECT line_id, amount, population FROM {PARSED_LINES}"


def validate_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid lines, quarantine invalid ones and return one row per validation failure."""
    lines = read_table(spark, data_dir, "report_lines")
    quarantined_df = ingest.validate_and_store_lines(
        lines, new_scratch_path(spark, "screening")
    )["quarantined"]
    return quarantined_df.select(
        "line_id", F.explode("reasons").alias("reason"), "source_file"
    )


VALIDATE_REPORT_LINES_SQL = f"""
WITH lines AS {PARSED_LINES},
faults AS (
    SELECT line_id, source_file, unnest([
        CASE WHEN coalesce(entity, '') = '' THEN 'missing_entity' END,
        CASE WHEN coalesce(stage, '') = '' THEN 'missing_stage' END,
        CASE WHEN coalesce(account, '') = '' THEN 'missing_account' END,
        CASE WHEN amount IS NULL THEN 'bad_amount' END,
        CASE WHEN population IS NULL OR population <= 0 THEN 'bad_population' END,
        CASE WHEN {IS_MALFORMED} THEN 'malformed_code' END,
        CASE WHEN {IS_SUBFUNCTION}
                  AND left(code, 2) NOT IN (SELECT code FROM lines WHERE {IS_FUNCTION})
             THEN 'orphan_subfunction' END
    ]) AS reason
    FROM lines
)
SELECT line_id, reason, source_file FROM faults WHERE reason IS NOT NULL
"""


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all CSV members to per-year staging folders and list the output files."""
    files = read_table(spark, data_dir, "report_archives")
    extraction_log = extraction.extract_archives(
        files, new_scratch_path(spark, "extraction")
    )
    return extraction_log.filter(F.col("status") == EXTRACTED).select(
        "archive_path",
        "member_no",
        "folder",
        "member_name",
        "size_bytes",
        "sha256",
        "output_path",
    )


def consolidate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracted reports to a single cleaned ledger and return the stored table."""
    files = read_table(spark, data_dir, "report_files")
    return ingest.consolidate_reports(files, new_scratch_path(spark, "consolidation"))[
        "ledger"
    ]


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives into a cleaned ledger table and return the post-load validation result."""
    files = read_table(spark, data_dir, "report_archives")
    return ingest.load_archives(files, new_scratch_path(spark, "load")).check


def ingest_linked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives with all their columns and link renamed entities by registry code."""
    files = read_table(spark, data_dir, "report_archives")
    ledger = ingest.load_archives(
        files, new_scratch_path(spark, "load"), keep_extras=True
    ).ledger
    if ledger is None:
        ledger = spark.createDataFrame([], f"{LEDGER_SCHEMA}, remark string")
    return identity.linked_reports(ledger)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental loads (pre-2024 arrivals, the rest, a no-op rerun) and return archive totals."""
    files = read_table(spark, data_dir, "report_archives")
    ledger = ArchiveLedger(spark, new_scratch_path(spark, "incremental"))
    for available_files in (
        files.filter("modified_at < TIMESTAMP_NTZ '2024-01-01'"),
        files,
        files,
    ):
        ledger.load_new(available_files)
    return ledger.archive_totals()


def reload_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the expenses, overwrite the open year with a new export and return totals per report."""
    ledger = YearlyLedger(spark, new_scratch_path(spark, "reload"))
    ledger.store(read_table(spark, data_dir, "expenses").drop("entity_code"))
    ledger.reload_year(read_table(spark, data_dir, "report_lines"), OPEN_YEAR)
    return ledger.report_totals()


RELOAD_YEAR_SQL = f"""
WITH export AS (
    SELECT fiscal_year, entity, amount, population FROM {PARSED_LINES} WHERE fiscal_year = 2025
),
reloaded AS (
    SELECT fiscal_year, entity, amount, population FROM expenses
    WHERE fiscal_year != 2025 OR NOT EXISTS (SELECT * FROM export)
    UNION ALL SELECT * FROM export
)
SELECT fiscal_year, entity, count(*) AS row_count, {sum_amount_sql()} AS amount_sum,
    max(population) AS population
FROM reloaded GROUP BY fiscal_year, entity
"""


def merge_late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the expenses, upsert late and corrected reports, and return the ledger."""
    ledger = YearlyLedger(spark, new_scratch_path(spark, "merge"))
    ledger.store(read_table(spark, data_dir, "expenses"))
    ledger.merge(read_table(spark, data_dir, "late_filings"))
    return ledger.rows()


MERGE_LATE_FILINGS_SQL = f"""
WITH newest AS {LATEST_FILING_LINES}
SELECT *, NULL::BIGINT AS filing_id FROM expenses ANTI JOIN newest USING (entity, fiscal_year)
UNION ALL BY NAME
SELECT * EXCLUDE (line_no, filed_at, received_at, code) FROM newest
"""


def repair_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store expenses cleaned of duplicate reports, outdated names, malformed accounts and invalid stages."""
    raw_df = read_table(spark, data_dir, "expenses")
    return repair.repair_ledger(raw_df, new_scratch_path(spark, "repair"))["ledger"]


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all report versions and return each version's validity period and totals."""
    raw_df, filings_df = (
        read_table(spark, data_dir, name) for name in ("expenses", "late_filings")
    )
    history_df = history.store_history(
        raw_df, filings_df, new_scratch_path(spark, "history")
    )
    return history.aggregate_version_totals(history_df)


REPORT_VERSION_HISTORY_SQL = f"""
WITH lines AS (
    SELECT *, {CODE} AS code
    FROM (SELECT * FROM expenses UNION ALL BY NAME SELECT DISTINCT * FROM late_filings)
),
versions AS (
    SELECT entity, fiscal_year, filing_id, filed_at, min(received_at) AS arrived_at,
        count(*) AS row_count,
        {sum_amount_sql(f"{IS_FUNCTION} AND stage = '{COMMITTED}'")} AS committed,
        {sum_amount_sql(f"{IS_FUNCTION} AND stage = '{PAID}'")} AS paid
    FROM lines WHERE entity IS NOT NULL GROUP BY entity, fiscal_year, filing_id, filed_at
)
SELECT entity, fiscal_year, (row_number() OVER signed)::INT AS version_no,
    filing_id, filed_at, arrived_at,
    min(arrived_at) OVER (signed ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS superseded_at,
    CASE WHEN superseded_at IS NULL THEN 'current'
         WHEN superseded_at <= arrived_at THEN 'overtaken' ELSE 'superseded' END AS status,
    row_count, committed, paid
FROM versions
WINDOW signed AS (PARTITION BY entity, fiscal_year ORDER BY filed_at NULLS FIRST, filing_id)
"""
