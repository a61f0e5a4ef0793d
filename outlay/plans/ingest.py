"""Full loads of the cleaned ledger from archives or extracted reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.numbers import parse_count, with_parsed_numbers
from outlay.functions.paths import is_report
from outlay.operators.catalog import latest_year
from outlay.operators.coverage import completeness_by_year, year_counts
from outlay.operators.execution import best_execution
from outlay.operators.ledger import clean_ledger
from outlay.operators.validation import with_rejection_reasons
from outlay.schemas import LEDGER_COLUMNS, RAW_COLUMNS
from outlay.sources.archives import (
    build_ingest_log,
    find_files_outside_year_folders,
    scan_archives,
)
from outlay.sources.reports import extra_columns, filter_year_folders, scan_reports
from outlay.sources.store import open_ledger, store_ledger, write_table, write_tables
from outlay.sources.unpacking import EXTRACTED
from outlay.vocabulary import OPTIONAL_HEADERS
from outlay.workspace import checkpointed, staged

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of ``load_archives``. ``ledger`` is ``None`` if nothing was extracted."""

    ledger: DataFrame | None
    log: DataFrame
    check: DataFrame


def load_archives(
    files: DataFrame, output_dir: str, check_rows: int = 10, keep_extras: bool = False
) -> LoadResult:
    """Extract, clean and store a full download, then run a sanity-check query on the result.

    Overwrites the tables ``ledger``, ``log`` (what was read or skipped, and why), ``year_counts``
    and ``check`` (the highest execution rates for the year before the latest, since the latest is
    usually still being filed). If nothing was extracted, the output folder is left unchanged.

    With ``keep_extras``, the ledger also includes every extra source column as a string, and the
    register code as the numeric ``entity_code``.
    """
    scanned = _parse_numeric_columns(scan_archives(files, keep_extras=keep_extras))
    # The labels need a separate pass, so stage the rows to avoid unzipping the archives twice.
    with staged(scanned) as entries:
        log = build_ingest_log(files, entries)
        cleaned = _build_cleaned_ledger(entries)
        if entries.filter(F.col("status") == EXTRACTED).isEmpty():
            logger.warning("No report was extracted; %s is left unchanged.", output_dir)
            empty_check = best_execution(cleaned.limit(0), None, check_rows)
            return LoadResult(None, checkpointed(log), checkpointed(empty_check))

        ledger = store_ledger(cleaned, f"{output_dir}/ledger")
        max_year = latest_year(ledger)
        check = best_execution(
            ledger, [] if max_year is None else max_year - 1, check_rows
        )
        tables = {"log": log, "year_counts": year_counts(ledger), "check": check}
        stored = write_tables(tables.items(), output_dir)
    return LoadResult(ledger, stored["log"], stored["check"])


def consolidate_reports(
    files: DataFrame, output_dir: str, keep_extras: bool = False
) -> dict[str, DataFrame]:
    """Clean and store a folder of extracted ``<year>/<name>.csv`` reports.

    Overwrites and returns the tables ``ledger``, ``year_counts`` and ``set_aside`` (reports
    outside any year folder). See ``load_archives`` for ``keep_extras``.
    """
    with staged(
        _parse_numeric_columns(scan_reports(filter_year_folders(files), keep_extras))
    ) as entries:
        ledger = store_ledger(_build_cleaned_ledger(entries), f"{output_dir}/ledger")
    tables = {
        "year_counts": year_counts(ledger),
        "set_aside": find_files_outside_year_folders(files.filter(is_report())),
    }
    return {"ledger": ledger, **write_tables(tables.items(), output_dir)}


def _parse_numeric_columns(scanned: DataFrame) -> DataFrame:
    return with_parsed_numbers(scanned).drop("amount_text", "population_text")


def _build_cleaned_ledger(entries: DataFrame) -> DataFrame:
    """Build the cleaned ledger from the scanned records, appending any extra columns."""
    records = entries.filter("is_record")
    if "extras" not in entries.columns:
        return clean_ledger(records.select(*RAW_COLUMNS))
    entity_code = parse_count("entity_code_text").alias("entity_code")
    return clean_ledger(records).select(
        *LEDGER_COLUMNS,
        entity_code,
        *OPTIONAL_HEADERS.values(),
        *extra_columns(entries),
    )


def check_ledger(
    spark: SparkSession, ledger_path: str, output_dir: str, year: int, n: int = 20
) -> dict[str, DataFrame]:
    """Open a stored ledger's view and write its ``completeness`` and a year's ``best_rates``."""
    view = open_ledger(spark, ledger_path)
    checks = {
        "completeness": completeness_by_year(view),
        "best_rates": best_execution(view, year, n),
    }
    return write_tables(checks.items(), output_dir)


def validate_and_store_lines(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Store text lines as ``accepted`` (typed) or ``quarantined`` (text with rejection reasons).

    Both are partitions of the ``lines`` table, so they are written in a single pass. The
    ``counts`` table holds the accepted and quarantined row counts per source file.
    """
    is_invalid = F.size("reasons") > 0
    text_columns = {
        name: F.when(is_invalid, F.col(name))
        for name in ("population_text", "amount_text")
    }
    status = F.when(is_invalid, "quarantined").otherwise("accepted")
    validated = with_rejection_reasons(lines).withColumns(
        {**text_columns, "verdict": status}
    )
    stored = write_table(validated, f"{output_dir}/lines", partition_by=["verdict"])

    is_accepted = F.col("verdict") == "accepted"
    counts = stored.groupBy("source_file").agg(
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("quarantined"),
    )
    return {
        "accepted": stored.filter(is_accepted).select(
            "line_id", "source_file", *RAW_COLUMNS
        ),
        "quarantined": stored.filter(~is_accepted).select(*lines.columns, "reasons"),
        "counts": write_table(counts, f"{output_dir}/counts"),
    }
