"""Update a stored raw ledger by reloading a full year or upserting individual filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.numbers import with_parsed_numbers
from outlay.functions.ratios import total
from outlay.operators.filings import FILING_ORDER, filed_reports, newest_lines
from outlay.operators.ledger import filter_named_entities, filter_ledger
from outlay.schemas import (
    COLUMN_TYPES,
    EXPENSE_COLUMNS,
    LATE_FILINGS_SCHEMA,
    RAW_COLUMNS,
    schema_of,
)
from outlay.sources.partitioned import PartitionedTable
from outlay.sources.versioned import VersionedTable
from outlay.workspace import checkpointed

_LINE_KEY = ["filing_id", "line_no"]
_FILING_COLUMNS = (*FILING_ORDER, "line_no")
_STORED_COLUMNS = (*EXPENSE_COLUMNS, *_FILING_COLUMNS)


class YearlyLedger:
    """A raw ledger partitioned by year in ``<root>/ledger``. Merges write only affected reports.

    Rows from a filing retain its ID, timestamp and line number, so later merges can identify the
    latest filing and deduplicate redelivered lines. Concurrent updates are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        partition_columns = ["fiscal_year"]
        schema = schema_of(*_STORED_COLUMNS)
        ledger_table = PartitionedTable(
            spark, f"{root}/ledger", schema, partition_columns
        )
        self._ledger = VersionedTable(ledger_table, "entity")
        self._quarantine = PartitionedTable(
            spark, f"{root}/quarantine", LATE_FILINGS_SCHEMA, partition_columns
        )

    def rows(self) -> DataFrame:
        """Read the current ledger; ``filing_id`` is null for rows loaded from an export."""
        return self._ledger.read().select(*EXPENSE_COLUMNS, "filing_id")

    def quarantined(self) -> DataFrame:
        """Read the filing lines that have a null entity and cannot be assigned to a report."""
        return self._quarantine.read()

    def report_totals(self) -> DataFrame:
        """Compute control totals of the stored rows by year and entity."""
        return (
            self.rows()
            .groupBy("fiscal_year", "entity")
            .agg(
                F.count("*").alias("row_count"),
                total().alias("amount_sum"),
                F.max("population").alias("population"),
            )
        )

    def store(self, raw_ledger: DataFrame) -> None:
        """Overwrite the stored ledger with ``raw_ledger``."""
        self._ledger.recover()
        self._ledger.overwrite(_with_null_filing_columns(raw_ledger))

    def reload_year(self, lines: DataFrame, year: int) -> None:
        """Overwrite a year's partition from unparsed export lines; a no-op if the year has none."""
        self._ledger.recover()
        parsed_lines = with_parsed_numbers(filter_ledger(lines, years=year))
        self._ledger.replace_partitions(
            _with_null_filing_columns(parsed_lines.select(*RAW_COLUMNS))
        )

    def merge(self, filings: DataFrame) -> None:
        """Replace each affected report (entity and year) with its latest stored or incoming filing.

        The merge is idempotent, independent of how filings are batched or ordered, and safe to
        retry after an interruption at any point.
        """
        self._ledger.recover()
        filings = _cast_to_storage_types(filings)
        self._set_aside(filings.filter("entity IS NULL"))
        affected_reports = filed_reports(filings)
        existing_lines = self._ledger.every_version(affected_reports).filter(
            "filing_id IS NOT NULL"
        )
        latest_lines = newest_lines(
            filter_named_entities(filings)
            .select(*_STORED_COLUMNS)
            .unionByName(existing_lines)
        )
        self._ledger.upsert(latest_lines, affected_reports)

    def _set_aside(self, lines: DataFrame) -> None:
        lines = checkpointed(lines.distinct())
        existing_lines = self._quarantine.matching(lines, "filing_id")
        self._quarantine.append(
            lines.join(existing_lines, _LINE_KEY, "left_anti"), sort_by="filing_id"
        )


def _with_null_filing_columns(raw_ledger: DataFrame) -> DataFrame:
    """Add null filing columns, which let queries for filings skip these files."""
    return _cast_to_storage_types(
        raw_ledger.withColumns(dict.fromkeys(_FILING_COLUMNS, F.lit(None)))
    )


def _cast_to_storage_types(df: DataFrame) -> DataFrame:
    """Cast known columns to their storage types before writing.

    Otherwise a timezone-aware timestamp, for example, would be read back shifted by its offset.
    """
    known_columns = [name for name in df.columns if name in COLUMN_TYPES]
    return df.withColumns(
        {name: F.col(name).cast(COLUMN_TYPES[name]) for name in known_columns}
    )
