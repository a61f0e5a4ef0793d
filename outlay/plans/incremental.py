"""Load archives incrementally with exactly-once semantics, even if a run is interrupted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.numbers import with_parsed_numbers
from outlay.functions.paths import is_archive
from outlay.functions.ratios import total
from outlay.schemas import RAW_COLUMNS, REPORT_KEY, schema_of
from outlay.sources.archives import scan_archives
from outlay.sources.filesystem import MarkerFileCounter, HadoopPath
from outlay.sources.partitioned import PartitionedTable
from outlay.sources.store import write_table
from outlay.sources.unpacking import EXTRACTED, NO_CSV

_OUTCOME_COLUMNS = ("archive_path", "modified_at", "status", "reason")
_LOG_SCHEMA = (
    "archive_path string, modified_at timestamp_ntz, status string, reason string, "
    "fiscal_year int, run_no int"
)
_ROWS_SCHEMA = (
    f"archive_path string, {schema_of(*RAW_COLUMNS)}, run_no int, is_record boolean"
)


@dataclass(frozen=True)
class ArchiveLedger:
    """A raw ledger loaded incrementally from whole archives, identified by path.

    Each run writes its own partitions under ``rows`` and ``log``, then advances ``commits``.
    Readers ignore an uncommitted run and the next run overwrites it, so an interruption never
    leaves an archive partially loaded or duplicated. Only one loader may run at a time.
    """

    spark: SparkSession
    root: str

    def load_new(self, files: DataFrame) -> int:
        """Load the archives that no earlier run has processed, and return this run's number."""
        self.reserve_for("runs")
        run_no = self.last_run() + 1
        pending = self._waiting(files.filter(is_archive()))
        pending_count, min_modified_at = pending.selectExpr(
            "count(*)", "string(min(modified_at))"
        ).first()
        if pending_count:
            # Unlike the anti join with the log, this predicate is pushed down to the scan, which
            # avoids reading the contents of older files.
            lower_bound = F.lit(min_modified_at).cast(
                files.schema["modified_at"].dataType
            )
            self._write_run(pending.filter(F.col("modified_at") >= lower_bound), run_no)
        self._commits.advance(run_no)
        return run_no

    def load_run(self, files: DataFrame, run_no: int) -> None:
        """Load all of ``files`` as the given run, unless that run is already committed."""
        if run_no > self.last_run():
            self._write_run(files, run_no)
            self._commits.advance(run_no)

    def reserve_for(self, loader: str) -> None:
        """Reserve the ledger for one loader type, as run numbers from two types would collide."""
        if (
            owner := HadoopPath(self.spark, f"{self.root}/loader").settle(loader)
        ) != loader:
            raise ValueError(
                f"{self.root} is loaded by {owner}; choose another folder."
            )

    def last_run(self) -> int:
        """Return the latest committed run number, or zero if there is none."""
        return self._commits.value()

    def rows(self) -> DataFrame:
        """Return the raw ledger, with each row's ``archive_path`` and ``run_no``."""
        return (
            self._committed("rows", _ROWS_SCHEMA).filter("is_record").drop("is_record")
        )

    def log(self) -> DataFrame:
        """Return every loaded or rejected archive, with its ``status`` and ``reason``."""
        return self._committed("log", _LOG_SCHEMA)

    def archive_totals(self) -> DataFrame:
        """Return control totals of the stored rows per loaded archive."""
        totals = (
            self.rows()
            .groupBy("archive_path")
            .agg(F.count("*").alias("row_count"), total().alias("amount_sum"))
        )
        loaded_entries = self.log().filter(F.col("status").isin(EXTRACTED, NO_CSV))
        loaded_archives = loaded_entries.select("archive_path", "fiscal_year", "run_no")
        return loaded_archives.join(totals, "archive_path", "left").fillna(
            0, "row_count"
        )

    def report_totals(self) -> DataFrame:
        """Return control totals of the stored rows per year and entity."""
        return (
            self.rows()
            .groupBy(*reversed(REPORT_KEY))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("archive_path").alias("archive_count"),
                total().alias("amount_sum"),
            )
        )

    def _waiting(self, archives: DataFrame) -> DataFrame:
        """Return pending archives. A rejected archive is retried once its file is modified."""
        processed = self.log().select(
            "archive_path",
            F.col("status").isin(EXTRACTED, NO_CSV).alias("is_loaded"),
            F.col("modified_at").alias("seen_at"),
        )
        join_condition = "file_path = archive_path AND (is_loaded OR seen_at = modified_at::timestamp_ntz)"
        return archives.join(processed, F.expr(join_condition), "left_anti")

    def _write_run(self, files: DataFrame, run_no: int) -> None:
        files_ntz = files.withColumn(
            "modified_at", F.col("modified_at").cast("timestamp_ntz")
        )
        scanned = with_parsed_numbers(scan_archives(files_ntz)).withColumnRenamed(
            "file_path", "archive_path"
        )
        stored = write_table(
            scanned.select(*_OUTCOME_COLUMNS, *RAW_COLUMNS, "is_record"),
            f"{self.root}/rows/run_no={run_no}",
            partition_by=["is_record", "fiscal_year"],
        )
        outcomes = stored.select(*_OUTCOME_COLUMNS, "fiscal_year").distinct()
        write_table(outcomes, f"{self.root}/log/run_no={run_no}")

    def _committed(self, table_name: str, schema: str) -> DataFrame:
        table = PartitionedTable(
            self.spark, f"{self.root}/{table_name}", schema, ["run_no"]
        )
        return table.read().filter(F.col("run_no") <= self.last_run())

    @property
    def _commits(self) -> MarkerFileCounter:
        return MarkerFileCounter(self.spark, f"{self.root}/commits")
