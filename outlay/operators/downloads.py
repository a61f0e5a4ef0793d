"""What a download holds, from the rows of ``scan_reports`` or ``scan_archives``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.numbers import with_parsed_numbers
from outlay.schemas import REPORT_KEY
from outlay.workspace import checkpointed, materialize_lookup


def year_folder_counts(scanned: DataFrame) -> DataFrame:
    """The number of reports, records and distinct entities in each year's folder."""
    # Files list few entities, so this first grouping shrinks the rows before they are expanded
    # for the two distinct counts.
    holdings = scanned.groupBy("fiscal_year", "file_path", "entity").agg(
        F.count_if("is_record").alias("records")
    )
    return holdings.groupBy("fiscal_year").agg(
        F.count_distinct("file_path").alias("file_count"),
        F.sum("records").alias("row_count"),
        F.count_distinct("entity").alias("entity_count"),
    )


def with_folder_totals(log: DataFrame) -> DataFrame:
    """Put each folder's number of reports and rows on every line of an ``ingest_log``."""
    log = checkpointed(log)
    folders = log.groupBy("folder").agg(
        F.count("row_count").alias("folder_reports"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("folder_rows"),
    )
    return log.join(materialize_lookup(folders), "folder")


def duplicate_exports(scanned: DataFrame) -> DataFrame:
    """Reports that arrive in several archive members, and how many of their rows are mere copies.

    A member's lines for one entity are fingerprinted by two sums of 64-bit hashes. Sums ignore
    order, count repeats, and aggregate partially, so no report is ever gathered in one place.
    """
    lines = with_parsed_numbers(scanned.filter("is_record"))
    cells = ["stage", "account", "amount"]
    # The hash skips nulls, so it is also told which cells they are.
    content = [*cells, *map(F.isnull, cells)]
    prints = {
        f"print_{salt}": F.sum(F.xxhash64(F.lit(salt), *content).cast("decimal(20,0)"))
        for salt in (1, 2)
    }
    exports = lines.groupBy(*REPORT_KEY, "file_path", "member_no").agg(
        F.count("entity").alias("lines"),
        *(value.alias(name) for name, value in prints.items()),
    )
    versions = (
        exports.filter("lines > 0").groupBy(*REPORT_KEY, "lines", *prints).count()
    )
    return (
        versions.groupBy(*REPORT_KEY)
        .agg(
            F.sum("count").alias("block_count"),
            F.count("*").alias("version_count"),
            F.expr("sum(lines * count)").alias("row_count"),
            F.expr("sum(lines * (count - 1))").alias("surplus_rows"),
        )
        .filter("block_count > 1")
    )
