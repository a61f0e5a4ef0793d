"""Monitor the filing feed by signing date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.streaming.live import StreamingTable, maintain_aggregate_table

_DAY_KEY = ["filed_month", "filed_day", "fiscal_year"]

# Maps each count column to the SQL predicate that selects the lines it counts.
_LINE_COUNT_PREDICATES = {
    "line_count": "true",
    "late_lines": "received_at > filed_at + INTERVAL 24 HOURS",
    "faulty_lines": "entity IS NULL OR stage IS NULL OR account IS NULL OR amount IS NULL",
}


def filing_activity(
    filings: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Maintain counts of filings and of total, late and invalid lines per day and fiscal year.

    Each filing's lines are tracked in a bitmap, 64 lines per row. Setting a bit is idempotent, which
    deduplicates redelivered lines. Lines arrive soon after they are signed, so a micro-batch touches
    only the last few monthly partitions.
    """
    bitmap_exprs = (
        f"if({predicate}, 1L << (line_no & 63), 0L) AS {name}"
        for name, predicate in _LINE_COUNT_PREDICATES.items()
    )
    facts = filings.selectExpr(
        "100 * year(filed_at) + month(filed_at) AS filed_month",
        "date(filed_at) AS filed_day",
        "fiscal_year",
        "filing_id",
        "line_no >> 6 AS word_no",
        *bitmap_exprs,
    )
    return maintain_aggregate_table(
        facts,
        root,
        merge=_merge_line_bitmaps,
        summarise=_count_daily_activity,
        key="filed_day",
        partition_by=["filed_month"],
        columns=["filed_day", "fiscal_year", "filing_count", *_LINE_COUNT_PREDICATES],
        interval=interval,
    )


def _merge_line_bitmaps(facts: DataFrame) -> DataFrame:
    bitmap_groups = facts.groupBy(*_DAY_KEY, "filing_id", "word_no")
    return bitmap_groups.agg(
        *(F.bit_or(name).alias(name) for name in _LINE_COUNT_PREDICATES)
    )


def _count_daily_activity(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*_DAY_KEY).agg(
        F.count_distinct("filing_id").alias("filing_count"),
        *(F.sum(F.bit_count(name)).alias(name) for name in _LINE_COUNT_PREDICATES),
    )
