"""Store the version history of each yearly report, so previously published figures are traceable."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.accounts import account_level
from outlay.operators.filings import FILING_ORDER
from outlay.operators.ledger import filter_named_entities, stage_total
from outlay.operators.lookups import prefiltered_left_join
from outlay.schemas import EXPENSE_COLUMNS, REPORT_KEY
from outlay.sources.store import write_table
from outlay.vocabulary import FUNCTION
from outlay.workspace import checkpointed, materialize_lookup, broadcast_if_small

_VERSION_KEY = [*REPORT_KEY, *FILING_ORDER]
_PERIOD_COLUMNS = [
    "version_no",
    "filing_id",
    "filed_at",
    "arrived_at",
    "superseded_at",
    "status",
]


def store_history(ledger: DataFrame, filings: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the lines of every report version, with their validity periods.

    Only named entities are included. The ledger's rows are a report's first version, and its
    filings follow in signing order. A version is valid from ``arrived_at`` until ``superseded_at``,
    the earliest arrival of any later version. Its ``status`` is ``current``, ``superseded``, or
    ``overtaken`` if it arrived too late to ever take effect. Redelivered lines are deduplicated.
    """
    ledger_lines = filter_named_entities(ledger).select(*EXPENSE_COLUMNS)
    filing_lines = filter_named_entities(filings)
    arrivals = filing_lines.groupBy(*_VERSION_KEY).agg(
        F.min("received_at").alias("arrived_at")
    )
    reports = ledger_lines.select(*REPORT_KEY).distinct()
    periods = checkpointed(
        _with_validity_periods(arrivals.unionByName(reports, allowMissingColumns=True))
    )

    initial_lines = _with_initial_periods(ledger_lines, periods)
    revised_lines = filing_lines.distinct().join(
        broadcast_if_small(periods.filter("filing_id IS NOT NULL")), _VERSION_KEY
    )
    lines = initial_lines.unionByName(revised_lines, allowMissingColumns=True)
    return write_table(
        lines.select(*EXPENSE_COLUMNS, "line_no", *_PERIOD_COLUMNS),
        path,
        ["fiscal_year"],
    )


def aggregate_version_totals(history: DataFrame) -> DataFrame:
    """Return one row per version with its validity period, row count and function-level totals."""
    function_amounts = history.withColumn(
        "amount", F.when(account_level() == FUNCTION, F.col("amount"))
    )
    return function_amounts.groupBy(*REPORT_KEY, *_PERIOD_COLUMNS).agg(
        F.count("*").alias("row_count"), stage_total("committed"), stage_total("paid")
    )


def ledger_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the raw ledger as of ``timestamp``, interpreted like the filing timestamps."""
    as_of = F.lit(timestamp.isoformat()).cast(history.schema["arrived_at"].dataType)
    has_arrived = F.isnull("arrived_at") | (F.col("arrived_at") <= as_of)
    not_superseded = F.isnull("superseded_at") | (as_of < F.col("superseded_at"))
    return history.filter(has_arrived & not_superseded).select(*EXPENSE_COLUMNS)


def _with_initial_periods(ledger_lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the first version's validity period. Only superseded reports need a lookup."""
    closed_periods = periods.filter("filing_id IS NULL AND superseded_at IS NOT NULL")
    lines = prefiltered_left_join(
        ledger_lines, closed_periods.select(*REPORT_KEY, "superseded_at"), REPORT_KEY
    )
    status = F.when(F.isnull("superseded_at"), "current").otherwise("superseded")
    return lines.withColumns({"version_no": F.lit(1), "status": status})


def _with_validity_periods(versions: DataFrame) -> DataFrame:
    """Add each version's number, validity period and status.

    Windows run within each day and then across days, to limit skew from reports with many versions.
    """
    day_key = [*REPORT_KEY, "day"]
    filing_date = F.expr("coalesce(date(filed_at), DATE '0001-01-01')")
    versions = checkpointed(versions.withColumn("day", filing_date))
    report_window = Window.partitionBy(*REPORT_KEY).orderBy("day")
    later_days_window = report_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_stats = (
        versions.groupBy(*day_key)
        .agg(F.count("*").alias("count"), F.min("arrived_at").alias("first_arrival"))
        .withColumn("earlier", F.sum("count").over(report_window) - F.col("count"))
        .select(
            *day_key,
            "earlier",
            F.min("first_arrival").over(later_days_window).alias("next_arrival")
        )
    )

    day_window = Window.partitionBy(*day_key).orderBy(*FILING_ORDER)
    later_filings_window = day_window.orderBy(*map(F.desc, FILING_ORDER)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    intraday_columns = {
        "place": F.row_number().over(day_window),
        "next_in_day": F.min("arrived_at").over(later_filings_window),
    }
    status = (
        F.when(F.isnull("superseded_at"), "current")
        .when(F.col("superseded_at") <= F.col("arrived_at"), "overtaken")
        .otherwise("superseded")
    )
    return (
        versions.withColumns(intraday_columns)
        .join(materialize_lookup(daily_stats), day_key)
        .withColumn("version_no", F.expr("int(earlier + place)"))
        .withColumn("superseded_at", F.least("next_in_day", "next_arrival"))
        .withColumn("status", status)
        .select(*REPORT_KEY, *_PERIOD_COLUMNS)
    )
