"""Streaming execution rates. A filing's lines may span micro-batches and may be delivered twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.ratios import mean_of_rounded, rounded_percent
from outlay.operators.execution import execution_rates
from outlay.operators.filings import FILING_ORDER, newest_lines
from outlay.operators.ledger import (
    classify_accounts,
    filter_named_entities,
    stage_total,
)
from outlay.schemas import REPORT_KEY
from outlay.sources.store import write_table
from outlay.streaming.live import StreamingTable, maintain_aggregate_table
from outlay.vocabulary import COMMITTED, FUNCTION, PAID

_LINE_COLUMNS = ["line_no", "function_code", "stage", "amount"]
_PEER_GROUP = ["fiscal_year", "function_code"]


def current_rates(
    filings: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Maintain execution rates for each report's latest filing, even if filings arrive out of order.

    Each micro-batch replaces all rows of the reports it contains, which also removes budget
    functions that are missing from a corrected filing.
    """
    # A line that contributes to no rate still records that its filing exists. Nulling its columns
    # lets all such lines of a filing deduplicate to a single fact row.
    line_columns = (
        F.when(_is_rate_input(), F.col(column)).alias(column)
        for column in _LINE_COLUMNS
    )
    facts_df = classify_accounts(filter_named_entities(filings)).select(
        *REPORT_KEY, *FILING_ORDER, *line_columns
    )
    return maintain_aggregate_table(
        facts_df,
        root,
        merge=newest_lines,
        summarise=lambda lines_df: _compute_execution_rates(
            lines_df.filter("line_no IS NOT NULL")
        ),
        key="entity",
        partition_by=["fiscal_year"],
        columns=[
            *REPORT_KEY,
            "function_code",
            "filing_id",
            "committed",
            "paid",
            "rate_pct",
        ],
        interval=interval,
    )


def benchmark_filings(
    filings: DataFrame, ledger: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each filing's execution rates, compared with peer means from ``ledger`` at startup."""
    means_df = (
        execution_rates(ledger, keys=["entity", *_PEER_GROUP])
        .groupBy(*_PEER_GROUP)
        .agg(mean_of_rounded("rate_pct").alias("peer_mean_pct"))
    )
    # Small enough to broadcast (at most 100 rows a year). Materialized so batches never rescan the ledger.
    peer_means_df = F.broadcast(write_table(means_df, f"{root}/peer_means"))

    def compare_to_peers(lines_df: DataFrame) -> DataFrame:
        rates_df = _compute_execution_rates(lines_df).filter("rate_pct IS NOT NULL")
        joined_df = rates_df.join(peer_means_df, _PEER_GROUP, "left")
        return joined_df.withColumn("difference_pp", F.expr("rate_pct - peer_mean_pct"))

    facts_df = (
        classify_accounts(filings)
        .filter(_is_rate_input())
        .select(*REPORT_KEY, "filing_id", *_LINE_COLUMNS)
    )
    return maintain_aggregate_table(
        facts_df,
        root,
        merge=lambda lines_df: lines_df.distinct(),
        summarise=compare_to_peers,
        key="filing_id",
        partition_by=["fiscal_year"],
        columns=[
            "filing_id",
            "entity",
            *_PEER_GROUP,
            "rate_pct",
            "peer_mean_pct",
            "difference_pp",
        ],
        interval=interval,
    )


def _is_rate_input() -> Column:
    return F.col("stage").isin(COMMITTED, PAID) & (F.col("account_level") == FUNCTION)


def _compute_execution_rates(lines_df: DataFrame) -> DataFrame:
    totals_df = lines_df.groupBy(*REPORT_KEY, "filing_id", "function_code").agg(
        stage_total("committed"), stage_total("paid")
    )
    return totals_df.withColumn("rate_pct", rounded_percent("paid", "committed"))
