"""Build dashboard data, either precomputed for all entities or on demand for one selection."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.captions import (
    format_billions,
    format_comparison,
    format_percent,
    format_rank,
)
from outlay.functions.names import entity_tag, matches_entity, plain_name, short_name
from outlay.functions.ratios import (
    SHARE_PLACES,
    mean_of_rounded,
    ratio,
    rounded_percent,
    total,
)
from outlay.operators import (
    catalog,
    coverage,
    execution,
    findings,
    per_capita,
    shares,
    subfunctions,
    unprocessed,
)
from outlay.operators.catalog import LedgerOutline
from outlay.operators.ledger import (
    Years,
    classify_accounts,
    function_labels,
    filter_named_entities,
    filter_ledger,
    stage_total,
)
from outlay.operators.peers import with_peer_statistics
from outlay.operators.ranking import ascending, descending
from outlay.plans.selection import Selection
from outlay.schemas import REPORT_KEY
from outlay.sources.bucketed import bucketed
from outlay.sources.store import write_tables
from outlay.vocabulary import COMMITTED, FUNCTION, PAID, SUBFUNCTION, UNPROCESSED
from outlay.workspace import Materializer, checkpointed, working_tables

_CELL = [*REPORT_KEY, "function_label"]
_STAGES = (COMMITTED, PAID, UNPROCESSED)
_PEER_GROUP = ["fiscal_year", "function_label"]

_ROWS_PER_BUCKET = 2_000_000
_ROWS_PER_PART = 200_000


@contextmanager
def condensed(
    ledger: DataFrame, years: Years = None
) -> Iterator[tuple[DataFrame, LedgerOutline]]:
    """Pre-aggregate a raw or cleaned ledger for the dashboard in two scans.

    Yields the function and subfunction totals for ``years`` at the displayed stages, and the
    outline of the full ledger. Rows are shuffled once and bucketed by report key, so downstream
    aggregations, windows and joins within a report need no further shuffle.
    """
    outline = catalog.ledger_outline(ledger)
    labels = F.broadcast(checkpointed(function_labels(outline.accounts)))
    report_sizes = filter_ledger(outline.report_sizes, years=years)
    num_buckets = _choose_bucket_count(report_sizes)
    level = F.when(F.isnull("subfunction_label"), FUNCTION).otherwise(SUBFUNCTION)
    # Hashing ignores a null salt, so a task gets one bucket's reports plus slices of large ones.
    aggregated = (
        _salt_large_reports(_filter_dashboard_lines(ledger, years), report_sizes)
        .repartition(num_buckets, *REPORT_KEY, "part")
        .groupBy(*REPORT_KEY, "part", "stage", "function_code", "subfunction_label")
        .agg(total().alias("amount"), F.max("population").alias("population"))
        .withColumn("account_level", level)
    )
    with bucketed(
        aggregated.drop("part"), num_buckets, REPORT_KEY, ["account_level"]
    ) as stored:
        yield stored.join(labels, "function_code", "left"), outline


def _filter_dashboard_lines(ledger: DataFrame, years: Years) -> DataFrame:
    """Filter to displayed lines, excluding aggregate accounts and unprocessed subfunction rows."""
    lines = classify_accounts(filter_ledger(ledger, years=years, stages=_STAGES))
    finest_level = F.when(F.col("stage") == UNPROCESSED, FUNCTION).otherwise(
        SUBFUNCTION
    )
    return lines.filter(F.col("account_level").isin(FUNCTION, finest_level))


def _choose_bucket_count(report_sizes: DataFrame) -> int:
    """Choose enough buckets to limit their size and, given enough rows, use all cores."""
    row_count = report_sizes.agg(F.sum("row_count")).first()[0] or 1
    cores = report_sizes.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(row_count / _ROWS_PER_BUCKET), min(cores, ceil(row_count / _ROWS_PER_PART))
    )


def _salt_large_reports(lines: DataFrame, report_sizes: DataFrame) -> DataFrame:
    """Add a ``part`` salt that spreads large reports across tasks; it is null for other reports."""
    large_reports = report_sizes.filter(F.col("row_count") > _ROWS_PER_PART).select(
        F.xxhash64(*REPORT_KEY).alias("report"), "row_count"
    )
    salt_counts = large_reports.groupBy("report").agg(
        F.ceil(F.max("row_count") / _ROWS_PER_PART).alias("parts")
    )
    joined = lines.join(
        F.broadcast(salt_counts), F.xxhash64(*REPORT_KEY) == salt_counts.report, "left"
    )
    return joined.withColumn(
        "part", F.pmod(F.xxhash64("stage", "account", "amount"), salt_counts.parts)
    )


def refresh_dashboard(
    ledger: DataFrame, output_dir: str, years: Sequence[int]
) -> dict[str, DataFrame]:
    """Overwrite and return the tables a front end needs to serve any selection.

    The ledger, raw or cleaned, is scanned twice. Function-level metrics are aggregated once and
    reused by four of the seven tables.
    """
    with condensed(ledger, years) as (aggregated, outline), working_tables(
        ledger.sparkSession
    ) as keep:
        return write_tables(
            _build_dashboard_tables(aggregated, outline, years, keep), output_dir
        )


def _build_dashboard_tables(
    aggregated: DataFrame,
    outline: LedgerOutline,
    years: Sequence[int],
    keep: Materializer,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each table as soon as it is ready, so building one overlaps with writing others."""
    yield "subfunctions", execution.subfunction_execution(aggregated, years)
    yield "completeness", coverage.completeness_by_year(outline.reports)

    metrics = keep(_compute_function_metrics(aggregated))
    executed = metrics.filter("is_executed")
    totals = total("committed").alias("committed"), total("paid").alias("paid")
    yield "entity_totals", filter_named_entities(executed).groupBy(*REPORT_KEY).agg(
        *totals
    )
    yield "unprocessed", metrics.select(
        *_CELL, "committed", "unprocessed", "unprocessed_pct"
    )
    yield "rate_spread", execution.rate_spread(executed, _PEER_GROUP)
    yield "indicators", _build_indicators(executed)
    yield "choices", catalog.dimension_values_from_outline(outline, years)


def _compute_function_metrics(aggregated: DataFrame) -> DataFrame:
    function_rows = filter_ledger(aggregated, levels=FUNCTION)
    totals = function_rows.groupBy(*_CELL).agg(
        *map(stage_total, ("committed", "paid", "unprocessed")),
        F.max(F.when(F.col("stage") == PAID, F.col("population"))).alias("population"),
        F.bool_or(F.col("stage").isin(COMMITTED, PAID)).alias("is_executed"),
    )
    share = rounded_percent("paid", "total_paid", SHARE_PLACES)
    return shares.with_total_paid(totals).withColumns(
        {
            "rate_pct": rounded_percent("paid", "committed"),
            "unprocessed_pct": rounded_percent("unprocessed", "committed"),
            # Rows with a null entity span many cities, so their budget share is undefined.
            "share_pct": F.when(F.isnotnull("entity"), share),
            "per_capita": ratio("paid", "population"),
        }
    )


def _build_indicators(metrics: DataFrame) -> DataFrame:
    return with_peer_statistics(
        metrics.select(
            *_CELL, "committed", "paid", "rate_pct", "share_pct", "per_capita"
        ),
        _PEER_GROUP,
        peer_rate_pct=mean_of_rounded("rate_pct"),
        peer_share_pct=shares.mean_share(),
        peer_per_capita=F.avg("per_capita"),
    )


def build_dashboard_view(
    ledger: DataFrame, selection: Selection
) -> dict[str, DataFrame]:
    """Build all dashboard panels for one selection, each sorted in display order."""
    return {
        **_build_focus_panels(ledger, selection),
        **_build_comparison_panels(ledger, selection),
        **_build_group_panels(ledger, selection),
    }


def _build_focus_panels(
    ledger: DataFrame, selection: Selection
) -> dict[str, DataFrame]:
    """Build the panels that use only the focus entity's rows."""
    focus_rows = filter_ledger(ledger, entity=selection.focus, match=selection.match)
    year = selection.year
    drilldown_rows = filter_ledger(focus_rows, functions=selection.drilldown_function)
    series = execution.execution_by_year(
        focus_rows, selection.years, selection.series_function
    )
    hierarchy = subfunctions.build_spending_hierarchy(focus_rows, year)
    return {
        "stage_totals": execution.stage_totals(focus_rows, year).orderBy(
            "function_label", "stage"
        ),
        "subfunctions": execution.subfunction_execution(drilldown_rows, year).orderBy(
            "subfunction_label"
        ),
        "composition": shares.spend_composition(focus_rows, year).orderBy(
            descending("paid")
        ),
        "spending_tree": hierarchy.orderBy("function_label", "subfunction_label"),
        "execution_series": series.orderBy("fiscal_year"),
    }


def _build_comparison_panels(
    ledger: DataFrame, selection: Selection
) -> dict[str, DataFrame]:
    """Build the panels that compare the focus entity with its peers."""
    year = selection.year
    focus_args = (selection.focus, selection.match)
    series_args = (ledger, selection.years, selection.series_function, *focus_args)
    is_focus = matches_entity(*focus_args)
    series_order = ["series", "fiscal_year"]
    captions = {
        "focus_name": short_name(),
        "committed_text": format_billions("committed"),
        "paid_text": format_billions("paid"),
        "rate_text": format_percent("paid", "committed"),
    }
    rates = execution.execution_vs_peers(ledger, year)
    index_series = execution.execution_index_series(
        ledger, year, selection.watched_functions
    )
    return {
        "overview": execution.entity_overview(ledger, year)
        .filter(is_focus)
        .withColumns(captions),
        "findings": findings.findings_summary(ledger, year).filter(is_focus),
        "execution_vs_peers": rates.filter(is_focus).orderBy("difference_pp"),
        "execution_index": index_series.filter(is_focus).orderBy(
            "series", "list_position"
        ),
        "per_capita_series": per_capita.per_capita_series(*series_args).orderBy(
            series_order
        ),
        "share_series": shares.build_budget_share_series(*series_args).orderBy(
            series_order
        ),
    }


def _build_group_panels(
    ledger: DataFrame, selection: Selection
) -> dict[str, DataFrame]:
    """Build the panels that cover all entities, tagging the focus and comparison entities."""
    year = selection.year
    tag = entity_tag(selection.focus, selection.comparison, selection.match)
    ranks = per_capita.per_capita_rank(ledger, year, selection.per_capita_functions)
    ranks = ranks.withColumn("position_text", format_rank())
    budget_shares = shares.budget_share(ledger, year, selection.share_function)
    dispersion = execution.execution_dispersion(ledger, year, selection.min_entities)
    return {
        "completeness": coverage.completeness_by_year(ledger).orderBy("fiscal_year"),
        "worst_execution": execution.worst_execution(
            ledger, year, selection.ranking_size
        ),
        "most_unprocessed": unprocessed.rank_unprocessed_shares(
            ledger, year, selection.min_committed
        ),
        "per_capita": ranks.withColumn("tag", tag).orderBy(
            "function_label", "position"
        ),
        "budget_share": budget_shares.withColumn("tag", tag).orderBy(
            descending("share_pct", "entity")
        ),
        "head_to_head": _compare_entity_shares(budget_shares, selection),
        "rate_spread": dispersion.orderBy(ascending("mean_pct", "function_label")),
    }


def _compare_entity_shares(weights: DataFrame, selection: Selection) -> DataFrame:
    """Compare the focus and comparison shares, using the first match for each in name order."""

    def get_first_match(name: str | None) -> Column:
        return F.min(
            F.when(
                matches_entity(name, selection.match), F.struct("entity", "share_pct")
            )
        )

    matches = weights.agg(
        get_first_match(selection.focus).alias("a"),
        get_first_match(selection.comparison).alias("b"),
    )
    pair = matches.select(
        short_name("a.entity").alias("focus_name"),
        plain_name("b.entity").alias("compare_name"),
        F.col("a.share_pct").alias("focus_share_pct"),
        F.col("b.share_pct").alias("compare_share_pct"),
    )
    return shares.with_share_difference(pair).withColumn(
        "comparison_text", format_comparison()
    )
