"""Precompute the single-city dashboard view for all selections in one batch.

Panels covering all entities are identical for every request in a year, so panels are not stored
per request. Each is stored once with its lookup keys, and ``open_view`` filters on those keys.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.captions import (
    format_billions,
    format_comparison,
    format_percent,
    format_rank,
)
from outlay.functions.names import entity_tag, matches_entity, plain_name, short_name
from outlay.functions.ratios import mean_of_rounded, percent, total
from outlay.operators import (
    coverage,
    execution,
    per_capita,
    requests,
    shares,
    subfunctions,
)
from outlay.operators.ledger import aggregate_function_totals, filter_named_entities
from outlay.operators.peers import with_peer_statistics
from outlay.operators.ranking import ascending, descending, top_n_per_group
from outlay.plans.dashboard import condensed
from outlay.plans.selection import Selection
from outlay.schemas import REPORT_KEY
from outlay.sources.store import write_table, write_tables
from outlay.vocabulary import PAID, SUBFUNCTION
from outlay.workspace import Materializer, held_results, working_tables

_FUNCTION_COLUMNS = ["function_code", "function_label"]
_RANKING_KEY = ["fiscal_year", "function_code"]


def publish_views(
    ledger: DataFrame, selections: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the view tables for all selections and return the stored headlines.

    Each indicator is computed once and reused across panels and captions.
    """
    with (
        condensed(ledger) as (condensed_ledger, summary),
        working_tables(ledger.sparkSession) as materialize,
        held_results() as cache,
    ):
        rates_df = cache(
            execution.execution_rates(
                condensed_ledger, keys=[*REPORT_KEY, *_FUNCTION_COLUMNS]
            )
        )
        shares_df = cache(shares.compute_all_shares(condensed_ledger))
        panels = _build_panel_tables(
            condensed_ledger,
            summary.reports,
            rates_df,
            shares_df,
            selections,
            materialize,
            cache,
        )
        tables = write_tables(panels, output_dir)
        requested_shares = _filter_requested_shares(shares_df, selections, materialize)
        headlines = _build_headlines(
            rates_df,
            selections,
            tables["per_capita"],
            tables["shares"],
            requested_shares,
        )
        return write_table(headlines, f"{output_dir}/headlines")


def open_view(
    spark: SparkSession, output_dir: str, request_id: int
) -> dict[str, DataFrame]:
    """Return the panels for a published request, each sorted in display order."""

    def read_published(name: str, condition: Column = F.lit(True)) -> DataFrame:
        return spark.read.parquet(f"{output_dir}/{name}").filter(condition)

    request = read_published("requests", F.col("request_id") == request_id).first()
    if request is None:
        raise KeyError(f"No view was published for request {request_id}.")
    in_year = F.col("fiscal_year") == request.fiscal_year
    is_focus = matches_entity(request.focus_entity)
    is_requested_function = F.col("function_code").isin(request.function_codes or [])
    is_share_function = F.col("function_code") == request.share_code
    matches_threshold = F.col("min_committed") == request.min_committed
    tag = entity_tag(request.focus_entity, request.compare_entity).alias("tag")
    by_share = descending("share_pct", "entity")
    by_function = ["function_code", "fiscal_year"]
    by_label = ["function_label", "subfunction_label"]
    ranking = read_published("per_capita", in_year & is_requested_function).select(
        "*", tag
    )
    return {
        "headlines": read_published("headlines", F.col("request_id") == request_id),
        "completeness": read_published("completeness").orderBy("fiscal_year"),
        "worst_execution": read_published("worst_execution", in_year).orderBy(
            "position"
        ),
        "rate_spread": read_published("rate_spread", in_year).orderBy(
            "mean_pct", "function_label"
        ),
        "execution_vs_peers": read_published("rates", in_year & is_focus).orderBy(
            ascending("difference_pp")
        ),
        "subfunctions": read_published("subfunctions", in_year & is_focus).orderBy(
            "subfunction_label"
        ),
        "composition": read_published("composition", in_year & is_focus).orderBy(
            descending("paid")
        ),
        "spending_tree": read_published("trees", in_year & is_focus).orderBy(*by_label),
        "per_capita": ranking.orderBy("function_code", "position"),
        "budget_share": read_published("shares", in_year & is_share_function)
        .select("*", tag)
        .orderBy(by_share),
        "most_unprocessed": read_published(
            "most_unprocessed", in_year & matches_threshold
        ).orderBy("position"),
        "execution_series": read_published("rates", is_focus).orderBy(by_function),
        "per_capita_series": read_published("per_capita", is_focus).orderBy(
            by_function
        ),
        "share_series": read_published("shares", is_focus).orderBy(by_function),
    }


def _select_focus_lines(
    ledger: DataFrame, selections: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the paid rows and subfunction rows for each requested focus entity and year."""
    focus_keys = selections.select(
        F.col("focus_entity").alias("entity"), "fiscal_year"
    ).distinct()
    is_paid_or_subfunction = (F.col("stage") == PAID) | (
        F.col("account_level") == SUBFUNCTION
    )
    lines = (
        filter_named_entities(ledger).filter(is_paid_or_subfunction).drop("population")
    )
    return lines.join(materialize(focus_keys), list(REPORT_KEY), "left_semi")


def _build_panel_tables(
    ledger: DataFrame,
    reports: DataFrame,
    rates_df: DataFrame,
    shares_df: DataFrame,
    selections: DataFrame,
    materialize: Materializer,
    cache: Materializer,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield named panel tables, sorting entity lookup tables by entity for Parquet page skipping."""
    focus_lines = cache(_select_focus_lines(ledger, selections, materialize))
    non_null_rates = rates_df.filter("rate_pct IS NOT NULL")
    rates_with_peer_mean = with_peer_statistics(
        rates_df, _RANKING_KEY, peer_mean_pct=mean_of_rounded("rate_pct")
    )
    payments = shares.with_total_paid(
        aggregate_function_totals(
            focus_lines, [*REPORT_KEY, *_FUNCTION_COLUMNS], ["paid"]
        )
    )
    entity_tables = {
        "rates": rates_with_peer_mean.withColumn(
            "difference_pp", F.expr("rate_pct - peer_mean_pct")
        ),
        "shares": with_peer_statistics(
            shares_df, _RANKING_KEY, mean_share_pct=shares.mean_share()
        ),
        "subfunctions": execution.subfunction_execution(focus_lines, years=None),
        "composition": payments.withColumn("share_pct", percent("paid", "total_paid")),
        "trees": subfunctions.build_spending_hierarchy(
            focus_lines, years=None, owner=REPORT_KEY
        ),
    }
    for name, table in entity_tables.items():
        yield name, table.sortWithinPartitions("entity")

    by_rate = ascending("rate_pct", "entity", "function_label")
    lowest_rates = top_n_per_group(
        non_null_rates, ["fiscal_year"], by_rate, Selection.ranking_size
    )
    spread = execution.rate_spread(rates_df, ["fiscal_year", "function_label"])
    yield "requests", selections
    yield "completeness", coverage.completeness_by_year(reports)
    yield "worst_execution", lowest_rates
    yield "rate_spread", spread.filter(F.col("entity_count") >= Selection.min_entities)

    unprocessed_ranks = requests.rank_unprocessed_for_requests(
        ledger, selections, keep=materialize, hold=cache
    )
    yield "most_unprocessed", unprocessed_ranks

    per_capita_ranks = per_capita.rank_per_capita(ledger, materialize, cache)
    peer_means = per_capita_ranks.groupBy(*_RANKING_KEY).agg(
        F.avg("per_capita").alias("peer_per_capita")
    )
    yield "per_capita", per_capita_ranks.join(F.broadcast(peer_means), _RANKING_KEY)


def _filter_requested_shares(
    shares_df: DataFrame, selections: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the shares referenced by any request, joining on the report key for data locality."""
    entity = F.explode(F.array("focus_entity", "compare_entity")).alias("entity")
    requested_keys = selections.select(entity, "fiscal_year", "share_code").distinct()
    codes_by_report = requested_keys.groupBy(*REPORT_KEY).agg(
        F.collect_list("share_code").alias("codes")
    )
    candidate_shares = shares_df.join(materialize(codes_by_report), list(REPORT_KEY))
    return materialize(
        candidate_shares.filter("array_contains(codes, function_code)").drop("codes")
    )


def _build_headlines(
    rates_df: DataFrame,
    selections: DataFrame,
    per_capita_ranks: DataFrame,
    shares_df: DataFrame,
    requested_shares: DataFrame,
) -> DataFrame:
    """Build each request's display names, captions, budget share and pairwise comparison."""
    agg_exprs = total("committed").alias("committed"), total("paid").alias("paid")
    totals = rates_df.groupBy(*REPORT_KEY).agg(*agg_exprs)
    mean_shares = shares_df.select(*_RANKING_KEY, "mean_share_pct").distinct()
    rank_text = F.concat_ws(": ", "function_code", format_rank())
    rank_entry = F.struct("list_position", rank_text.alias("text"))
    positions = (
        requests.lookup_positions(per_capita_ranks, selections)
        .groupBy("request_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list(rank_entry))["text"], "; ").alias(
                "positions"
            )
        )
    )
    enriched_requests = (
        selections.withColumnsRenamed(
            {"focus_entity": "entity", "share_code": "function_code"}
        )
        .join(totals, list(REPORT_KEY), "left")
        .join(requested_shares, ["entity", *_RANKING_KEY], "left")
        .join(F.broadcast(mean_shares), _RANKING_KEY, "left")
        .join(positions, "request_id", "left")
        .join(
            requests.compare_precomputed_shares(requested_shares, selections),
            "request_id",
            "left",
        )
        .fillna({"committed": 0, "paid": 0, "positions": ""})
        .withColumns(
            {"focus_name": short_name(), "compare_name": plain_name("compare_entity")}
        )
    )
    return enriched_requests.select(
        "request_id",
        "focus_name",
        "compare_name",
        format_billions("committed").alias("committed_caption"),
        format_billions("paid").alias("paid_caption"),
        format_percent("paid", "committed").alias("rate_caption"),
        F.col("positions").alias("positions_caption"),
        "share_pct",
        "mean_share_pct",
        "difference_pp",
        "direction",
        format_comparison().alias("comparison_caption"),
    )
