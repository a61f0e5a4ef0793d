"""Budget execution: the share of an entity's committed amount that was paid.

Rates are never clamped. Payments may settle earlier years' commitments, so more than 100 percent
is a valid result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.names import Match, matches_entity
from outlay.functions.ratios import (
    RATE_PLACES,
    mean_of_rounded,
    percent,
    ratio,
    rounded_percent,
    total,
    round_float_noise,
)
from outlay.operators.ledger import (
    Texts,
    Years,
    build_entity_year_grid,
    aggregate_function_totals,
    filter_named_entities,
    filter_ledger,
    stage_total,
)
from outlay.operators.peers import with_peer_statistics
from outlay.operators.ranking import ascending, descending, with_row_number, top_n
from outlay.operators.reshaping import unpivot_to_series
from outlay.schemas import REPORT_KEY
from outlay.vocabulary import COMMITTED, FUNCTION, PAID, SUBFUNCTION

_STAGES = (COMMITTED, PAID)
_MEASURES = ("committed", "paid")


def stage_totals(ledger: DataFrame, year: int) -> DataFrame:
    """Sum the committed and paid ``amount`` per entity and function, with one row per stage."""
    filtered = filter_ledger(
        filter_named_entities(ledger), years=year, stages=_STAGES, levels=FUNCTION
    )
    return filtered.groupBy("entity", "function_label", "stage").agg(
        total().alias("amount")
    )


def execution_rates(
    ledger: DataFrame,
    years: Years = None,
    keys: Sequence[str] = ("entity", "state_code", "function_label"),
    functions: Texts = None,
) -> DataFrame:
    """Compute ``committed``, ``paid`` and the rounded ``rate_pct``, grouped by ``keys``.

    The rate is null where a stage is missing or nothing was committed.
    """
    totals = aggregate_function_totals(ledger, keys, _MEASURES, years, functions)
    return totals.withColumn("rate_pct", rounded_percent("paid", "committed"))


def unrounded_rates(ledger: DataFrame, years: Years = None) -> DataFrame:
    """Compute the unrounded ``rate`` per named entity, year and function code, where defined."""
    totals = aggregate_function_totals(
        filter_named_entities(ledger), [*REPORT_KEY, "function_code"], _MEASURES, years
    )
    valid_totals = totals.filter("paid IS NOT NULL AND committed != 0")
    return valid_totals.withColumn("rate", percent("paid", "committed"))


def execution_by_year(
    ledger: DataFrame, years: Years, functions: Texts = None
) -> DataFrame:
    """Compute yearly execution per named entity and function, without filling missing years."""
    keys = ["entity", "function_label", "fiscal_year"]
    return execution_rates(filter_named_entities(ledger), years, keys, functions)


def worst_execution(ledger: DataFrame, year: int, n: int = 15) -> DataFrame:
    """Return the ``n`` lowest rates across all entities and functions."""
    keys = ["entity", "function_label"]
    rates = execution_rates(ledger, year, keys).filter("rate_pct IS NOT NULL")
    return top_n(rates, ascending("rate_pct", *keys), n)


def best_execution(ledger: DataFrame, years: Years, n: int = 20) -> DataFrame:
    """Return the ``n`` highest rates across all entities and functions, with nulls last."""
    keys = ["fiscal_year", "entity", "state_code", "function_label"]
    return top_n(execution_rates(ledger, years, keys), descending("rate_pct", *keys), n)


def entity_overview(ledger: DataFrame, years: Years) -> DataFrame:
    """Return each entity's totals for the ``years`` present in the ledger, zero-filling gaps."""
    entity_years = build_entity_year_grid(ledger, filter_ledger(ledger, years=years))
    totals = aggregate_function_totals(ledger, REPORT_KEY, _MEASURES, years)
    filled = entity_years.join(totals, list(REPORT_KEY), "left").fillna(
        0, list(_MEASURES)
    )
    return filled.withColumns(
        {
            "rate_pct": F.coalesce(percent("paid", "committed"), F.lit(0.0)),
            "committed_billions": ratio("committed", "1e9"),
            "paid_billions": ratio("paid", "1e9"),
        }
    )


def subfunction_execution(ledger: DataFrame, years: Years) -> DataFrame:
    """Compute execution per entity, year and subfunction, for subfunctions with a known parent.

    Filers omit rows with zero amounts. If no subfunction of a function reports a payment, their
    rates are zero. If only some do, the rates of the others are null.
    """
    filtered = filter_ledger(
        filter_named_entities(ledger), years=years, stages=_STAGES, levels=SUBFUNCTION
    )
    totals = (
        filtered.filter("function_label IS NOT NULL")
        .groupBy(*REPORT_KEY, "subfunction_label", "function_label")
        .agg(
            *map(stage_total, _MEASURES),
            F.bool_or(F.col("stage") == PAID).alias("has_paid"),
        )
    )
    function_window = Window.partitionBy(*REPORT_KEY, "function_label")
    return (
        totals.withColumn("has_paid", F.bool_or("has_paid").over(function_window))
        .withColumn("rate_pct", rounded_percent("if(has_paid, paid, 0)", "committed"))
        .drop("has_paid")
    )


def function_drilldown(ledger: DataFrame, year: int, function: str) -> DataFrame:
    """Sum one function's committed and paid ``amount`` per entity and subfunction.

    Rows with a null subfunction hold the reported function-level amount, not a computed subtotal.
    """
    filtered = filter_ledger(
        filter_named_entities(ledger), years=year, stages=_STAGES, functions=function
    )
    return filtered.groupBy("entity", "subfunction_label", "stage").agg(
        total().alias("amount")
    )


def rate_spread(rates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, min, max and sample standard deviation of ``execution_rates``.

    The mean and standard deviation use unrounded rates and are rounded after aggregation.
    """
    unrounded = rates.withColumn("rate", percent("paid", "committed")).filter(
        "rate IS NOT NULL"
    )
    return unrounded.groupBy(*group_keys).agg(
        F.count("*").alias("entity_count"),
        F.round(round_float_noise(F.avg("rate")), RATE_PLACES).alias("mean_pct"),
        F.min("rate_pct").alias("min_pct"),
        F.max("rate_pct").alias("max_pct"),
        F.round(round_float_noise(F.stddev_samp("rate")), RATE_PLACES).alias(
            "stddev_pct"
        ),
    )


def execution_dispersion(
    ledger: DataFrame, year: int, min_entities: int = 15
) -> DataFrame:
    """Return rate statistics for functions with rates from at least ``min_entities`` entities."""
    rate_stats = rate_spread(
        execution_rates(ledger, year, ["entity", "function_label"]), ["function_label"]
    )
    return rate_stats.filter(F.col("entity_count") >= min_entities)


def execution_vs_peers(ledger: DataFrame, year: int) -> DataFrame:
    """Compare each entity's rate per function with the peer mean, in percentage points."""
    rates = execution_rates(ledger, year, ["entity", "function_label"]).drop(*_MEASURES)
    comparison = with_peer_statistics(
        rates, ["function_label"], peer_mean_pct=mean_of_rounded("rate_pct")
    )
    return comparison.filter("rate_pct IS NOT NULL").withColumn(
        "difference_pp", F.expr("rate_pct - peer_mean_pct")
    )


def focus_lag_ranking(
    ledger: DataFrame, year: int, focus: str, match: Match = "exact"
) -> DataFrame:
    """Rank all functions by how far the focus entity lags the peer mean, with nulls last."""
    rates = execution_rates(ledger, year)
    peer_means = rates.groupBy("function_label").agg(
        mean_of_rounded("rate_pct").alias("peer_mean_pct")
    )
    focus_rates = rates.filter(matches_entity(focus, match))
    keys = ["function_label", "entity", "state_code"]
    comparison = peer_means.join(focus_rates, "function_label", "left").selectExpr(
        *keys, "rate_pct", "peer_mean_pct", "rate_pct - peer_mean_pct AS difference_pp"
    )
    ranked = with_row_number(
        comparison, ascending(round_float_noise("difference_pp"), *keys)
    )
    return ranked.select(F.col("position").cast("int"), *comparison.columns)


def relative_execution_index(
    ledger: DataFrame, year: int, functions: Sequence[str]
) -> DataFrame:
    """Index each entity's rate in each of ``functions`` against the peer mean (mean = 100).

    An entity without a rate scores zero and is excluded from the mean.
    """
    keys = ["entity", "function_code"]
    totals = aggregate_function_totals(ledger, keys, _MEASURES, year, functions)
    rates = totals.select(*keys, percent("paid", "committed").alias("rate"))
    function_codes = F.lit(list(functions)).cast("array<string>")
    entities = filter_named_entities(ledger).select("entity").distinct()
    entity_functions = entities.withColumn(
        "function_code", F.explode(F.array_distinct(function_codes))
    )
    comparison = with_peer_statistics(
        entity_functions.join(rates, keys, "full"),
        ["function_code"],
        mean=F.avg("rate"),
    )
    return comparison.select(
        *keys,
        F.array_position(function_codes, F.col("function_code"))
        .cast("int")
        .alias("list_position"),
        F.expr("try_divide(100 * coalesce(rate, 0), coalesce(mean, 1))").alias(
            "entity_index"
        ),
        F.lit(100.0).alias("peer_index"),
    )


def execution_index_series(
    ledger: DataFrame, year: int, functions: Sequence[str]
) -> DataFrame:
    """Unpivot ``relative_execution_index`` into two series for a radar chart."""
    return unpivot_to_series(
        relative_execution_index(ledger, year, functions),
        ["entity", "function_code", "list_position"],
        {"entity_index": "focus", "peer_index": "peer_mean"},
        "execution_index",
    )


def execution_volatility(ledger: DataFrame, years: Years) -> DataFrame:
    """Summarise the rate range and absolute year-over-year changes per entity and function."""
    keys = ["entity", "function_code"]
    rates = execution_rates(
        filter_named_entities(ledger), years, [*keys, "fiscal_year"]
    )
    previous_year_window = (
        Window.partitionBy(*keys).orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    absolute_change = F.abs(
        F.col("rate_pct") - F.max("rate_pct").over(previous_year_window)
    )
    return (
        rates.withColumn("swing", absolute_change)
        .groupBy(*keys)
        .agg(
            F.count("rate_pct").alias("year_count"),
            F.min("rate_pct").alias("min_pct"),
            F.max("rate_pct").alias("max_pct"),
            F.round(F.max("swing"), RATE_PLACES).alias("largest_swing_pp"),
            mean_of_rounded("swing").alias("mean_swing_pp"),
        )
        .filter("year_count > 1")
    )
