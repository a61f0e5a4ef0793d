"""Forecast next year's execution rate for every entity and function.

Rates are noisy and revert to their function's typical level, so last year's rate alone is a poor
predictor. The forecast is the function's median plus a weighted sum of three deviation features:
``habit`` (entity mean), ``record`` (entity-function mean) and ``latest`` (previous year).
The weights are chosen to minimise mean absolute error in a backtest on the last known year.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.robust import QuantizationGrid
from outlay.operators.execution import unrounded_rates
from outlay.sources.store import write_table, write_tables
from outlay.workspace import checkpointed

_SERIES_KEY = ["entity", "function_code"]
_RATE_GRID = QuantizationGrid(step=0.1)
_MIN_SPREAD = 0.5

# Clip deviations to this many spreads so that one reporting error cannot dominate the entity mean.
_MAX_DEVIATION = 2
# Pseudo-count of zero deviations that shrinks the entity mean when the history is short.
_HABIT_PRIOR = 3

_FEATURES = ("habit", "record", "latest")
_Weights = tuple[float, ...]
_DEFAULT_WEIGHTS = (0.75, 0.25, 0.0)
_CANDIDATE_WEIGHTS = [
    weights
    for weights in product((0.0, 0.25, 0.5, 0.75, 1.0), repeat=3)
    if sum(weights) <= 1
]


def forecast_execution(
    ledger: DataFrame, year: int, output_dir: str
) -> dict[str, DataFrame]:
    """Forecast ``year`` from prior years, for each entity-function pair with a previous-year rate.

    Overwrites and returns the ``forecasts``, ``model`` and ``errors`` tables. ``errors`` compares
    the mean absolute error with a naive previous-year baseline, where the actual rate is known.
    """
    observed = unrounded_rates(ledger.filter(F.col("fiscal_year") <= year)).filter(
        "committed > 0"
    )
    rates = checkpointed(observed.select(*_SERIES_KEY, "fiscal_year", "rate"))
    function_stats = checkpointed(
        rates.filter(F.col("fiscal_year") < year)
        .groupBy("function_code")
        .agg(
            _RATE_GRID.median("rate").alias("median_pct"),
            F.greatest(_RATE_GRID.spread("rate"), F.lit(_MIN_SPREAD)).alias(
                "spread_pp"
            ),
        )
    )
    weights = _select_best_weights(_build_features(rates, function_stats, year - 1))
    predictions = _build_features(rates, function_stats, year).selectExpr(
        *_SERIES_KEY,
        "previous_pct",
        "actual_pct",
        f"{_prediction_sql(weights)} AS predicted_pct",
    )
    forecasts = write_table(predictions, f"{output_dir}/forecasts")
    errors = forecasts.selectExpr(
        "count(actual_pct) AS tested_rows",
        "avg(abs(predicted_pct - actual_pct)) AS model_error_pp",
        "avg(abs(previous_pct - actual_pct)) AS repeat_error_pp",
    )
    model = function_stats.withColumns(
        {f"{name}_weight": F.lit(weight) for name, weight in zip(_FEATURES, weights)}
    )
    written_tables = write_tables([("model", model), ("errors", errors)], output_dir)
    return {"forecasts": forecasts, **written_tables}


def _build_features(
    rates: DataFrame, function_stats: DataFrame, year: int
) -> DataFrame:
    """Build each pair's features from data before ``year``, with the target ``actual_pct``."""
    # Cast deviations to decimal so that their sums are independent of row order.
    deviation_sql = "(rate - median_pct) / spread_pp"
    clipped_sql = f"least(greatest({deviation_sql}, -{_MAX_DEVIATION}), {_MAX_DEVIATION})::decimal(6,4)"
    # The broadcast has one row per two-digit code, and each entity has at most 100 rates a year.
    series_stats = (
        rates.join(F.broadcast(function_stats), "function_code")
        .withColumn(
            "departure", F.expr(f"if(fiscal_year < {year}, {clipped_sql}, NULL)")
        )
        .repartition("entity")
        .groupBy(*_SERIES_KEY, "median_pct", "spread_pp")
        .agg(
            F.sum("departure").alias("departures"),
            F.count("departure").alias("observations"),
            F.expr(f"max(rate) FILTER (WHERE fiscal_year = {year - 1})").alias(
                "previous_pct"
            ),
            F.expr(f"max(rate) FILTER (WHERE fiscal_year = {year})").alias(
                "actual_pct"
            ),
        )
    )
    window = Window.partitionBy("entity")
    entity_mean = F.sum("departures").over(window) / (
        F.sum("observations").over(window) + _HABIT_PRIOR
    )
    features = {
        "habit": entity_mean * F.col("spread_pp"),
        "record": F.expr("try_divide(departures, observations) * spread_pp"),
        "latest": F.expr("previous_pct - median_pct"),
    }
    return series_stats.withColumns(features).filter("previous_pct IS NOT NULL")


def _prediction_sql(weights: _Weights) -> str:
    terms = (f"{weight}D * {name}" for name, weight in zip(_FEATURES, weights))
    return " + ".join(["median_pct", *terms])


def _select_best_weights(backtest: DataFrame) -> _Weights:
    """Grid-search the weights in one pass, falling back to the defaults without backtest data."""
    mae_exprs = (
        f"avg(abs({_prediction_sql(weights)} - actual_pct))"
        for weights in _CANDIDATE_WEIGHTS
    )
    scores = backtest.selectExpr(*mae_exprs).first()
    if scores[0] is None:
        return _DEFAULT_WEIGHTS
    return min(zip((round(score, 6) for score in scores), _CANDIDATE_WEIGHTS))[1]
