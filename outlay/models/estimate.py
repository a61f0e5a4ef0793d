"""Estimate every entity's payments for a partially reported year.

An entity's baseline level is the median of its last three totals, projected forward at the median
growth rate, which limits the impact of one outlier year. The estimate is that level times the
median growth of the entities that have reported. Growth is computed out of fold, so the reported
value used to evaluate an estimate never leaks into it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.ratios import total
from outlay.functions.robust import QuantizationGrid
from outlay.operators.ledger import filter_named_entities, filter_ledger
from outlay.sources.store import write_table
from outlay.vocabulary import FUNCTION, PAID
from outlay.workspace import checkpointed

_FOLDS = 10
_HISTORY_LAGS = (1, 2, 3)
_LOG_GROWTH_GRID = QuantizationGrid(step=0.0005)
_ERROR_GRID = QuantizationGrid(step=0.0001)


def estimate_partial_year(
    ledger: DataFrame, year: int, output_dir: str
) -> dict[str, DataFrame]:
    """Estimate payments in ``year`` for every entity with a positive total in the previous year.

    Overwrites and returns the ``estimates`` and ``errors`` tables. ``errors`` compares the median
    relative error with a naive previous-year baseline, where the reported value is known.
    """
    totals = checkpointed(_yearly_totals(ledger, year))
    median_log_growth = _LOG_GROWTH_GRID.median("ln(paid_1) - ln(paid_2)")
    log_growth = totals.agg(F.coalesce(median_log_growth, F.lit(0.0))).first()[0]

    projected_sql = ", ".join(
        f"ln(paid_{lag}) + {(lag - 1) * log_growth}D" for lag in _HISTORY_LAGS
    )
    median_sql = (
        "(history[(size(history) - 1) div 2] + history[size(history) div 2]) / 2"
    )
    levels = totals.withColumn(
        "history", F.expr(f"sort_array(array_compact(array({projected_sql})))")
    )
    levels = levels.withColumns(
        {"level": F.expr(median_sql), "fold": F.pmod(F.hash("entity"), F.lit(_FOLDS))}
    )
    estimated = levels.join(
        F.broadcast(_out_of_fold_growth(levels)), "fold", "left"
    ).selectExpr(
        "entity",
        "paid_1 AS previous_paid",
        "paid_0 AS reported_paid",
        f"exp(level + coalesce(growth, {log_growth}D)) AS estimated_paid",
    )
    estimates = write_table(estimated, f"{output_dir}/estimates")
    errors = estimates.filter("reported_paid > 0").agg(
        F.count("*").alias("tested_rows"),
        _ERROR_GRID.median("abs(estimated_paid / reported_paid - 1)").alias(
            "model_error"
        ),
        _ERROR_GRID.median("abs(double(previous_paid) / reported_paid - 1)").alias(
            "repeat_error"
        ),
    )
    return {
        "estimates": estimates,
        "errors": write_table(errors, f"{output_dir}/errors"),
    }


def _yearly_totals(ledger: DataFrame, year: int) -> DataFrame:
    """Pivot each entity's payments into ``paid_<n>``, its total ``n`` years before ``year``."""
    years = {f"paid_{lag}": year - lag for lag in (0, *_HISTORY_LAGS)}
    payments = filter_ledger(
        filter_named_entities(ledger),
        years=years.values(),
        stages=PAID,
        levels=FUNCTION,
    )
    sums = (
        total(where=f"fiscal_year = {value}").alias(name)
        for name, value in years.items()
    )
    return payments.groupBy("entity").agg(*sums).filter("paid_1 > 0")


def _out_of_fold_growth(levels: DataFrame) -> DataFrame:
    """Return, per ``fold``, the median log ``growth`` of reporting entities in the other folds."""
    histogram = (
        levels.filter("paid_0 > 0")
        .groupBy("fold", _LOG_GROWTH_GRID.snap("ln(paid_0) - level").alias("growth"))
        .count()
    )
    other_folds = F.expr(f"explode(array_remove(sequence(0, {_FOLDS - 1}), fold))")
    return (
        histogram.select(other_folds.alias("fold"), "growth", "count")
        .groupBy("fold")
        .agg(F.percentile("growth", 0.5, F.col("count")).alias("growth"))
    )
