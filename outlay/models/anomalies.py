"""Compute anomaly scores to prioritize reports for audit.

Several signals are derived from each report. Each is converted to robust z-scores against the other
reports of the same year and against the entity's own history, after removing year effects shared by
all entities, such as inflation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.ratios import total, round_float_noise
from outlay.functions.robust import QuantizationGrid
from outlay.operators.ledger import filter_named_entities
from outlay.operators.ranking import descending, with_row_number
from outlay.schemas import REPORT_KEY
from outlay.vocabulary import COMMITTED, FUNCTION, FUNCTIONS_TOTAL, PAID, UNPROCESSED
from outlay.workspace import checkpointed


@dataclass(frozen=True)
class _Signal:
    """An anomaly signal defined by a SQL expression.

    ``least_spread`` is a floor on the spread, so that trivial deviations in a near-constant signal
    do not produce large z-scores.
    """

    name: str
    value: str
    least_spread: float
    compares_with_peers: bool = True


_SIGNALS = (
    _Signal("paid_per_capita", "ln(paid) - ln(population)", 0.05),
    _Signal("execution_rate", "try_divide(paid, committed)", 0.02),
    _Signal(
        "unprocessed_share", "try_divide(coalesce(unprocessed, 0), committed)", 0.02
    ),
    _Signal("function_concentration", "try_divide(paid_squares, paid * paid)", 0.02),
    _Signal(
        "gap_to_reported_total", "try_divide(paid, coalesce(reported, paid)) - 1", 0.05
    ),
    # Cities naturally vary in size, so these two are only compared with the entity's own history.
    _Signal("population", "ln(population)", 0.05, compares_with_peers=False),
    _Signal("line_count", "ln(line_count)", 0.1, compares_with_peers=False),
)
_SIGNAL_GRID = QuantizationGrid(step=0.001)

# Fallback z-score for a signal that cannot be computed, e.g. with no payments or no population.
_MISSING_SIGNAL_SCORE = 5.0


def report_anomaly_scores(ledger: DataFrame) -> DataFrame:
    """Return each report's ``anomaly_score``, ``main_signal`` and ``position`` within its year.

    ``peer_score`` and ``history_score`` are root mean squares of the signals' z-scores, so a
    typical report scores about 1. The anomaly score combines both; position 1 has the highest audit
    priority. The history score is null for an entity with a single report.
    """
    z_scores = _with_history_z_scores(
        _with_peer_z_scores(checkpointed(_compute_signals(ledger)))
    )
    signal_names = F.lit([signal.name for signal in _SIGNALS])
    abs_z = F.expr(
        "zip_with(peer_z, history_z, (peer, own) -> greatest(abs(peer), abs(own)))"
    )
    scores = z_scores.select(
        *REPORT_KEY,
        _root_mean_square("peer_z").alias("peer_score"),
        _root_mean_square("history_z").alias("history_score"),
        signal_names[F.array_position(abs_z, F.array_max(abs_z)) - 1].alias(
            "main_signal"
        ),
    )
    combined_score = F.expr(
        "hypot(peer_score, coalesce(history_score, peer_score)) / sqrt(2)"
    )
    scored = scores.withColumn("anomaly_score", round_float_noise(combined_score))
    ranked = with_row_number(
        scored, descending("anomaly_score", "entity"), within=["fiscal_year"]
    )
    return ranked.select(
        *REPORT_KEY,
        "anomaly_score",
        "peer_score",
        "history_score",
        "main_signal",
        "position",
    )


def _compute_signals(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per report, with a column for each signal."""
    measure_filters = {
        "committed": f"stage = '{COMMITTED}' AND code IS NOT NULL",
        "paid": f"stage = '{PAID}' AND code IS NOT NULL",
        "unprocessed": f"stage = '{UNPROCESSED}' AND code IS NOT NULL",
        "reported": f"stage = '{PAID}' AND account = '{FUNCTIONS_TOTAL}'",
    }
    function_totals = (
        filter_named_entities(ledger)
        .withColumn(
            "code", F.when(F.col("account_level") == FUNCTION, F.col("function_code"))
        )
        .groupBy(*REPORT_KEY, "code")
        .agg(
            *(
                total(where=condition).alias(name)
                for name, condition in measure_filters.items()
            ),
            F.max("population").alias("population"),
            F.count("*").alias("line_count"),
        )
    )
    report_totals = function_totals.groupBy(*REPORT_KEY).agg(
        *(F.sum(name).cast("double").alias(name) for name in measure_filters),
        F.expr("sum(pow(paid, 2))").alias("paid_squares"),
        F.max("population").alias("population"),
        F.sum("line_count").alias("line_count"),
    )
    return report_totals.selectExpr(
        *REPORT_KEY, *(f"{s.value} AS {s.name}" for s in _SIGNALS)
    )


def _signal_spreads() -> Column:
    """Build an array aggregate of each signal's robust spread, floored at ``least_spread``."""
    floored = (
        F.greatest(_SIGNAL_GRID.spread(s.name), F.lit(s.least_spread)) for s in _SIGNALS
    )
    return F.array(*floored)


def _with_peer_z_scores(signals: DataFrame) -> DataFrame:
    """Centre each signal on its yearly median and add the robust z-scores as ``peer_z``."""
    medians = F.array(*(_SIGNAL_GRID.median(signal.name) for signal in _SIGNALS))
    yearly_stats = signals.groupBy("fiscal_year").agg(
        medians.alias("median"), _signal_spreads().alias("spread")
    )
    centred_exprs = [
        f"{signal.name} - median[{i}]" for i, signal in enumerate(_SIGNALS)
    ]
    z_score_exprs = (
        (
            f"coalesce(({centred_exprs[i]}) / spread[{i}], {_MISSING_SIGNAL_SCORE})"
            if signal.compares_with_peers
            else "NULL"
        )
        for i, signal in enumerate(_SIGNALS)
    )
    return signals.join(F.broadcast(yearly_stats), "fiscal_year").selectExpr(
        *REPORT_KEY,
        f"array({', '.join(z_score_exprs)}) AS peer_z",
        *(f"{expr} AS {signal.name}" for expr, signal in zip(centred_exprs, _SIGNALS)),
    )


def _with_history_z_scores(centred: DataFrame) -> DataFrame:
    """Add ``history_z``, each signal's robust z-score relative to the entity's own median."""
    # Each window partition holds one row per year for a single entity.
    window = "OVER (PARTITION BY entity)"
    signal_names = [signal.name for signal in _SIGNALS]
    deviation_exprs = (
        f"if(count({n}) {window} > 1, {n} - median({n}) {window}, NULL) AS {n}"
        for n in signal_names
    )
    deviations = checkpointed(
        centred.selectExpr(*REPORT_KEY, "peer_z", *deviation_exprs)
    )
    return deviations.withColumn(
        "spread", deviations.agg(_signal_spreads()).scalar()
    ).withColumn(
        "history_z",
        F.zip_with(
            F.array(*signal_names), "spread", lambda value, spread: value / spread
        ),
    )


def _root_mean_square(array_col: str) -> Column:
    non_null = f"array_compact({array_col})"
    sum_of_squares = (
        f"aggregate({non_null}, 0D, (so_far, value) -> so_far + value * value)"
    )
    return F.expr(f"sqrt(try_divide({sum_of_squares}, size({non_null})))")
