"""Unprocessed commitments: amounts committed but not verified for payment within the year.

Small commitments produce noisy percentages, so rankings apply a minimum commitment threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.ratios import mean_of_rounded, rounded_percent, total
from outlay.operators.ledger import (
    MEASURE_STAGES,
    Years,
    aggregate_function_totals,
    filter_named_entities,
    filter_ledger,
    stage_total,
)
from outlay.operators.peers import with_peer_statistics
from outlay.operators.ranking import descending, top_n, top_n_per_group
from outlay.schemas import TOTAL_TYPE
from outlay.vocabulary import COMMITTED, FUNCTION, PAID, UNPROCESSED, VERIFIED_UNPAID

MATERIAL_COMMITMENT = 1_000_000


def compute_unprocessed_shares(
    ledger: DataFrame, years: Years, keys: Sequence[str]
) -> DataFrame:
    """Compute ``committed``, ``unprocessed`` and the rounded ``unprocessed_pct`` by ``keys``."""
    totals = aggregate_function_totals(
        ledger, keys, ["committed", "unprocessed"], years
    )
    return totals.withColumn(
        "unprocessed_pct", rounded_percent("unprocessed", "committed")
    )


def unprocessed_ratio(ledger: DataFrame, year: int) -> DataFrame:
    """Compute the unprocessed share for each entity and function with a positive commitment."""
    keys = ["entity", "state_code", "function_label"]
    return compute_unprocessed_shares(ledger, year, keys).filter("committed > 0")


def _filter_material_shares(shares: DataFrame, min_committed: int) -> DataFrame:
    return shares.filter(F.col("committed") >= min_committed).filter(
        "unprocessed_pct IS NOT NULL"
    )


def rank_unprocessed_shares(
    ledger: DataFrame,
    year: int,
    min_committed: int = MATERIAL_COMMITMENT,
    n: int = 20,
    keys: Sequence[str] = ("entity", "function_label"),
    drop_null: bool = True,
) -> DataFrame:
    """Return the top ``n`` unprocessed shares, aggregated by ``keys``.

    Null shares are dropped if ``drop_null`` is set and sorted last otherwise.
    """
    candidates = compute_unprocessed_shares(ledger, year, keys).filter(
        F.col("committed") >= min_committed
    )
    if drop_null:
        candidates = candidates.filter("unprocessed_pct IS NOT NULL")
    return top_n(candidates, descending("unprocessed_pct", *keys), n)


def find_recurring_unprocessed(
    ledger: DataFrame,
    years: Years,
    min_committed: int = MATERIAL_COMMITMENT,
    n: int = 20,
) -> DataFrame:
    """Find entities that appear more than once across their state's yearly top ``n`` rankings."""
    group_keys = ["state_code", "fiscal_year"]
    candidate_keys = ["entity", "function_code"]
    with_state = filter_named_entities(ledger).filter("state_code IS NOT NULL")
    candidates = _filter_material_shares(
        compute_unprocessed_shares(with_state, years, group_keys + candidate_keys),
        min_committed,
    )
    top_shares = top_n_per_group(
        candidates, group_keys, descending("unprocessed_pct", *candidate_keys), n
    )
    return (
        top_shares.groupBy("entity", "state_code")
        .agg(
            F.count("*").alias("appearances"),
            F.count_distinct("function_code").alias("function_count"),
            F.count_distinct("fiscal_year").alias("year_count"),
        )
        .filter("appearances > 1")
    )


def converging_warnings(
    ledger: DataFrame, year: int, min_committed: int = MATERIAL_COMMITMENT
) -> DataFrame:
    """Find functions with an execution rate below the peer mean and unprocessed share above it."""
    keys = ["entity", "function_code"]
    metrics = aggregate_function_totals(
        ledger, keys, ["committed", "paid", "unprocessed"], year
    ).withColumns(
        {
            "rate_pct": rounded_percent("paid", "committed"),
            "unprocessed_pct": rounded_percent("unprocessed", "committed"),
        }
    )
    with_peer_means = with_peer_statistics(
        metrics,
        ["function_code"],
        peer_rate_pct=mean_of_rounded("rate_pct"),
        peer_unprocessed_pct=mean_of_rounded("unprocessed_pct"),
    )
    flagged = _filter_material_shares(with_peer_means, min_committed).filter(
        "rate_pct < peer_rate_pct AND unprocessed_pct > peer_unprocessed_pct"
    )
    return flagged.select(
        *keys,
        "committed",
        "rate_pct",
        "peer_rate_pct",
        "unprocessed_pct",
        "peer_unprocessed_pct",
    )


def check_overpayment_carryover(ledger: DataFrame) -> DataFrame:
    """Find payments that exceed commitments and check if prior-year arrears cover the excess."""
    stages = [COMMITTED, PAID, UNPROCESSED, VERIFIED_UNPAID]
    function_rows = filter_ledger(
        filter_named_entities(ledger), stages=stages, levels=FUNCTION
    )
    # Shift arrears to the following year, when they are due, to avoid a self-join.
    shifted = function_rows.withColumn(
        "is_arrears", F.col("stage").isin(UNPROCESSED, VERIFIED_UNPAID)
    )
    shifted = shifted.withColumn(
        "fiscal_year", F.expr("try_add(fiscal_year, int(is_arrears))")
    )
    keys = ["entity", "fiscal_year", "function_code"]
    totals = shifted.groupBy(*keys).agg(
        stage_total("committed"),
        stage_total("paid"),
        total(where="is_arrears").alias("carried_over"),
    )
    excess = F.expr("paid - committed").cast(TOTAL_TYPE)
    coverage_status = (
        F.when(F.isnull("carried_over"), "unknown")
        .when(F.col("carried_over") >= excess, "covered")
        .otherwise("uncovered")
    )
    return totals.filter("committed > 0 AND paid > committed").select(
        *keys,
        "committed",
        "paid",
        excess.alias("excess"),
        "carried_over",
        coverage_status.alias("verdict"),
    )


def reconcile_stages(ledger: DataFrame) -> DataFrame:
    """Reconcile committed, verified and paid amounts per entity, year and function.

    A residual is the difference between consecutive stages minus the declared carryover, and the
    ``bottleneck`` is the step with the larger difference. Missing amounts are treated as zero.
    """
    keys = ["entity", "fiscal_year", "function_code"]
    measures = list(MEASURE_STAGES)
    totals = aggregate_function_totals(
        filter_named_entities(ledger), keys, measures
    ).fillna(0, measures)
    bottleneck = (
        F.when(F.expr("paid >= committed"), "none")
        .when(F.expr("committed - verified >= verified - paid"), "verification")
        .otherwise("payment")
    )
    return totals.withColumns(
        {
            "verification_residual": F.expr("committed - verified - unprocessed").cast(
                TOTAL_TYPE
            ),
            "payment_residual": F.expr("verified - paid - processed").cast(TOTAL_TYPE),
            "bottleneck": bottleneck,
        }
    )
