"""Test effects and clipped means against reference values, and forecasts against held-out years."""

import statistics
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from outlay.models.anomalies import report_anomaly_scores
from outlay.models.clipping import clipped_peer_mean
from outlay.models.estimate import estimate_partial_year
from outlay.models.forecast import forecast_execution
from outlay.queries import models
from outlay.queries.defaults import load_cleaned_expenses
from outlay.queries.sql_parts import WITH_LEDGER, stage_totals_sql
from outlay.vocabulary import COMMITTED, PAID
from tests.support import plain
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import make_execution_rows, make_ledger, run_duckdb

FIGURES_SQL = f"""{WITH_LEDGER}
SELECT * FROM {stage_totals_sql("entity, fiscal_year, function_code", "entity IS NOT NULL")}
WHERE paid IS NOT NULL
"""


def query_stage_totals(data_dir: str) -> list[dict]:
    return run_duckdb(data_dir, FIGURES_SQL).to_pylist()


def query_observations(data_dir: str) -> list[dict]:
    return [row for row in query_stage_totals(data_dir) if (row["committed"] or 0) > 0]


def reference_clipping_stats(rates: list[Fraction]) -> tuple:
    """Return the count and mean before and after sigma clipping, using exact arithmetic."""
    inliers, previous_inliers = rates, None
    while len(inliers) > 1 and inliers != previous_inliers:
        mean, variance = statistics.mean(inliers), statistics.variance(inliers)
        previous_inliers, inliers = inliers, [
            rate for rate in inliers if (rate - mean) ** 2 <= 9 * variance
        ]
    return (
        len(rates),
        float(statistics.mean(rates)),
        len(inliers),
        float(statistics.mean(inliers)),
    )


def scale_amounts(ledger, condition, factor: int):
    amount = F.when(condition, F.col("amount") * factor).otherwise(F.col("amount"))
    return ledger.withColumn("amount", amount.cast("decimal(18,2)"))


def test_each_effect_is_optimal_given_other_effects(spark, data_dir):
    observations = [
        row
        for row in query_observations(data_dir)
        if 2020 <= row["fiscal_year"] <= 2024
    ]
    actual = rows(models.entity_function_effects(spark, data_dir))
    effects = {(kind, member): effect for kind, member, _, _, effect in actual}
    columns = {"entity": "entity", "function": "function_code"}
    mean = sum(row["exact_rate"] for row in observations) / max(len(observations), 1)
    expected = []
    for kind, other_kind in (("entity", "function"), ("function", "entity")):
        for (member,), group in plain.group_records(
            observations, columns[kind]
        ).items():
            other_effects_sum = sum(
                effects[other_kind, row[columns[other_kind]]] for row in group
            )
            residual_sum = (
                sum(row["exact_rate"] - mean for row in group) - other_effects_sum
            )
            assert effects[kind, member] == pytest.approx(
                residual_sum / (len(group) + 1), abs=1e-5, rel=0
            )
            expected.append((kind, member, len(group), mean))
    assert_same_rows((row[:4] for row in actual), expected)


def test_clipped_means_match_reference(spark, data_dir):
    stage_totals = [row for row in query_stage_totals(data_dir) if row["committed"]]
    expected = [
        (
            *key,
            *reference_clipping_stats(
                [
                    100 * Fraction(row["paid"]) / Fraction(row["committed"])
                    for row in group
                ]
            ),
        )
        for key, group in plain.group_records(
            stage_totals, "fiscal_year", "function_code"
        ).items()
    ]
    assert_same_rows(models.clipped_peer_mean(spark, data_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_clipping_handles_heavy_tails_constant_rates_and_boundary_values(spark):
    rng = Random(8)
    payments = {
        "01": [int(rng.paretovariate(1.5) * 30) for _ in range(200)]
        + [10**15, -(10**9)],
        "02": [7] * 60,
        "03": [7],
        "04": [7] * 20 + [8],
        "05": [11] * 17 + [10, 12],
    }
    expenses = [
        row
        for code, amounts in payments.items()
        for i, paid in enumerate(amounts)
        for row in make_execution_rows(f"Town {i}", code, 30, paid)
    ]
    expected = [
        (
            2024,
            code,
            *reference_clipping_stats([Fraction(100 * paid, 30) for paid in amounts]),
        )
        for code, amounts in payments.items()
    ]
    assert_same_rows(clipped_peer_mean(make_ledger(spark, expenses)), expected)


def test_every_entity_function_pair_with_prior_year_rate_gets_finite_forecast(
    spark, data_dir
):
    rates = {
        (row["entity"], row["function_code"], row["fiscal_year"]): row["exact_rate"]
        for row in query_observations(data_dir)
    }
    expected = [
        (entity, code, rate, rates.get((entity, code, 2024)), True)
        for (entity, code, year), rate in rates.items()
        if year == 2023
    ]
    actual = models.execution_rate_forecast(spark, data_dir)
    assert_same_rows(
        actual.withColumn("predicted_pct", F.abs("predicted_pct") < 1e30), expected
    )


def test_forecast_beats_naive_baseline_without_data_leakage(
    spark, medium_dir, tmp_path
):
    ledger = load_cleaned_expenses(spark, medium_dir)
    tables = forecast_execution(ledger, 2024, f"{tmp_path}/a")
    eval_rows = [row[2:] for row in rows(tables["forecasts"]) if row[3] is not None]
    model_mae, baseline_mae = (
        statistics.fmean(abs(row[i] - row[1]) for row in eval_rows) for i in (2, 0)
    )
    assert model_mae < 0.8 * baseline_mae
    assert_same_rows(tables["errors"], [(len(eval_rows), model_mae, baseline_mae)])

    perturbed = scale_amounts(
        ledger, F.expr("fiscal_year >= 2024 AND amount % 2 < 1"), 3
    ).repartition(5)
    rerun_tables = forecast_execution(perturbed, 2024, f"{tmp_path}/b")
    old_forecasts, new_forecasts = (
        rows(run["forecasts"].drop("actual_pct")) for run in (tables, rerun_tables)
    )
    assert old_forecasts == new_forecasts
    assert rows(rerun_tables["model"]) == rows(tables["model"])


def test_every_entity_with_prior_year_payments_gets_finite_estimate(spark, data_dir):
    reports = plain.group_records(query_stage_totals(data_dir), "entity", "fiscal_year")
    totals = {key: sum(row["paid"] for row in group) for key, group in reports.items()}
    expected = [
        (entity, paid, totals.get((entity, 2025)), True)
        for (entity, year), paid in totals.items()
        if year == 2024 and paid > 0
    ]
    actual = models.partial_year_estimate(spark, data_dir)
    is_finite = F.col("estimated_paid").between(0, 1e60)
    assert_same_rows(actual.withColumn("estimated_paid", is_finite), expected)


def test_estimate_beats_naive_baseline(spark, medium_dir, tmp_path):
    tables = estimate_partial_year(
        load_cleaned_expenses(spark, medium_dir), 2025, str(tmp_path)
    )
    eval_rows = [
        tuple(map(float, row[1:]))
        for row in rows(tables["estimates"])
        if (row[2] or 0) > 0
    ]
    model_error, baseline_error = (
        statistics.median(abs(row[i] / row[1] - 1) for row in eval_rows) for i in (2, 0)
    )
    assert model_error < 0.8 * baseline_error
    assert rows(tables["errors"]) == [
        pytest.approx((len(eval_rows), model_error, baseline_error), abs=1e-4)
    ]


def test_entity_estimate_ignores_its_own_target_year_amounts(
    spark, small_dir, tmp_path
):
    ledger = load_cleaned_expenses(spark, small_dir)
    before = estimate_partial_year(ledger, 2025, f"{tmp_path}/a")["estimates"]
    lowest_ratio_entity = before.agg(
        F.expr("min_by(entity, reported_paid / estimated_paid)")
    ).first()[0]
    perturbed = scale_amounts(
        ledger,
        (F.col("entity") == lowest_ratio_entity) & (F.col("fiscal_year") == 2025),
        50,
    )
    after = estimate_partial_year(perturbed, 2025, f"{tmp_path}/b")["estimates"]
    old_estimates, new_estimates = (
        dict(rows(table, "entity", "estimated_paid")) for table in (before, after)
    )
    assert (
        old_estimates != new_estimates
        and old_estimates[lowest_ratio_entity] == new_estimates[lowest_ratio_entity]
    )


def test_every_report_gets_finite_score_and_unique_rank(spark, data_dir):
    scores = models.report_anomaly_scores(spark, data_dir)
    reports_sql = "SELECT DISTINCT entity, fiscal_year, true FROM expenses WHERE entity IS NOT NULL"
    actual = scores.select(
        "entity", "fiscal_year", F.col("anomaly_score").between(0, 1e300)
    )
    assert_same_rows(actual, run_duckdb(data_dir, reports_sql))
    ranks = rows(scores, "fiscal_year", "position")
    assert len(set(ranks)) == len(ranks)


def test_injected_anomalies_rank_in_top_three(spark, medium_dir):
    ledger = load_cleaned_expenses(spark, medium_dir)
    entity_stats = (
        report_anomaly_scores(ledger)
        .groupBy("entity")
        .agg(F.count("*").alias("years"), F.max("anomaly_score").alias("worst"))
    )
    entity_a, entity_b = (
        row.entity for row in entity_stats.filter("years >= 5").orderBy("worst").take(2)
    )
    # Inject anomalies: one report in cents instead of currency units, one with 10x commitments.
    perturbed = scale_amounts(
        ledger, (F.col("entity") == entity_a) & (F.col("fiscal_year") == 2022), 100
    )
    is_commitment = F.expr("fiscal_year = 2023 AND stage = 'Despesas Empenhadas'")
    perturbed = scale_amounts(
        perturbed, (F.col("entity") == entity_b) & is_commitment, 10
    )
    top_anomalies = report_anomaly_scores(perturbed).filter("position <= 3")
    assert {
        (entity_a, 2022, "paid_per_capita"),
        (entity_b, 2023, "execution_rate"),
    } <= set(rows(top_anomalies, "entity", "fiscal_year", "main_signal"))


def test_most_randomly_injected_anomalies_rank_in_top_decile(spark, medium_dir):
    ledger = load_cleaned_expenses(spark, medium_dir)
    reports = rows(
        ledger.filter("entity IS NOT NULL").select("entity", "fiscal_year").distinct()
    )
    target_reports = Random(1).sample(reports, 45)
    perturbed = ledger
    # Inject anomalies: cents instead of currency units, 10x commitments, and 5x payments.
    anomaly_specs = [
        (100, "true"),
        (10, f"stage = '{COMMITTED}'"),
        (5, f"stage = '{PAID}'"),
    ]
    for offset, (factor, predicate) in enumerate(anomaly_specs):
        report_keys = [f"{year} {entity}" for entity, year in target_reports[offset::3]]
        is_target = F.concat_ws(" ", "fiscal_year", "entity").isin(report_keys)
        perturbed = scale_amounts(perturbed, is_target & F.expr(predicate), factor)
    reports_per_year = Counter(year for _, year in reports)
    ranked = rows(report_anomaly_scores(perturbed), "entity", "fiscal_year", "position")
    flagged = {
        (entity, year)
        for entity, year, position in ranked
        if position <= reports_per_year[year] / 10
    }
    assert len(flagged.intersection(target_reports)) >= 0.8 * len(target_reports)
