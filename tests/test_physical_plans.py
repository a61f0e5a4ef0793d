"""Test physical plan properties that matter at scale but go unnoticed on small datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from outlay.operators import catalog, execution, per_capita, shares, unprocessed
from outlay.plans.dashboard import refresh_dashboard
from outlay.queries import loading
from outlay.queries.defaults import YEARS, load_cleaned_expenses
from outlay.sources.store import store_ledger
from outlay.sources.tables import read_table
from outlay.workspace import materialize_lookup
from tests.support.statements import REPORTS, SQL_STATEMENTS

JOBS = ("loading", "reporting", "streams")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    return store_ledger(
        load_cleaned_expenses(spark, small_dir), str(tmp_path_factory.mktemp("ledger"))
    )


@pytest.fixture(autouse=True)
def unabridged(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_execution_rates_use_one_pruned_scan_and_one_shuffle(stored):
    plan = get_final_plan(execution.execution_rates(stored, 2024))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024[^\]]*= function", plan)
    assert "In(stage, [Despesas Empenhadas,Despesas Pagas])" in plan
    assert "population" not in plan


def test_label_lookup_is_pruned_when_unused(spark, small_dir):
    plan = get_final_plan(
        shares.compute_function_share(
            load_cleaned_expenses(spark, small_dir), YEARS, "04"
        )
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize(
    ("indicator", "arguments"),
    [
        (execution.execution_vs_peers, [2024]),
        (per_capita.per_capita_gap, [YEARS, ["10"]]),
        (per_capita.per_capita_trend, [YEARS]),
        (shares.budget_share, [2024, "04"]),
        (shares.persistent_share_gap, [YEARS]),
        (unprocessed.converging_warnings, [2024]),
    ],
)
def test_peer_comparison_scans_once_and_reuses_exchange(stored, indicator, arguments):
    plan = get_final_plan(indicator(stored, *arguments))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_summary_aggregation_levels_share_one_scan(stored):
    summaries = catalog.approximate_profile(
        stored
    ), per_capita.compute_per_capita_means(stored, YEARS)
    for summary in summaries:
        assert get_final_plan(summary).count("FileScan") == 1


def test_dimension_values_scan_once_and_dashboard_refresh_scans_twice(
    spark, dirty_dir, tmp_path
):
    raw_df = read_table(spark, dirty_dir, "expenses")
    rows_read = spark.sparkContext.accumulator(0)
    count_row = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    instrumented_df = raw_df.filter(count_row())
    catalog.dimension_values(instrumented_df, YEARS).collect()
    assert rows_read.value == raw_df.count()
    refresh_dashboard(instrumented_df, str(tmp_path), YEARS)
    assert rows_read.value == (1 + 2) * raw_df.count()


def test_top_n_limit_is_applied_before_shuffle(stored):
    assert "TakeOrderedAndProject" in get_physical_plan(
        execution.worst_execution(stored, 2024)
    )
    per_state_plan = get_physical_plan(
        unprocessed.find_recurring_unprocessed(stored, YEARS)
    )
    assert re.search("WindowGroupLimit.*Partial", per_state_plan)


def test_indicators_avoid_cross_joins_and_row_wise_python_udfs(spark, small_dir):
    indicators = [
        name for name in SQL_STATEMENTS if not REPORTS[name].__module__.endswith(JOBS)
    ]
    with ThreadPoolExecutor(6) as pool:
        plans = pool.map(
            lambda name: get_physical_plan(REPORTS[name](spark, small_dir)), indicators
        )
    for name, plan in zip(indicators, plans):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), name


def test_csv_reports_are_parsed_without_python_udfs(spark, small_dir):
    assert not re.search(
        "Arrow|Python", get_physical_plan(loading.locale_csv_scan(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("limit", "join"), [("10000", "BroadcastHashJoin"), ("1000", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, configure, limit, join):
    configure({"spark.outlay.maxBroadcastBytes": limit})
    lookup = spark.range(10).selectExpr("id", "repeat('x', 200) AS text")
    assert join in get_physical_plan(
        spark.range(100).join(materialize_lookup(lookup), "id", "left")
    )
