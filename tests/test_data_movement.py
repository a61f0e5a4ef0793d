"""Tests that jobs over the full ledger avoid unnecessary sorts and shuffles."""

from datetime import datetime
from unittest import mock

import pytest

from outlay.operators.ledger import clean_ledger
from outlay.operators.lookups import prefiltered_left_join
from outlay.plans import dashboard
from outlay.plans.history import store_history, aggregate_version_totals
from outlay.plans.repair import repair_ledger
from outlay.plans.views import publish_views
from outlay.queries import loading, reporting
from outlay.schemas import VIEW_REQUESTS_SCHEMA
from outlay.sources.store import store_ledger
from outlay.sources.tables import read_table
from outlay.sources.writing import partitioned_writer
from outlay.vocabulary import COMMITTED, PAID
from tests.support.compare import assert_same_rows, rows
from tests.support.costs import recorded_costs
from tests.support.stops import InjectedFailure
from tests.support.tables import (
    make_expense,
    make_filing_rows,
    make_dataframe,
    write_input_tables,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Synthetic test data: 10 towns, 6 years, and accounts of all four levels.
FUNCTIONS = [f"{code} - Function" for code in range(10, 30)]
ACCOUNTS = [
    *FUNCTIONS,
    *(f"{code}.122 - Part" for code in range(10, 30)),
    "Total",
    None,
]
REPORTS = [
    (f"Town {number}", year) for number in range(10) for year in range(2020, 2026)
]
LINES = [
    make_expense(entity, account, stage, year=year)
    for entity, year in REPORTS
    for account in ACCOUNTS
    for stage in (COMMITTED, PAID)
]


@pytest.fixture
def spark(spark):
    """Return a new session without the library's tuning, like one provided by a cluster."""
    return spark.newSession()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("towns"), expenses=LINES)


@pytest.fixture
def raw(spark, folder):
    return read_table(spark, folder, "expenses")


def test_repair_compares_only_rows_of_suspected_duplicate_reports(spark, raw, tmp_path):
    with_duplicates = raw.union(raw.filter("entity = 'Town 1' AND fiscal_year = 2024"))
    with recorded_costs(spark) as costs:
        tables = repair_ledger(with_duplicates, str(tmp_path))
    assert max(costs.shuffles) < len(LINES)
    assert costs.sorted_writes("/ledger") == [False]
    assert tables["ledger"].count() == len(LINES)
    assert tables["removed"].count() == 2 * len(ACCOUNTS)


def test_repair_does_not_treat_hash_collisions_as_duplicates(spark, tmp_path):
    expenses = [
        make_expense("A", "10", stage=None),
        make_expense("A", None, stage="10"),
    ]
    colliding_df = make_dataframe(spark, "expenses", expenses)
    assert colliding_df.selectExpr("xxhash64(*)").distinct().count() == 1
    tables = repair_ledger(colliding_df, str(tmp_path))
    assert (tables["ledger"].count(), tables["removed"].count()) == (2, 0)


def test_sql_report_writes_ledger_without_sorting(spark, folder):
    with recorded_costs(spark) as costs:
        assert rows(reporting.payments_by_state(spark, folder), "paid") == [(10,)] * 4
    assert costs.sorted_writes("") == [False]


def test_concurrent_writer_limit_exceeds_partition_count(spark, raw):
    partition_columns = ["fiscal_year", "account_level"]
    with partitioned_writer(clean_ledger(raw), partition_columns):
        assert (
            int(spark.conf.get(MAX_FILE_WRITERS_KEY))
            > clean_ledger(raw).select(partition_columns).distinct().count()
        )


def test_overlapping_and_failed_writes_restore_session_config(spark, raw, configure):
    with pytest.raises(InjectedFailure), partitioned_writer(raw, ["fiscal_year"]):
        with partitioned_writer(raw, ["fiscal_year"]):
            limit = spark.conf.get(MAX_FILE_WRITERS_KEY)
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == limit
        raise InjectedFailure
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    configure({MAX_FILE_WRITERS_KEY: "0"})
    with partitioned_writer(raw, ["fiscal_year"]):
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) == "0"


def test_history_shuffles_only_reports_with_filings(
    spark, raw, as_on_a_cluster, tmp_path
):
    filing_rows = make_filing_rows(1, 10, [make_expense("Town 1", "10")])
    filings = read_table(
        spark, write_input_tables(tmp_path, late_filings=filing_rows), "late_filings"
    )
    with recorded_costs(spark) as costs:
        history = store_history(raw, filings, f"{tmp_path}/history")
    assert max(costs.shuffles) == 2 * len(ACCOUNTS)
    assert costs.sorted_writes("/history") == [False]
    initial_versions = aggregate_version_totals(history).filter("version_no = 1")
    assert_same_rows(
        initial_versions.select("status", "superseded_at", "row_count"),
        [("current", None, 2 * len(ACCOUNTS))] * (len(REPORTS) - 1)
        + [("superseded", datetime(2026, 1, 11, 1), 2 * len(ACCOUNTS))],
    )


def test_prefiltered_left_join_is_exact_despite_bitmap_collisions(
    spark, as_on_a_cluster
):
    large_df = spark.range(1000).selectExpr("nullif(id % 500, 7) AS key", "id")
    lookup_df = spark.range(40).selectExpr(
        "int(nullif(id % 30, 3)) AS key", "id AS value"
    )
    with mock.patch("outlay.operators.lookups._BITMAP_WORDS", 1):
        actual = prefiltered_left_join(large_df, lookup_df, ["key"])
    assert_same_rows(actual, rows(large_df.join(lookup_df, "key", "left")))


def test_smoke_check_writes_ledger_without_sorting(spark, folder):
    with recorded_costs(spark) as costs:
        assert reporting.ledger_smoke_check(spark, folder).count() == 20
    assert costs.sorted_writes("/ledger") == [False]


def test_store_ledger_overwrites_without_sorting(spark, raw, tmp_path):
    with recorded_costs(spark) as costs:
        for _ in range(2):
            stored = store_ledger(clean_ledger(raw), f"{tmp_path}/ledger")
    assert costs.sorted_writes("/ledger") == [False, False]
    assert_same_rows(stored, rows(clean_ledger(raw)))


def test_views_reshuffle_metrics_only_for_ranking(
    spark, raw, as_on_a_cluster, tmp_path
):
    request_rows = [
        (i, town, "Town 0", year, ["10"], "12", 0)
        for i, (town, year) in enumerate(REPORTS)
    ]
    with recorded_costs(spark) as costs:
        headlines = publish_views(
            raw,
            spark.createDataFrame(request_rows, VIEW_REQUESTS_SCHEMA),
            str(tmp_path),
        )
    assert rows(headlines, "share_pct", "difference_pp") == [(5, 0)] * len(REPORTS)
    # One shuffle each to bucket the rows, sort the ranking and join it with the requests.
    assert (
        sum(row_count >= len(REPORTS) * len(FUNCTIONS) for row_count in costs.shuffles)
        == 3
    )


def test_views_compute_each_indicator_once(spark, raw, as_on_a_cluster, tmp_path):
    requests = spark.createDataFrame(
        [(1, "Town 1", "Town 0", 2024, ["10"], "12", 0)], VIEW_REQUESTS_SCHEMA
    )
    with recorded_costs(spark) as costs:
        publish_views(raw, requests, str(tmp_path))
    # Two ledger scans, plus five scans of its aggregates: rates, shares, per capita,
    # unprocessed and the focus entity's rows.
    assert (
        sum(row_count >= 2 * len(REPORTS) * len(FUNCTIONS) for row_count in costs.scans)
        == 2 + 5
    )


def test_exploratory_study_writes_ledger_without_sorting(spark, folder):
    with recorded_costs(spark) as costs:
        reporting.exploratory_study(spark, folder)
    assert costs.sorted_writes("/ledger") == [False]


def test_exploratory_study_reuses_full_scan_and_rates(spark, folder):
    with recorded_costs(spark) as costs:
        reporting.exploratory_study(spark, folder)
    # Two scans of the raw ledger (labels and rows), then one of the stored ledger to summarize it.
    assert costs.scans.count(len(LINES)) == 3
    # Three shuffles of one year's metrics per town and function: rates, their dispersion
    # and unprocessed shares.
    assert costs.shuffles.count(10 * len(FUNCTIONS)) == 3


def test_dashboard_refresh_shuffles_ledger_once(spark, raw, as_on_a_cluster, tmp_path):
    with recorded_costs(spark) as costs:
        dashboard.refresh_dashboard(raw, str(tmp_path), range(2020, 2026))
    assert (
        sum(row_count >= len(REPORTS) * len(FUNCTIONS) for row_count in costs.shuffles)
        == 1
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_partial_aggregation_of_large_reports_preserves_totals(spark):
    expenses = [
        make_expense(entity, "10", amount=n)
        for entity in ("Large", None)
        for n in range(100)
    ]
    ledger = make_dataframe(
        spark, "expenses", [*expenses, *[make_expense("Small", "10")] * 2]
    )
    with mock.patch.object(dashboard, "_ROWS_PER_PART", 25), dashboard.condensed(
        ledger
    ) as staged:
        totals = staged[0].groupBy("entity").agg({"amount": "sum", "*": "count"})
        actual = totals.select("entity", "count(1)", "sum(amount)")
        assert_same_rows(actual, [("Large", 4, 4950), (None, 4, 4950), ("Small", 1, 2)])


def test_year_is_stored_and_reloaded_without_sorting(spark, dirty_dir):
    with recorded_costs(spark) as costs:
        loading.reload_year(spark, dirty_dir)
    assert costs.sorted_writes("/ledger") == [False, False]
