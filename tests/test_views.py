"""Tests published headlines against hand-computed values and panels against indicator queries."""

import pytest

from outlay.operators import requests
from outlay.plans.dashboard import build_dashboard_view
from outlay.plans.selection import Selection
from outlay.plans.views import open_view, publish_views
from outlay.queries import reporting
from outlay.queries.defaults import load_cleaned_expenses
from outlay.sources.tables import read_table
from outlay.vocabulary import COMMITTED, PAID, UNPROCESSED
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import (
    SCHEMAS,
    make_execution_rows,
    make_expense,
    make_dataframe,
    make_ledger,
)

ALFA = "Prefeitura Municipal de Alfa - AA"
BETA = "Prefeitura Municipal de Beta - BB"
LINES = [
    *make_execution_rows(ALFA, "04", 1e9, 0.5e9),
    *make_execution_rows(ALFA, "10", 3e9, 1.5e9),
    *make_execution_rows(ALFA, "10.301", 2e9, 1e9),
    *make_execution_rows(ALFA, "10", 100, 90, year=2023),
    *make_execution_rows(BETA, "04", 500, 400),
    *make_execution_rows(BETA, "10", 600, 600),
    make_expense(BETA, "04", UNPROCESSED, 100),
]
REQUESTS = [
    (1, ALFA, BETA, 2024, ["10", None, "99", "04", "10"], "04", 0),
    (2, BETA, None, 2023, None, "10", 0),
    (3, "Nowhere", ALFA, 1999, [], "04", 0),
]
EXPECTED_SENTENCE = "Nos pagamentos de Alfa/AA, a função pesa 15.00 p.p. a menos do que nos de Beta - BB."


@pytest.fixture(scope="module")
def views(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("views"))
    request_rows = [
        dict(zip(SCHEMAS["view_requests"].names, request)) for request in REQUESTS
    ]
    publish_views(
        make_dataframe(spark, "expenses", LINES),
        make_dataframe(spark, "view_requests", request_rows),
        output_dir,
    )
    return output_dir


def test_headlines(spark, views):
    empty_captions = ("R$ 0.00 bi", "R$ 0.00 bi", "0.0%", "")
    alfa_captions = (
        "R$ 4.00 bi",
        "R$ 2.00 bi",
        "50.0%",
        "10: 2º de 2; 99: N/D; 04: 2º de 2",
    )
    assert rows(spark.read.parquet(f"{views}/headlines")) == [
        (
            1,
            "Alfa/AA",
            "Beta - BB",
            *alfa_captions,
            25.0,
            32.5,
            15.0,
            "less",
            EXPECTED_SENTENCE,
        ),
        (2, "Beta/BB", None, *empty_captions, None, 100.0, None, None, None),
        (3, "Nowhere", "Alfa - AA", *empty_captions, None, None, None, None, None),
    ]


def test_published_panels_match_on_demand_panels(spark, views):
    published = open_view(spark, views, 1)
    function_options = {
        "per_capita_functions": ["10", "04"],
        "drilldown_function": "10",
    }
    selection = Selection(ALFA, 2024, [2023, 2024], comparison=BETA, **function_options)
    on_demand = build_dashboard_view(make_ledger(spark, LINES), selection)
    series_panels = {"execution_series", "per_capita_series", "share_series"}
    for name in set(published) - series_panels - {"headlines", "most_unprocessed"}:
        common_columns = [
            column
            for column in on_demand[name].columns
            if column in published[name].columns
        ]
        assert_same_rows(
            published[name].select(common_columns),
            on_demand[name].select(common_columns),
        )
    assert rows(on_demand["head_to_head"], "direction", "comparison_text") == [
        ("less", EXPECTED_SENTENCE)
    ]

    def get_health_function_rows(name: str, *columns: str) -> list[tuple]:
        return rows(
            published[name].filter("function_code = '10'"), "fiscal_year", *columns
        )

    assert rows(published["most_unprocessed"], "entity", "unprocessed_pct") == [
        (BETA, 20.0)
    ]
    assert get_health_function_rows("execution_series", "rate_pct") == [
        (2023, 90.0),
        (2024, 50.0),
    ]
    assert get_health_function_rows("share_series", "share_pct", "mean_share_pct")[
        1
    ] == (2024, 75.0, 67.5)
    assert get_health_function_rows("per_capita_series", "peer_per_capita") == [
        (2023, 0.9),
        (2024, 7_500_003.0),
    ]
    with pytest.raises(KeyError):
        open_view(spark, views, 4)


def test_nulls_and_duplicates_are_handled_consistently_across_tables(spark, tmp_path):
    # Synthetic test data.
    expenses = [
        *make_execution_rows(ALFA, "04", 1e9, 0.5e9) * 2,
        *make_execution_rows(ALFA, "04.122", 10, 4) * 2,
        make_expense(ALFA, "10", COMMITTED, 2e9),
        make_expense(ALFA, "12", PAID, None),
        make_expense(ALFA, "04", None, 7e9),
        make_expense(ALFA, None, PAID, 7e9),
        *make_execution_rows(None, "04", 100, 10),
    ]
    requests_df = make_dataframe(
        spark, "view_requests", [dict(zip(SCHEMAS["view_requests"].names, REQUESTS[0]))]
    )
    headlines_df = publish_views(
        make_dataframe(spark, "expenses", expenses), requests_df, str(tmp_path)
    )
    assert rows(
        headlines_df, "committed_caption", "paid_caption", "share_pct", "direction"
    ) == [("R$ 4.00 bi", "R$ 1.00 bi", 100.0, None)]
    view = open_view(spark, str(tmp_path), 1)
    assert_same_rows(
        view["worst_execution"]["entity", "rate_pct"], [(None, 10.0), (ALFA, 50.0)]
    )
    assert_same_rows(
        view["execution_vs_peers"]["function_code", "peer_mean_pct"],
        [("04", 30.0), ("10", None), ("12", None)],
    )
    assert_same_rows(
        view["composition"]["function_code", "paid"], [("04", 10**9), ("12", None)]
    )
    assert rows(view["subfunctions"], "committed", "paid") == [(20, 8)]
    assert rows(view["spending_tree"], "paid") == [(8,)] * 3


def test_dashboard_view_returns_all_requests_with_share_comparisons(spark, data_dir):
    requests_df = read_table(spark, data_dir, "view_requests")
    actual_df = reporting.dashboard_view(spark, data_dir)
    assert rows(actual_df, "request_id") == rows(requests_df, "request_id")
    expected_df = requests.compare_requested_shares(
        load_cleaned_expenses(spark, data_dir), requests_df
    )
    columns = ["request_id", "share_pct", "difference_pp", "direction"]
    assert_same_rows(
        actual_df.dropna(subset="direction")[columns],
        expected_df.drop("compare_share_pct"),
    )
