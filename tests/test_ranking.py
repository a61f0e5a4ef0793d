"""Test that ranking across multiple partitions matches a single global sort."""

from itertools import accumulate, groupby
from random import Random

import pytest

from outlay.operators.ranking import ascending, with_row_number, with_running_count
from outlay.queries import per_capita, quality, unprocessed
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import run_duckdb

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    """Return sorted rows skewed towards one group, with long runs of ties and nulls."""
    rng = Random(1)
    records = [
        (rng.choice("aaaaaaaabc"), rng.choice([None, 0, 0, i]), i, rng.random() < 0.3)
        for i in range(3000)
    ]
    return sorted(records, key=lambda row: (row[0], row[1] is None, row[1], row[2]))


@pytest.fixture
def shuffled(spark, items):
    schema = "team string, value int, id int, flag boolean"
    return spark.createDataFrame(Random(2).sample(items, len(items)), schema)


def group_by_first_column(items: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(items, key=lambda row: row[0])]


def test_row_numbers_continue_across_partitions(items, shuffled):
    expected = [
        (*row, i, len(group))
        for group in group_by_first_column(items)
        for i, row in enumerate(group, 1)
    ]
    assert_same_rows(
        with_row_number(shuffled, ascending("value", "id"), ["team"]), expected
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, shuffled):
    ranked = with_row_number(shuffled, ascending("value"), ["team"])
    before = rows(ranked)
    # Simulate losing every executor by unregistering all shuffle outputs.
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(ranked.select("*")) == before


def test_running_count_continues_across_partitions(items, shuffled):
    expected = []
    for group in group_by_first_column(items):
        counts = list(accumulate(int(row[-1]) for row in group))
        expected += [(*row, count, counts[-1]) for row, count in zip(group, counts)]
    assert_same_rows(
        with_running_count(shuffled, "flag", ascending("value", "id"), ["team"]),
        expected,
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (per_capita.requested_positions, per_capita.REQUESTED_POSITIONS_SQL),
        (
            unprocessed.requested_unprocessed_rankings,
            unprocessed.REQUESTED_UNPROCESSED_RANKINGS_SQL,
        ),
        (quality.repeated_ledger_keys, quality.REPEATED_LEDGER_KEYS_SQL),
        (quality.restatement_impact, quality.RESTATEMENT_IMPACT_SQL),
    ],
    ids=["positions", "rankings", "repeats", "restatements"],
)
def test_results_match_reference_sql_without_small_data_optimizations(
    spark, dirty_dir, report, statement
):
    assert_same_rows(report(spark, dirty_dir), run_duckdb(dirty_dir, statement))
