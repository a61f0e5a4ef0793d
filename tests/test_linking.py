"""Test fuzzy account matching and entity resolution against brute-force references."""

from random import Random

import pytest

from outlay.operators import matching
from outlay.operators.identity import resolve_entity_identities
from outlay.operators.matching import FEW_HOLDERS, match_malformed_accounts
from outlay.queries import quality
from tests.support.compare import assert_same_rows
from tests.support.plain import brute_force_matches
from tests.support.tables import (
    make_expense,
    make_dataframe,
    read_rows,
    run_duckdb,
    write_input_tables,
)


def test_account_suggestions_match_brute_force(spark, data_dir):
    expected = brute_force_matches(read_rows(data_dir, "expenses"))
    assert_same_rows(quality.malformed_account_matches(spark, data_dir), expected)


@pytest.mark.parametrize("few_holders", [0, 3, FEW_HOLDERS])
def test_matching_handles_edits_at_any_position(spark, few_holders):
    # Synthetic accounts, deliberately corrupted by random edits.
    rng = Random(4)
    alphabet = "ab é\U0001d538"
    valid_accounts = ["10", "11", "10.301"]
    valid_accounts += [
        f"1{i % 3} - " + "".join(rng.choices(alphabet, k=i % 23)) for i in range(50)
    ]
    accounts = rng.choices(valid_accounts, k=150)
    for account in rng.choices(valid_accounts, k=400):
        chars = list(account)
        code_pos = rng.randrange(1, 5)
        for pos in [code_pos, *rng.choices(range(len(chars)), k=rng.randrange(4))]:
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        accounts.append("".join(chars))
    expenses = [make_expense("A", account) for account in accounts]
    expected = brute_force_matches(expenses)
    assert {match[-1] for match in expected} == {1, 2, 3, None}
    actual = match_malformed_accounts(
        make_dataframe(spark, "expenses", expenses), few_holders=few_holders
    )
    assert_same_rows(actual, expected)


def test_matching_avoids_all_pairs_comparison_for_numbered_labels(spark):
    """A brute-force comparison of these 1.6 billion pairs would be prohibitively slow."""
    accounts = spark.range(40_000).selectExpr(
        "explode(array('10.301', '10.30')) AS code",
        "format_string('%06d', id * 17) AS number",
    )
    ledger = accounts.selectExpr("code || ' - Unidade ' || number AS account")
    actual = match_malformed_accounts(ledger)
    assert (
        actual.filter("suggested_account = '10.301' || substr(account, 6)").count()
        == 40_000
    )


def generate_unit_labels(count: int, digits: int) -> list[dict]:
    """Generate expenses with random label suffixes: `count` each with valid and malformed codes."""
    rng = Random(count)
    codes = ["10.301"] * count + rng.choices(["10.30", "1.301", "10,3011"], k=count)
    suffixes = (f"{rng.randrange(16**digits):0{digits}x}" for _ in codes)
    return [
        make_expense("A", f"{code} - Unidade {suffix}")
        for code, suffix in zip(codes, suffixes)
    ]


def test_suggestions_for_similar_labels_match_brute_force(spark):
    expenses = generate_unit_labels(120, digits=4)
    actual = match_malformed_accounts(
        make_dataframe(spark, "expenses", expenses), few_holders=5
    )
    assert_same_rows(actual, brute_force_matches(expenses))


@pytest.mark.parametrize("count", [1500, 6000])
def test_candidate_pair_count_is_bounded_for_similar_labels(spark, monkeypatch, count):
    pair_counts = []
    original_compare = matching._compared

    def compare_spy(candidates, max_edits):
        pair_counts.append(candidates.count())
        return original_compare(candidates, max_edits)

    monkeypatch.setattr(matching, "_compared", compare_spy)
    match_malformed_accounts(
        make_dataframe(spark, "expenses", generate_unit_labels(count, digits=6))
    )
    assert 0 < sum(pair_counts) < FEW_HOLDERS * count


@pytest.mark.usefixtures("as_on_a_cluster")
def test_entity_resolution_handles_long_chains_and_skewed_codes(spark, tmp_path):
    rng = Random(6)
    names = [f"Name {i}" for i in rng.sample(range(1000), 400)]
    chain_edges = [
        (name, code) for i, name in enumerate(names[:150]) for code in (i, i + 1)
    ]
    hot_key_edges = [(name, -1) for name in names[150:280]]
    random_edges = [
        (name, rng.choice([None, rng.randrange(500, 600)])) for name in names[280:] * 2
    ]
    expenses = [
        make_expense(name, "10", year=rng.randrange(2020, 2026), entity_code=code)
        for name, code in [
            *chain_edges,
            *hot_key_edges,
            *random_edges,
            (None, 0),
            (None, -1),
        ]
    ]
    expected = run_duckdb(
        write_input_tables(tmp_path, expenses=expenses), quality.ENTITY_IDENTITY_SQL
    )
    assert_same_rows(
        resolve_entity_identities(make_dataframe(spark, "expenses", expenses)), expected
    )
