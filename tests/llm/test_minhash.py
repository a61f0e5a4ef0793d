"""Tests that MinHash near-duplicate groups match a brute-force comparison of shingle sets."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from outlay.llm import queries, tiles
from outlay.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    random_text,
    reference_components,
)


def reference_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[pos : pos + shingle_size]) for pos in starts}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if (num_shared := len(shingles[a] & shingles[b]))
        and Fraction(num_shared, len(shingles[a]) + len(shingles[b]) - num_shared)
        >= Fraction(threshold)
    ]
    components = reference_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), components[n], n == components[n]) for n, _ in rows
    )


def test_sparse_clusters_and_chains_across_tiles_match_brute_force(
    spark, as_on_a_cluster
):
    sparse_cluster = [
        replace_words(random_text(0, 150), seed % 9, seed) for seed in range(300)
    ]
    base_text = random_text(1, 150)
    chain = itertools.accumulate(
        range(60), lambda text, n: replace_words(text, 3, n), initial=base_text
    )
    boilerplate = [
        f"{random_text(2, 100)} {random_text(seed, seed % 25)}"
        for seed in range(10, 110)
    ]
    texts = [
        *sparse_cluster,
        *chain,
        *boilerplate,
        *(random_text(seed, 40) for seed in range(200, 240)),
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicate_groups(
        make_documents(spark, rows), MinHashConfig(3, 0.85, tile_documents=16)
    )
    assert sorted(result_df.collect()) == reference_duplicate_groups(rows, 3, "0.85")


def test_handles_edge_cases_and_ties_at_threshold(spark):
    long_text = random_text(3, 100_000)
    at_threshold = [random_text(4, 102), random_text(4, 87)]
    below_threshold = [random_text(5, 102), random_text(5, 86)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        long_text,
        f"{long_text} x",
        *at_threshold,
        *below_threshold,
    ]
    rows = [*enumerate(texts), (3, "one"), (0, None)]
    docs_df = make_documents(spark, [*rows, (None, "one")])
    actual = find_near_duplicate_groups(docs_df, MinHashConfig(3, 0.85)).collect()
    assert Counter(actual) == Counter(
        [*reference_duplicate_groups(rows, 3, "0.85"), (None, 1, None, True)]
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = random_text(1, 200)
    expected_rows = [(1, text), (3, random_text(2, 200)), (4, None), (None, text)]
    docs_df = make_documents(
        spark, [*expected_rows, (2, replace_words(text, 1, 1)), *expected_rows[:3]]
    )
    actual = drop_near_duplicates(docs_df).collect()
    assert Counter(actual) == Counter(make_documents(spark, expected_rows).collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_large_dense_cluster_takes_linear_work(spark, monkeypatch):
    row_counts, original_fn = [], tiles.hold_meetings

    def record_row_count(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return original_fn(assignments_df, *args)

    monkeypatch.setattr(tiles, "hold_meetings", record_row_count)
    docs_df = make_documents(
        spark, [(n, f"{random_text(0, 100)} {n}") for n in range(4000)]
    )
    result_df = find_near_duplicate_groups(docs_df, MinHashConfig(tile_documents=50))
    assert result_df.filter("kept").count() == 1 and sum(row_counts) <= 2 * 4000


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="more coordinates"):
        MinHashConfig(threshold=0.05)


def test_job_matches_brute_force(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet")[
        ["doc_id", "text"]
    ].collect()
    actual = sorted(queries.near_duplicates(spark, medium_dir).collect())
    assert actual == reference_duplicate_groups(rows, 3, "0.85") and not all(
        row.kept for row in actual
    )
