"""Tests that seed-based overlap detection matches a brute-force comparison of all alignments."""

import random
import re

import pytest

from outlay.llm import decontamination, queries
from outlay.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    random_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def overlaps(text: str, item: str) -> bool:
    doc_words = reference_tokenize(text)
    item_words = reference_tokenize(item)
    for offset in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 8 else ()
    ):
        aligned = enumerate(item_words, offset)
        matches = [
            0 <= pos < len(doc_words) and doc_words[pos] == word
            for pos, word in aligned
        ]
        if any(
            sum(matches[pos : pos + 13]) >= min(10, len(item_words))
            for pos in range(len(item_words))
        ):
            return True
    return False


def test_overlaps_match_brute_force(spark, as_on_a_cluster):
    items = [random_text(1000 + size, size) for size in (5, 8, 9, 11, 13, 20, 40, 40)]
    rng, texts = random.Random(3), []
    for seed in range(250):
        item_words = rng.choice(items).split()
        excerpt = item_words[rng.randrange(3) * rng.randrange(2) :][
            : rng.choice([12, 15, 40])
        ]
        passage = replace_words(
            " ".join(excerpt), rng.randrange(len(excerpt) // 3 + 1), seed
        )
        texts.append(
            f"{random_text(seed, seed % 3)} {passage.upper()}, {random_text(500 + seed, seed % 5)}"
        )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlaps(text, item)
    }
    result_df = find_overlaps(
        make_documents(spark, enumerate(texts)),
        table(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert {row[:2] for row in result_df.collect()} == expected
    assert 50 < len({doc_id for doc_id, _ in expected}) < 200


def test_locates_overlap_at_end_of_long_document(spark):
    item_words = random_text(1, 30).split()
    text = " ".join(
        [random_text(2, 100_000), *item_words[5:12], "other", *item_words[13:]]
    )
    benchmark_df = table(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA)
    result_df = find_overlaps(make_documents(spark, [(1, text)] * 2), benchmark_df)
    assert result_df.collect() == [(1, 7, 100_000, 100_024, 24, 30)]


def test_long_item_does_not_extend_candidate_passages_of_other_items(
    spark, monkeypatch
):
    passage_lengths = []
    original_verify = decontamination._verified

    def verify_spy(aligned_df, rule):
        passage_lengths.extend(len(row.passage) for row in aligned_df.collect())
        return original_verify(aligned_df, rule)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    benchmark_df = table(
        spark, [(1, random_text(1, 20)), (2, random_text(2, 5000))], ITEMS_SCHEMA
    )
    docs_df = make_documents(
        spark, [(9, f"{random_text(1, 20)} {random_text(3, 6000)}")]
    )
    assert find_overlaps(docs_df, benchmark_df).collect() == [(9, 1, 0, 19, 20, 20)]
    assert passage_lengths == [20]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    item = random_text(1, 20)
    benchmark_df = table(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "")], ITEMS_SCHEMA
    )
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "clean")]
    contaminated = [(0, item), (0, item), (None, item)]
    docs_df = make_documents(spark, clean + contaminated)
    assert mark_contaminated(docs_df, benchmark_df).collect() == [
        *((doc_id, False, 0, 0, 0.0) for doc_id, _ in clean),
        *((doc_id, True, 2, 20, 1.0) for doc_id, _ in contaminated),
    ]
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == make_documents(spark, clean).collect()
    )


def test_empty_inputs_have_no_overlaps(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        drop_contaminated(
            make_documents(spark, rows), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        mark_contaminated(
            make_documents(spark, []), table(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("11111",))


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    docs, items = (
        {
            row[0]: " ".join(reference_tokenize(row.text))
            for row in spark.read.parquet(path).collect()
        }
        for path in (
            f"{medium_dir}/documents.parquet",
            f"{medium_dir}/benchmark.parquet",
        )
    )
    expected = {
        doc_id: any(item in text for item in items.values())
        for doc_id, text in docs.items()
    }
    actual = queries.benchmark_overlaps(spark, medium_dir).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected and any(
        expected.values()
    )
