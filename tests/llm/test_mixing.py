"""Tests for source mixing: entropy targets, epoch limits, token budgets and sampling order."""

import math
from collections import Counter, defaultdict

import pytest

from outlay.llm import queries
from outlay.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

DOCS_SCHEMA = "doc_id long, source string, text string"
SOURCE_TOKEN_COUNTS = [9_000_000, 900_000, 90_000, 10_000]


def collect_source_weights(spark, config: MixtureConfig) -> list:
    sources_df = spark.createDataFrame(
        [(tokens,) for tokens in [*SOURCE_TOKEN_COUNTS, 0]], "tokens long"
    )
    return compute_source_weights(sources_df, config).collect()


def test_exponent_achieves_target_entropy(spark):
    actual = collect_source_weights(
        spark, MixtureConfig(target_entropy=1.5, max_epochs=1000)
    )
    raw_weights = [tokens ** actual[0].exponent for tokens in SOURCE_TOKEN_COUNTS]
    assert [row.weight for row in actual] == pytest.approx(
        [w / sum(raw_weights) for w in raw_weights]
    )
    assert -sum(row.weight * math.log2(row.weight) for row in actual) == pytest.approx(
        1.5, abs=1e-6
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    actual = collect_source_weights(
        spark, MixtureConfig(target_entropy=2, max_epochs=3)
    )
    assert max(row.budget / row.tokens for row in actual) == pytest.approx(3, abs=1e-4)
    assert sum(row.budget for row in actual) == pytest.approx(
        sum(SOURCE_TOKEN_COUNTS), abs=4
    )


def test_samples_shuffled_blocks_until_each_source_budget_is_exhausted(
    spark, as_on_a_cluster
):
    sources = ["hot"] * 1500 + ["mid"] * 300 + [None] * 60
    token_counts = [1 + n % 17 for n in range(len(sources))]
    docs_df = table(
        spark,
        [(n, name, random_text(n, token_counts[n])) for n, name in enumerate(sources)],
        DOCS_SCHEMA,
    )
    mixed_rows = (
        mix_sources(docs_df).orderBy("epoch", "block_order", "order_in_block").collect()
    )

    for source in set(sources):
        source_rows = [row for row in mixed_rows if row.document.source == source]
        budget = round(source_rows[0].weight * sum(token_counts))
        assert (
            0
            <= budget - sum(token_counts[row.document.doc_id] for row in source_rows)
            < max(token_counts)
        )
        ids_by_epoch = defaultdict(list)
        for row in source_rows:
            ids_by_epoch[row.epoch].append(row.document.doc_id)
        *full_epochs, last_epoch = ids_by_epoch.values()
        all_ids = [n for n, name in enumerate(sources) if name == source]
        assert all(sorted(ids) == all_ids for ids in full_epochs) and len(
            set(last_epoch)
        ) == len(last_epoch)
        assert len({tuple(ids) for ids in full_epochs}) == len(full_epochs)
        assert len(ids_by_epoch) == {"hot": 1, "mid": 2, None: 4}[source]
    assert set(mix_sources(docs_df.repartition(3)).collect()) == set(mixed_rows)


def test_single_source_with_edge_cases_is_sampled_exactly_once(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 100_000)]
    rows = [(n, "a", text) for n, text in enumerate(texts)] + [(None, "a", "no id")] * 2
    docs_df = table(spark, [*rows, (50, "wordless", None)], DOCS_SCHEMA)
    assert Counter(
        row.document[:3] for row in mix_sources(docs_df).collect()
    ) == Counter(rows)
    assert mix_sources(docs_df.limit(0)).select("document.*").columns == docs_df.columns
    assert mix_sources(table(spark, [], DOCS_SCHEMA)).count() == 0


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget=2, max_epochs=1)


def test_job_samples_approximately_corpus_token_count(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    sampled_tokens = sum(
        row.n_tokens for row in queries.temperature_mix(spark, medium_dir).collect()
    )
    assert 0.9 < sampled_tokens / sum(len(doc.text.split()) for doc in docs) <= 1.0001
