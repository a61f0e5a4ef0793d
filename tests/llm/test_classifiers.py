"""Tests for the quality and toxicity classifiers: models, held-out accuracy and edge cases."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from outlay.llm import queries
from outlay.llm.additive_model import AdditiveModel, BoostingConfig
from outlay.llm.block_max import BlockMaxIndex
from outlay.llm.quality import drop_low_quality, fit_quality_model, quality_score
from outlay.llm.text_features import FEATURES, extract_text_features
from outlay.llm.texts import sizes_to_offsets
from outlay.llm.toxicity import KnnConfig, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text

LABELS_SCHEMA = "doc_id long, label int"

# Synthetic words used as placeholders for insults.
INSULTS = ["zzyx", "qwoq", "xxuv"]


def make_toxic_text(seed: int) -> str:
    return " ".join(
        [
            random_text(seed, 60),
            *[INSULTS[seed % 3]] * (1 + seed % 4),
            INSULTS[seed % 7 % 3],
        ]
    )


@pytest.mark.parametrize(
    "job, column",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, large_dir, job, column):
    labels = dict(
        spark.read.parquet(f"{large_dir}/labels.parquet")[["doc_id", column]].collect()
    )
    scored = job(spark, large_dir).collect()
    assert len(scored) == spark.read.parquet(f"{large_dir}/documents.parquet").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, large_dir, column).collect()
    }
    assert not training_ids & {row.doc_id for row in scored if row.held_out}
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_text_features_are_independent_of_batching():
    texts = ["a a b\na a b", None, "a a b", "", *EDGE_CASE_TEXTS]
    batched = extract_text_features(pa.array(texts))
    unbatched = np.vstack(
        [extract_text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert (batched == unbatched).all() and not batched[1].any()
    first_row = dict(zip(FEATURES, batched[0]))
    ratios = [
        first_row[name] for name in ("stutters", "repeated_words", "repeated_pairs")
    ]
    assert (
        ratios == pytest.approx([2 / 6, 4 / 6, 2 / 5])
        and first_row["repeated_lines"] == 0.5
    )


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def compute_accuracy(model: AdditiveModel) -> float:
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    baseline, pairwise = (
        AdditiveModel.fit(features[:4000], labels[:4000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    )
    assert (
        compute_accuracy(baseline) < 0.6
        and compute_accuracy(pairwise) > 0.95
        and (1, 3) in pairwise.tables
    )


def test_quality_scoring_handles_edge_cases(spark):
    good = [random_text(n, 10 * n) for n in range(1, 40)]
    junk = ["BUY!! " * 9 * n for n in range(1, 40)]
    rows = list(enumerate(good + junk))
    labels = [(n, int(text in good)) for n, text in rows] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 0),
    ]
    long_rows = [(None, random_text(0, 100_000)), (200, "WIN!! " * 100_000)]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 100), *long_rows, rows[5]]
    docs_df = make_documents(spark, rows + edge_case_rows)
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=60
    )
    scores = dict(docs_df.select("text", quality_score(model)).collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = drop_low_quality(docs_df, model)
    id_counts = Counter(
        row.doc_id for row in filtered_df.collect() if row.text not in EDGE_CASE_TEXTS
    )
    assert (
        id_counts == Counter([*range(39), 5, None])
        and filtered_df.columns == docs_df.columns
    )


def test_empty_labels_give_neutral_scores_and_empty_input_gives_no_rows(spark):
    docs_df, labels_df = make_documents(
        spark, enumerate(EDGE_CASE_TEXTS)
    ), spark.createDataFrame([], LABELS_SCHEMA)
    assert set(
        docs_df.select(quality_score(fit_quality_model(docs_df, labels_df))).collect()
    ) == {(0.5,)}
    assert {row.score for row in score_toxicity(docs_df, labels_df).collect()} == {0.5}
    empty_df, labels_df = make_documents(spark, []), spark.createDataFrame(
        [(1, 1)], LABELS_SCHEMA
    )
    assert (
        drop_low_quality(empty_df, fit_quality_model(empty_df, labels_df)).count() == 0
    )
    assert score_toxicity(empty_df, labels_df).count() == 0


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (1600, 30)) * (rng.random((1600, 30)) < 0.1)
    dense = dense[dense.any(axis=1)]
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    examples, query_vectors = dense[100:], dense[:100]
    offsets = sizes_to_offsets(np.count_nonzero(examples, axis=1))
    terms = np.nonzero(examples)[1]
    weights = examples[examples > 0]
    index = BlockMaxIndex(terms, weights, offsets, term_count=30, block_size=8)
    for query in query_vectors:
        neighbours, cosines = index.nearest(
            np.flatnonzero(query), query[query > 0], k=7
        )
        exact_cosines = (examples @ query).round(12)
        assert (
            neighbours.tolist()
            == np.argsort(-exact_cosines, kind="stable")[:7].tolist()
        )
        assert cosines == pytest.approx(exact_cosines[neighbours])


def test_toxicity_scoring_handles_edge_cases_and_returns_exact_neighbours(
    spark, as_on_a_cluster
):
    texts = [
        make_toxic_text(n) if n % 4 == 0 else random_text(n, 60) for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (301, None),
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, f"{random_text(0, 100_000)} ZZYX!"),
        (0, texts[0]),
    ]
    rows = [*enumerate(texts), *edge_case_rows]
    scored = score_toxicity(
        make_documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    flagged = Counter(row.doc_id for row in scored if row.score >= 0.5)
    assert len(scored) == len(rows) and flagged == Counter([*range(0, 400, 4), 0, None])

    def count_terms(text: str | None) -> Counter:
        words = re.findall(r"\w+", (text or "").lower())
        return Counter(word if word in INSULTS else "other" for word in words)

    doc_frequencies = Counter(term for _, text in rows for term in count_terms(text))
    idf = {
        term: 1 + math.log((1 + len(rows)) / (1 + n))
        for term, n in doc_frequencies.items()
    }

    def compute_tfidf(text: str) -> np.ndarray:
        counts = count_terms(text)
        weights = [
            counts[term] and (1 + math.log(counts[term])) * idf[term] for term in idf
        ]
        return weights / np.linalg.norm(weights)

    (evidence,) = (row.evidence for row in scored if row.doc_id == 304)
    query = compute_tfidf(texts[304])
    nearest = sorted(
        (-round(query @ compute_tfidf(texts[n]), 9), n) for n in range(0, 300, 4)
    )
    assert [(-round(e.cosine, 9), e.doc_id) for e in evidence] == nearest[:10]


def test_index_respects_max_postings(spark):
    docs_df = make_documents(
        spark,
        [(n, make_toxic_text(n) if n % 2 else random_text(n, 9)) for n in range(200)],
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    scored = score_toxicity(
        docs_df, labels_df, KnnConfig(neighbours=200, max_postings=60)
    ).collect()
    assert (
        5 <= len({example.doc_id for row in scored for example in row.evidence}) <= 30
    )
