"""Tests that each corpus pipeline stage removes only the expected rows from its input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, random_text, table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(9000, 30)

CLEAN_DOCS = {n: random_text(n, 100 + 5 * n) for n in range(120)} | {
    120: random_text(120, 50_000)
}
LOW_QUALITY_DOCS = {n: f"BUY{n}!! " * n for n in range(200, 240)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[50], 301: replace_words(CLEAN_DOCS[51], 2, seed=1)}
CONTAMINATED_DOCS = {
    400: f"{random_text(400, 99)} {BENCHMARK_ITEM}",
    401: f"{replace_words(BENCHMARK_ITEM, 3, seed=1)} {random_text(401, 200)}",
}
ROWS = [
    (n, text, "xx", "large" if n % 3 else "small", len(text))
    for n, text in (
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    ).items()
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS]
    for name, rows, schema in [
        ("documents", ROWS, DOCS_SCHEMA),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, corpus_dir, tmp_path):
    docs_df, ids_by_stage = table(spark, ROWS, DOCS_SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        input_rows, docs_df = set(docs_df.collect()), spark.read.parquet(
            str(tmp_path / name)
        )
        assert set(docs_df.collect()) <= input_rows
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["quality"] == [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    assert ids_by_stage["near_duplicates"] == [*CLEAN_DOCS, *CONTAMINATED_DOCS]
    assert ids_by_stage["decontamination"] == [*CLEAN_DOCS]
    assert (
        0
        < len(ids_by_stage["mixing"])
        == len(set(ids_by_stage["mixing"]))
        < len(CLEAN_DOCS)
    )
    output_rows = (
        corpus_pipeline.run_pipeline(spark, corpus_dir).orderBy("start").collect()
    )
    assert [row.doc_id for row in output_rows] == ids_by_stage["mixing"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    rows = [
        (n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]
    result_df = stage(spark, table(spark, rows, DOCS_SCHEMA), corpus_dir)
    output_counts = Counter(row.doc_id for row in result_df.collect())
    input_counts = Counter(row[0] for row in rows)
    if name == "mixing":
        assert output_counts < input_counts
    else:
        assert output_counts == (
            Counter(set(input_counts)) if name == "near_duplicates" else input_counts
        )
    assert stage(spark, table(spark, [], DOCS_SCHEMA), corpus_dir).count() == 0
