"""Tests that token stores round-trip token IDs exactly and are laid out for selective reads."""

import functools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outlay.llm import queries
from outlay.llm.token_files import (
    ParquetLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from outlay.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,!'1aZé中🙂",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@functools.cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_token_ids(
    texts: list, name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    return [
        tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def forgetful_encoder() -> Encoder:
    return Encoder(Path(get_tokenizer_path()).read_text(), remembered=20)


def test_encoder_cache_is_bounded_for_texts_without_spaces():
    encoder = Encoder(Path(get_tokenizer_path()).read_text(), remembered_bytes=50_000)
    baseline_bytes = pa.total_allocated_bytes()
    for seed in range(60):
        texts = [random_text(seed % 50, 1000).replace(" ", "")]
        assert encode_texts(encoder, texts) == reference_token_ids(texts)
    assert pa.total_allocated_bytes() - baseline_bytes < 100_000


def test_cached_words_encode_correctly_across_chunks():
    encoder = Encoder(Path(get_tokenizer_path()).read_text())
    texts = [random_text(seed, 40_000) for seed in range(3)]
    for batch in (texts[:1], texts[:2], texts[::-1], texts):
        assert encode_texts(encoder, batch) == reference_token_ids(batch)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_piecewise_encoding_matches_full_text_encoding(forgetful_encoder, texts):
    assert encode_texts(forgetful_encoder, texts) == reference_token_ids(texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == reference_token_ids(
        EDGE_CASE_TEXTS, name
    )


def test_edge_case_rows_and_token_ranges_round_trip(spark, tmp_path, as_on_a_cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 100_000),
        *(random_text(seed, 30) for seed in range(200)),
    ]
    rows = [
        (None, "no id"),
        (-1, "again"),
        (-1, "again"),
        (-1, "other"),
        *enumerate(texts),
    ]
    store_path = str(tmp_path / "store")
    write_token_files(
        make_documents(spark, rows[::-1]), store_path, get_tokenizer_path(), end_id=2
    )

    expected = [ids + [2] for ids in reference_token_ids([text for _, text in rows])]
    stream = [token for ids in expected for token in ids]
    actual = read_token_files(spark, store_path).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in actual] == [
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected)
    ]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [*map(len, expected)]
    ).tolist()
    for start, stop in [
        (0, 1),
        (5, 5),
        (len(stream) - 9000, len(stream) - 77),
        (40, 10**9),
    ]:
        range_rows = (
            read_token_range(spark, store_path, start, stop).orderBy("start").collect()
        )
        assert [token for row in range_rows for token in row.token_ids] == stream[
            start:stop
        ]


def stored_order(row: tuple) -> tuple:
    """Return the sort key: ID (nulls first), then Spark's ``xxhash64`` of the text (signed, seed 42)."""
    doc_id, text = row
    return (
        doc_id is not None,
        doc_id,
        xxhash.xxh64_intdigest(text.encode(), 42) ^ (1 << 63),
    )


def test_skewed_id_is_split_across_partitions_in_deterministic_order(
    spark, tmp_path, as_on_a_cluster
):
    rows = [
        row
        for n in range(300)
        for row in [(None, f"a {n}"), (7, "again"), (n, f"b {n}")]
    ]
    write_token_files(
        make_documents(spark, rows).repartition(5),
        f"{tmp_path}/s",
        get_tokenizer_path(),
        2,
    )
    partition_ids = pq.read_table(f"{tmp_path}/s/tokens", columns=["part"])[
        "part"
    ].to_numpy()
    assert np.bincount(partition_ids).max() <= len(rows) / 4

    doc_ids, texts = zip(*sorted(rows, key=stored_order))
    actual = read_token_files(spark, f"{tmp_path}/s").orderBy("start").collect()
    assert [(row.doc_id, row.token_ids[:-1]) for row in actual] == [
        *zip(doc_ids, reference_token_ids(texts))
    ]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_have_expected_encoding_row_groups_and_page_indexes(
    spark, tmp_path, encoding, stored_as
):
    docs_df = make_documents(spark, [(n, random_text(n % 3, 100)) for n in range(900)])
    layout = ParquetLayout(encoding, row_group_bytes=64 << 10, compression="none")
    write_token_files(docs_df, str(tmp_path / "store"), get_tokenizer_path(), 2, layout)
    footers = [
        pq.read_metadata(file) for file in tmp_path.glob("store/tokens/*.parquet")
    ]
    assert sum(footer.num_row_groups for footer in footers) > len(footers)
    doc_ids, *_, token_ids = (
        footers[0].row_group(0).column(i) for i in range(footers[0].num_columns)
    )
    assert (
        stored_as in token_ids.encodings and "DELTA_BINARY_PACKED" in doc_ids.encodings
    )
    assert token_ids.has_offset_index and doc_ids.has_column_index


def test_empty_input_produces_empty_store(spark):
    assert queries.store_tokens(make_documents(spark, [])).count() == 0


def test_job_computes_checksum_for_every_document(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    expected, start = [], 0
    for doc_id, ids in zip(docs["doc_id"], reference_token_ids(docs["text"])):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert (
        sorted(row[:4] for row in queries.token_files(spark, small_dir).collect())
        == expected
    )
