"""Tests for Karmarkar-Karp shard balancing, co-location of duplicate texts and slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from outlay.llm import queries
from outlay.llm.sharding import assign_shards, partition_by_differencing, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_stored_texts,
)


def reference_karmarkar_karp(sizes: list[int], num_subsets: int) -> list[int]:
    partitions = [[size] + [0] * (num_subsets - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[0] - sums[-1])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return partitions[0]


def get_shard_loads(assignments: list) -> list[int]:
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


@pytest.mark.parametrize(
    "count, subsets", [(1, 3), (5, 1), (5, 2), (7, 9), (60, 4), (200, 40)]
)
def test_differencing_matches_reference_implementation(count, subsets):
    sizes = random.Random(count).sample(range(1, 10**15), count)
    subset_ids = partition_by_differencing(sizes, subsets)
    sums = [
        sum(size for size, subset_id in zip(sizes, subset_ids) if subset_id == i)
        for i in range(subsets)
    ]
    assert sums == reference_karmarkar_karp(sizes, subsets)


def test_skewed_group_is_not_split_and_other_shards_are_balanced(
    spark, as_on_a_cluster
):
    texts = [random_text(seed, 1 + seed % 90) for seed in range(3000)] + [
        random_text(0, 50)
    ] * 1500
    assignments = assign_shards(
        make_documents(spark, enumerate(texts)), 8, items_per_subset=12
    ).collect()
    assert len({row.shard for row in assignments if row.doc_id >= 3000}) == 1
    *other_loads, max_load = get_shard_loads(assignments)
    assert max_load == 1500 * (len(texts[-1]) + 16)
    assert (
        len(other_loads) == 7
        and other_loads[-1] - other_loads[0] < 0.005 * other_loads[0]
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, random_text(1, 100_000)]),
        (9, "a"),
        (9, "a"),
        (None, "b"),
    ]
    assignments = assign_shards(make_documents(spark, rows), 40).collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.size) for row in assignments) == expected_sizes
    assert len(get_shard_loads(assignments)) == len({text for _, text in rows})
    assert assign_shards(make_documents(spark, []), 40).count() == 0


def test_writes_every_row_to_its_assigned_shard(spark, tmp_path):
    docs_df = make_documents(
        spark, [(n, random_text(n % 50, 20)) for n in range(120)] + [(120, None)]
    )
    write_shards(docs_df, str(tmp_path / "shards"), 5)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(written_df.select(docs_df.columns).collect()) == set(docs_df.collect())
    assignments_df = assign_shards(docs_df, 5).select("doc_id", "shard")
    assert sorted(written_df.select("doc_id", "shard").collect()) == sorted(
        assignments_df.collect()
    )


def test_job_preserves_rows_with_duplicate_or_null_ids(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "é"), (None, "b"), (2, None)]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assignments = queries.balanced_shards(spark, str(tmp_path)).collect()
    checksums = Counter(
        (doc_id, zlib.crc32((text or "").encode())) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.text_crc32) for row in assignments) == checksums


def test_job_balances_forty_shards(spark, medium_dir):
    texts = read_stored_texts(medium_dir)
    assignments = queries.balanced_shards(spark, medium_dir).collect()
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in assignments} == checksums
    loads = get_shard_loads(assignments)
    assert len(loads) == 40 and loads[-1] < 1.01 * loads[0]
