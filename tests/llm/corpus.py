"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row item size load cell part shift role token count digest signature prefix component "
    "words position seed score label features vector weight epoch document slot offset payload "
    "content found text_hash source_key kept copies"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "naïve café   中文 🙂\x00 end \n",
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate deterministic random words that rarely collide across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    for position, word in zip(positions, random_words(seed, num_replacements)):
        words[position] = f"{word}x"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    return spark.createDataFrame(list(rows), schema).withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def read_stored_texts(data_dir: str) -> dict[int, str]:
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"]))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
