"""Corpus jobs with production settings, each with signature ``(spark, data_dir) -> DataFrame``.

Jobs read the Parquet tables in ``TABLE_SCHEMAS`` from ``data_dir``. Jobs that write files use a new
directory under ``spark.checkpoint.dir``, then read the output back and return a summary of it.
"""

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.decontamination import mark_contaminated
from outlay.llm.embedding_duplicates import find_near_duplicate_vectors
from outlay.llm.labelling import is_held_out
from outlay.llm.licence_texts import BASE_PHRASES
from outlay.llm.licences import scan_licences
from outlay.llm.minhash import MinHashConfig, find_near_duplicate_groups
from outlay.llm.mixing import mix_sources, word_count
from outlay.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from outlay.llm.sharding import assign_shards
from outlay.llm.token_files import read_token_files, write_token_files
from outlay.llm.toxicity import score_toxicity
from outlay.llm.warc import read_archives, resolve_revisits, write_archives
from outlay.workspace import checkpointed, new_scratch_path, register_module_by_value

register_module_by_value(__name__)

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 40
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one column of ``labels`` as (``doc_id``, ``label``), excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and return each one's offset, token count and checksum."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def store_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a token store and return per-document checksums, with the store path in ``store``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store_path = new_scratch_path(spark, "tokens")
    write_token_files(docs, store_path, tokenizer_path, END_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    checksums = read_token_files(spark, store_path).mapInArrow(
        _compute_token_checksums, schema
    )
    return checksums.withColumn("store", F.lit(store_path))


def _compute_token_checksums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_lists = batch["token_ids"]
        ids, offsets = (
            token_lists.values.to_numpy().astype("<i4", copy=False),
            token_lists.offsets.to_numpy(),
        )
        checksums = pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
            pa.int64(),
        )
        yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.expr("crc32(coalesce(text, ''))").alias("text_crc32")
    return (
        assign_shards(docs, SHARDS, carried=[checksum])
        .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of base licence phrases and all detected licences for each document."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    base_mentions = F.filter(
        "mentions", lambda mention: mention.phrase.isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "bigint(size(spans)) AS n_spans",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisits, and read back per-page metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(
        read_archives(spark, archive_dir, with_payload=False)
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus by temperature to the same token count, with one row per sampled copy."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpointed(
        docs.select("doc_id", "source", word_count("text").alias("n_tokens"))
    )
    return (
        mix_sources(doc_sizes, tokens=F.col("n_tokens"))
        .select("document.*", "*")
        .drop("document")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or lightly reworded."""
    docs = read_table(spark, data_dir, "documents")
    return mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and duplicate group at a cosine threshold of 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, MinHashConfig(shingle_words=3, threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with supporting labelled examples."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(scored, TOXICITY_THRESHOLD, "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(
        docs.withColumn("score", quality_score(model)), MIN_SCORE
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
