"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

A token store has two tables. ``tokens`` has one row per document, sorted by ``doc_id``, with its
offsets within its partition. ``parts`` has one row per write task, with that partition's global
offsets in the token stream, so that no task has to wait for the token counts of the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlay.llm.texts import to_list_array, limit_arrow_batch_size, iter_text_slices
from outlay.llm.tokenizing import Encoder
from outlay.workspace import broadcast_if_small, register_module_by_value

register_module_by_value(__name__)

_TOKENS_SCHEMA = "doc_id long, part int, offset long, stop long, token_ids array<int>"
_PARTS_SCHEMA = "part int, part_start long, part_stop long"
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet writer settings for token ids. The column and offset indexes cover every page.

    ``dictionary`` encoding suits natural text, where a few ids are very frequent; ``delta`` suits
    ids that are close in value. The ascending metadata columns are always delta-encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 1 << 20
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Each row is a separate document: duplicate
    ``doc_id`` values are ordered by the ``xxhash64`` of their text, and null ids sort first.
    Empty input produces an empty store. ``path`` must not exist yet. ``tokenizer_file`` is only
    read on the driver.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    # Workers reuse a broadcast value across tasks, so the encoder's word cache is reused too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return _encode_part(batches, state["encoder"], end_id)

    encoded = _sort_documents(docs).mapInArrow(encode_batches, _TOKENS_SCHEMA)
    encoded.write.options(**layout.options()).parquet(f"{path}/tokens")
    broadcast_state.destroy()

    part_sizes = (
        _read_tokens(spark, path).groupBy("part").agg(F.max("stop").alias("size"))
    )
    part_stop = F.sum("size").over(Window.orderBy("part"))
    parts = part_sizes.select(
        "part",
        (part_stop - part_sizes.size).alias("part_start"),
        part_stop.alias("part_stop"),
    )
    parts.write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` skip row groups and pages, and ``token_ids`` is only read if selected.
    """
    return _with_global_offsets(_read_tokens(spark, path), _read_parts(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids at global offsets ``[start, stop)``, reading only the matching pages.

    The schema matches ``read_token_files``. The first and last documents are trimmed to the range.
    """
    parts = _read_parts(spark, path).filter(
        (F.col("part_stop") > start) & (F.col("part_start") < stop)
    )
    part_info = F.struct("part", "part_start")
    first, last = parts.agg(F.min(part_info), F.max(part_info)).first()
    in_range = F.lit(False)
    if first and start < stop:
        part = F.col("part")
        in_range = (
            part.between(first.part, last.part)
            & ((part > first.part) | (F.col("stop") > start - first.part_start))
            & ((part < last.part) | (F.col("offset") < stop - last.part_start))
        )
    slice_start = F.greatest("start", F.lit(start))
    slice_length = (
        F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    )
    ids = F.slice(
        "token_ids",
        (slice_start - F.col("start") + 1).cast("int"),
        slice_length.cast("int"),
    )
    return _with_global_offsets(
        _read_tokens(spark, path).filter(in_range), parts
    ).select(
        "doc_id",
        slice_start.alias("start"),
        slice_length.alias("n_tokens"),
        ids.alias("token_ids"),
    )


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Sort documents by id, then by text hash.

    To limit skew, hot ids are split by text hash, and duplicate rows by input partition.
    """
    keyed = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        "xxhash64(text) AS tie",
        "spark_partition_id() AS split",
    )
    partitioned = keyed.repartitionByRange("doc_id", "tie", "split")
    return partitioned.sortWithinPartitions("doc_id", "tie").select("doc_id", "text")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")


def _with_global_offsets(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    return tokens.join(broadcast_if_small(parts), "part").selectExpr(
        "doc_id",
        "part_start + offset AS start",
        "stop - offset AS n_tokens",
        "token_ids",
    )


def _encode_part(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "part": np.full(len(offsets) - 1, partition_id, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "stop": tokens_written + offsets[1:],
                    "token_ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)
        # The worker outlives the task and would otherwise retain its peak memory indefinitely.
        pa.default_memory_pool().release_unused()
