"""Vectorised operations on the UTF-8 bytes of text batches, for use inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Masks of word bytes: everything but ASCII whitespace, or ASCII letters, digits and non-ASCII.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))


class TokenizedTexts(NamedTuple):
    """Words of a batch of texts, where text ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.values, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. Batches of documents are much larger, and each is held in
    memory several times over.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts, about ``slice_bytes`` at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice])
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so that filter pushdown does not duplicate this expensive UDF call.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices that exceed ``slice_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // slice_bytes)) + 1
    )
    bounds = [0, *split_points.tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array, word_byte_mask: bytes) -> TokenizedTexts:
    """Split each text into maximal runs of the bytes set in ``word_byte_mask``, lowercasing A-Z."""
    data, offsets = concat_text_bytes(texts)
    is_word_byte = np.frombuffer(data.translate(word_byte_mask), np.bool_)
    # True where a byte belongs to the same word as the previous byte.
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    separators = bytes(byte for byte in range(256) if not word_byte_mask[byte])
    word_data = data.lower().translate(None, separators)
    return TokenizedTexts(
        to_binary_array(word_data, sizes_to_offsets(stops - starts)),
        np.searchsorted(starts, offsets),
    )
