"""Join a large table to a lookup that matches few of its rows, without shuffling the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.workspace import fits_broadcast

# Maximum size of the join key bitmap, in 64-bit words.
_BITMAP_WORDS = 1 << 19


def prefiltered_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``df.join(lookup, keys, "left")``, shuffling only rows that may have a match.

    If ``lookup`` is too large to broadcast, a bitmap of its hashed join keys is broadcast instead.
    ``df`` is then scanned twice: rows whose bit is set are joined, and the rest skip the shuffle.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), "left")
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_offset = key_hash.bitwiseAND(63)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_offset.cast("int")
    )
    cast_keys = lookup.select(
        *(F.col(k).try_cast(df.schema[k].dataType).alias(k) for k in keys)
    )
    bitmap = cast_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )

    with_bitmap = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    may_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) != 0
    candidates = with_bitmap.filter(may_match).select(*df.columns)
    candidates = candidates.join(lookup.hint("merge"), list(keys), "left")
    unmatched = with_bitmap.filter(~may_match).select(*df.columns)
    return candidates.unionByName(unmatched, allowMissingColumns=True)
