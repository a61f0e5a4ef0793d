"""Vectorised 64-bit hashing of word shingles for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from outlay.llm.texts import NOT_SPACE, sizes_to_offsets, split_words
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mixer in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word deterministically, so that hashes match across tasks."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle of all its words; a text with no words has none.
    """
    words = split_words(texts, NOT_SPACE)
    # Zero-pad each text so shingles cannot cross text boundaries and short texts fill one shingle.
    padded = np.insert(
        hash_words(words.values), np.repeat(words.offsets[1:], shingle_size), 0
    )
    num_shingles = max(len(padded) - shingle_size, 0)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(shingles + padded[offset : offset + num_shingles])

    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    sizes = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingle_sets = [
        _deduplicate(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]
    return np.concatenate([shingles[:0], *shingle_sets]), sizes_to_offsets(
        list(map(len, shingle_sets))
    )


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), np.bool_)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
