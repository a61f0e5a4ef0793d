"""Language-agnostic document features for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa

from outlay.llm.shingles import mix64
from outlay.llm.texts import NOT_SPACE, TokenizedTexts, concat_text_bytes, split_words
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

# Byte values counted by each byte-ratio feature.
_BYTE_CLASSES = {
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "white_space": b" \t\n\v\f\r",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_NOT_LINE_END = bytes(byte not in b"\r\n" for byte in range(256))

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "short_words",
    "one_byte_words",
    "long_words",
    "words_per_line",
    "stutters",
    "repeated_words",
    "repeated_pairs",
    "repeated_passages",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with all zeros for null or empty texts."""
    words = split_words(texts, NOT_SPACE)
    lines = split_words(texts, _NOT_LINE_END)
    word_ids = _assign_word_ids(words)
    lengths = np.diff(concat_text_bytes(words.values)[1])
    repeats_previous = np.zeros(len(word_ids), np.bool_)
    repeats_previous[1:] = word_ids[1:] == word_ids[:-1]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    columns = {
        **_extract_byte_features(texts),
        "log_words": np.log1p(words.counts),
        "word_length": mean_over_words(lengths),
        "short_words": mean_over_words(lengths <= 3),
        "one_byte_words": mean_over_words(lengths == 1),
        "long_words": mean_over_words(lengths > 20),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "stutters": mean_over_words(repeats_previous),
        "repeated_words": _repeated_ngram_ratio(words, word_ids, 1),
        "repeated_pairs": _repeated_ngram_ratio(words, word_ids, 2),
        "repeated_passages": _repeated_ngram_ratio(words, word_ids, 5),
        "repeated_lines": _repeated_ngram_ratio(lines, _assign_word_ids(lines), 1),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = concat_text_bytes(texts)
    values = np.frombuffer(data, np.uint8)
    counts = np.zeros((len(texts), 256), np.int64)
    for row, start, stop in zip(counts, offsets, offsets[1:]):
        row += np.bincount(values[start:stop], minlength=256)
    sizes = np.maximum(np.diff(offsets), 1)
    features = {
        name: counts[:, [*byte_class]].sum(axis=1) / sizes
        for name, byte_class in _BYTE_CLASSES.items()
    }
    probs = counts / sizes[:, None]
    return features | {
        "byte_entropy": -np.sum(probs * np.log2(probs + (probs == 0)), axis=1)
    }


def _assign_word_ids(words: TokenizedTexts) -> np.ndarray:
    """Assign each word an id that is unique to its (text, word) pair."""
    codes = words.values.dictionary_encode().indices.to_numpy()
    return (words.owners << 32 | codes).astype(np.uint64)


def _repeated_ngram_ratio(
    words: TokenizedTexts, word_ids: np.ndarray, n: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that occurred earlier in the same text."""
    num_ngrams = max(len(word_ids) - n + 1, 0)
    text_ids = word_ids >> 32
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes = mix64(ngram_hashes + word_ids[offset : offset + num_ngrams])
    # Pack the text id into the high bits so duplicates sort together and map back to their text.
    text_id_bits = len(words.counts).bit_length()
    keys = text_ids[:num_ngrams] << (64 - text_id_bits) | ngram_hashes >> text_id_bits
    keys = np.sort(keys[text_ids[:num_ngrams] == text_ids[n - 1 :]])
    repeat_text_ids = keys[1:][keys[1:] == keys[:-1]] >> (64 - text_id_bits)
    repeat_counts = np.bincount(
        repeat_text_ids.astype(np.int64), minlength=len(words.counts)
    )
    return repeat_counts / np.maximum(words.counts - n + 1, 1)
