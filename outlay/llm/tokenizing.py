"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from outlay.llm.texts import to_binary_array, concat_text_bytes, sizes_to_offsets
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

_ID_BYTES = 4
_WORDS_PER_CALL = 64
_CHUNK_PIECES = 1 << 15
_CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.binary()})
_BLANK, _LETTER, _STOP, _UNSURE_LEAD, _OTHER = range(5)


def _classify_byte(byte: int) -> int:
    if bytes([byte]).isspace():
        return _BLANK
    if bytes([byte]).isalpha():
        return _LETTER
    if byte in b".,;:!?#$%&*)":
        return _STOP
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    return _UNSURE_LEAD if byte in b"\xc2\xe1\xe2\xe3" else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Encoder:
    """Caching encoder whose output matches tokenizing each full text without adding special tokens.

    Special token strings are treated as ordinary text. A byte-level tokenizer never merges across
    word boundaries, so texts are split there and the ids of up to ``remembered`` pieces are cached.
    The cache is also capped at ``remembered_bytes``, because pieces can be arbitrarily long in
    scripts without spaces. Other tokenizers bypass the cache and encode the full texts.
    """

    def __init__(
        self,
        definition: str,
        remembered: int = 1_000_000,
        remembered_bytes: int = 48 << 20,
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = remembered
        self._remembered_bytes = remembered_bytes
        self._chunks: list[pa.RecordBatch] = []
        self._token_bytes = None
        if _is_plain_byte_level_bpe(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Nulls are treated as empty."""
        if self._token_bytes is None:
            return self._ask(texts.fill_null("").to_pylist())
        data, offsets = concat_text_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        packed, byte_offsets = concat_text_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            np.frombuffer(packed, np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // _ID_BYTES,
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids packed as bytes. ``pieces`` must be distinct."""
        cache = pa.Table.from_batches(self._chunks, _CACHE_SCHEMA)
        # Build the hash table on the requested pieces (the small side) and probe it with the cache.
        piece_indices = pc.index_in(cache["piece"], pieces.cast(pa.binary()))
        cached_ids = (
            cache["ids"].filter(piece_indices.is_valid()).cast(pa.large_binary())
        )
        positions = np.full(len(pieces), -1)
        positions[piece_indices.drop_null()] = np.arange(len(cached_ids))
        misses = pieces.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(misses))
        encoded = self._encode_pieces(misses)
        total_bytes = cache.nbytes + misses.nbytes + encoded.nbytes
        if (
            0 < len(misses) <= self._remembered - len(cache)
            and total_bytes <= self._remembered_bytes
        ):
            self._remember(
                pa.record_batch([misses, encoded], _CACHE_SCHEMA.names).cast(
                    _CACHE_SCHEMA
                )
            )
        return pa.concat_arrays([*cached_ids.chunks, encoded]).take(positions)

    def _remember(self, chunk: pa.RecordBatch) -> None:
        """Append entries to the cache, which is chunked to avoid a full copy on every append."""
        if self._chunks and len(self._chunks[-1]) < _CHUNK_PIECES:
            chunk = pa.concat_batches([self._chunks.pop(), chunk])
        self._chunks.append(chunk)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode several pieces per tokenizer call, then split the ids by piece.

        Adjacent pieces are only concatenated if a word boundary remains between them.
        """
        data, offsets = concat_text_bytes(pieces)
        can_concat = np.isin(
            offsets, _find_word_boundaries(data, offsets[[0, -1]]), kind="table"
        )
        can_concat[::_WORDS_PER_CALL] = can_concat[-1] = False
        ids, _ = self._ask(
            to_binary_array(data, offsets[~can_concat])
            .cast(pa.large_string())
            .to_pylist()
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, token_offsets * _ID_BYTES)

    def _ask(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time: a batch call would start extra threads on a single-core task.
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.int32), *ids]), sizes_to_offsets(
            list(map(len, ids))
        )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether this is plain byte-level BPE, where each token character is one byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_word_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions of word boundaries, including ``offsets``.

    A boundary is where whitespace follows non-whitespace or punctuation follows a letter.
    """
    classes = np.frombuffer((b"   " + data).translate(_BYTE_CLASSES), np.uint8)
    current, previous = classes[3:], classes[2:-1]
    after_text = (
        (previous != _BLANK)
        & (classes[1:-2] != _UNSURE_LEAD)
        & (classes[:-3] != _UNSURE_LEAD)
    )
    is_boundary = np.append(
        (current == _BLANK) & after_text | (current == _STOP) & (previous == _LETTER),
        True,
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
