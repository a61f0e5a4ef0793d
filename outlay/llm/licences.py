"""Detect licence names and fuzzy-match licence notices, allowing for edits and gaps."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from outlay.llm.licence_texts import PHRASES, TEMPLATES
from outlay.llm.suffix_automaton import SuffixAutomaton
from outlay.llm.texts import ALPHANUMERIC, split_words, make_text_udf
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

_MENTION_TYPE = pa.struct(
    {"phrase": pa.string(), "label": pa.string(), "word": pa.int64()}
)
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "label": pa.string(),
        "covered_words": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining template matches into spans.

    Matches of at least ``min_match`` words are chained if they are in order and at most ``max_gap``
    words apart in both the text and the template. A chain is reported if it covers at least
    ``min_coverage`` of the template's words.
    """

    min_match: int = 3
    max_gap: int = 20
    min_coverage: float = 0.5


def scan_licences(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Scan each full ``text`` with a single suffix automaton built from all phrases and templates.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed
    from 0. For each row, returns ``doc_id``, ``n_words``, ``mentions`` (all exact phrase matches),
    ``spans`` (word ranges that match a template), the sorted distinct ``labels`` of both, and a
    ``score``: the highest coverage, raised to at least 0.5 if there is a mention. No shuffle is
    needed. A null or empty text has no words, no matches and a score of 0. Duplicate rows and rows
    with null ids are scanned normally. Empty input produces no rows.
    """
    scan_udf = make_text_udf(
        _LicenceScanner(phrases, templates, chaining).scan,
        from_arrow_type(_SCAN_RESULT_TYPE),
    )
    scanned = docs.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    return scanned.withColumns(
        {
            "labels": F.array_sort(F.array_union("mentions.label", "spans.label")),
            "score": F.expr(
                "greatest(array_max(spans.coverage), if(size(mentions) > 0, .5d, 0d))"
            ),
        }
    )


@dataclass
class _Chain:
    first_word: int
    text_stop: int
    template_stop: int
    covered: int


class _LicenceScanner:
    def __init__(
        self,
        phrases: Mapping[str, str],
        templates: Mapping[str, str],
        chaining: ChainingConfig,
    ) -> None:
        words = split_words(
            pa.array([*phrases, *templates.values()], pa.string()), ALPHANUMERIC
        )
        if not words.counts.all() or chaining.min_match < 2:
            raise ValueError(
                "Phrases and templates need a word, and matches at least two"
            )
        self._chaining = chaining
        self._phrases = list(phrases)
        self._labels = [*phrases.values(), *templates]
        self._sizes = words.counts.tolist()
        self._vocabulary = words.values.unique()
        word_ids = words.numbers_in(self._vocabulary)
        sequences = [
            word_ids[start:stop].tolist()
            for start, stop in zip(words.offsets, words.offsets[1:])
        ]
        self._automaton = SuffixAutomaton(sequences)
        self._pairs = np.unique(self._pair_numbers(word_ids))
        self._lone_words = [sequence[0] for sequence in sequences if len(sequence) == 1]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        # Append a -1 sentinel to each text to terminate its last match.
        symbols = np.insert(words.numbers_in(self._vocabulary), words.offsets[1:], -1)
        text_starts = words.offsets + np.arange(len(words.offsets))
        positions, stream = self._worth_streaming(symbols)
        text_indices = np.searchsorted(text_starts, positions, side="right") - 1
        locations = zip(
            text_indices.tolist(), (positions - text_starts[text_indices]).tolist()
        )

        results = [(count, [], []) for count in words.counts.tolist()]
        matches = defaultdict(list)
        previous_state = 0
        previous_length = 0
        statistics = self._automaton.matching_statistics(stream)
        for (text_idx, word_idx), (state, length) in zip(locations, statistics):
            for pattern_id in self._automaton.whole[state]:
                if (
                    pattern_id < len(self._phrases)
                    and (size := self._sizes[pattern_id]) <= length
                ):
                    mention = (
                        self._phrases[pattern_id],
                        self._labels[pattern_id],
                        word_idx + 1 - size,
                    )
                    results[text_idx][1].append(mention)
            if length <= previous_length >= self._chaining.min_match:
                for pattern_id, stop in self._automaton.ends[previous_state]:
                    if pattern_id >= len(self._phrases):
                        matches[text_idx, pattern_id].append(
                            (word_idx, stop, previous_length)
                        )
            previous_state, previous_length = state, length

        for (text_idx, pattern_id), maximal_matches in matches.items():
            results[text_idx][2].extend(self._spans(pattern_id, maximal_matches))
            results[text_idx][2].sort()
        return pa.array(results, _SCAN_RESULT_TYPE)

    def _pair_numbers(self, symbols: np.ndarray) -> np.ndarray:
        return (symbols[:-1] + 1) * (len(self._vocabulary) + 1) + symbols[1:] + 1

    def _worth_streaming(self, symbols: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Return the positions and symbols that could match, with a -1 sentinel after each run."""
        is_known_bigram = np.isin(self._pair_numbers(symbols), self._pairs)
        is_candidate = np.isin(symbols, self._lone_words)
        is_candidate[1:] |= is_known_bigram
        is_candidate[:-1] |= is_known_bigram
        positions = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
        return (
            positions,
            np.where(is_candidate[positions], symbols[positions], -1).tolist(),
        )

    def _spans(
        self, pattern_id: int, matches: list[tuple[int, int, int]]
    ) -> Iterator[tuple]:
        """Chain one template's ``(text_stop, template_stop, length)`` matches into spans."""
        max_gap, chains, open_chains = self._chaining.max_gap, [], []
        for text_stop, template_stop, length in matches:
            open_chains = [
                c for c in open_chains if text_stop - length - c.text_stop <= max_gap
            ]
            extendable = [
                chain
                for chain in open_chains
                if chain.text_stop < text_stop
                and 0 < template_stop - chain.template_stop <= length + max_gap
            ]
            if chain := max(extendable, key=lambda chain: chain.covered, default=None):
                advance = min(
                    text_stop - chain.text_stop, template_stop - chain.template_stop
                )
                chain.covered += min(length, advance)
                chain.text_stop, chain.template_stop = text_stop, template_stop
            else:
                chains.append(
                    _Chain(text_stop - length, text_stop, template_stop, length)
                )
                open_chains.append(chains[-1])
        for chain in chains:
            if (
                coverage := chain.covered / self._sizes[pattern_id]
            ) >= self._chaining.min_coverage:
                label = self._labels[pattern_id]
                yield chain.first_word, chain.text_stop - 1, label, chain.covered, coverage
