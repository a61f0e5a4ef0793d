"""Tests that the licence scan matches a naive phrase search and detects edited licence notices."""

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from outlay.llm import queries
from outlay.llm.licence_texts import BASE_PHRASES, PHRASES, TEMPLATES
from outlay.llm.licences import scan_licences
from outlay.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_stored_texts,
)

SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_find_mentions(text: str | None, phrases: dict) -> list[tuple]:
    words = reference_tokenize(text)
    words_by_phrase = {phrase: reference_tokenize(phrase) for phrase in phrases}
    return sorted(
        (phrase, phrases[phrase], pos)
        for phrase, phrase_words in words_by_phrase.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    )


@given(
    st.lists(SYMBOLS, min_size=1, max_size=4), st.lists(st.integers(-1, 2), max_size=30)
)
def test_matching_statistics_match_brute_force(sequences, text):
    def find_end_positions(pattern: list[int]) -> set[tuple]:
        return {
            (sequence_id, stop)
            for sequence_id, sequence in enumerate(sequences)
            for stop in range(len(pattern), len(sequence) + 1)
            if sequence[stop - len(pattern) : stop] == pattern
        }

    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            size
            for size in range(stop + 1)
            if find_end_positions(text[stop - size : stop])
        )
        assert not length or set(automaton.ends[state]) == find_end_positions(
            text[stop - length : stop]
        )


def test_mentions_match_naive_search_on_edge_cases(spark):
    phrases = PHRASES | {"Copyleft": "copyleft", "by by": "twice"}
    rng = random.Random(1)
    fragments = [
        *phrases,
        *" ".join(phrases).upper().split(),
        "Licensé",
        "of the GNU",
        "x",
    ]
    fuzzed_texts = [
        "".join(
            rng.choice(fragments) + rng.choice(" -\n_, ")
            for _ in range(rng.randrange(30))
        )
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in CC",
        "by the next",
        f"{random_text(1, 150_000)} cc-by",
        *fuzzed_texts,
    ]
    rows = [*enumerate(texts), (None, "cc by"), (None, "cc by")]
    actual = scan_licences(make_documents(spark, rows), phrases).collect()
    assert [(row.doc_id, row.n_words, sorted(row.mentions)) for row in actual] == [
        (doc_id, len(reference_tokenize(text)), reference_find_mentions(text, phrases))
        for doc_id, text in rows
    ]
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in actual
    )
    assert scan_licences(make_documents(spark, [])).count() == 0


def test_matches_are_chained_into_spans_across_edits(spark):
    notice = [word.decode() for word in reference_tokenize(TEMPLATES["mit"])]
    num_words = len(notice)
    variants = [
        notice,
        [
            *notice[:10],
            "changed",
            *notice[11:30],
            "three",
            "more",
            "words",
            *notice[30:],
        ],
        [*notice, *random_text(2, 50).split(), *notice],
        notice[:12],
        [*notice[:20], *random_text(3, 60).split(), *notice[20:40]],
    ]
    docs_df = make_documents(
        spark, enumerate(f"{random_text(1, 5)} {' '.join(words)}" for words in variants)
    )
    actual = [
        [span[:4] for span in row.spans] for row in scan_licences(docs_df).collect()
    ]
    assert actual == [
        [(5, num_words + 4, "mit", num_words)],
        [(5, num_words + 7, "mit", num_words - 1)],
        [
            (5, num_words + 4, "mit", num_words),
            (num_words + 55, 2 * num_words + 54, "mit", num_words),
        ],
        [],
        [],
    ]


def test_job_reports_base_phrases(spark, medium_dir):
    texts = read_stored_texts(medium_dir)
    actual = queries.licence_scan(spark, medium_dir).collect()
    assert len(actual) == len(texts) and any(row.n_base for row in actual)
    for row in actual:
        mentions = reference_find_mentions(texts[row.doc_id], BASE_PHRASES)
        positions = [pos for *_, pos in mentions]
        labels = {label for _, label, _ in mentions}
        bounds = min(positions, default=None), max(positions, default=None)
        assert row[2:6] == (len(positions), *bounds, ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(","))
