"""Score toxicity with a k-nearest-neighbours (kNN) classifier using TF-IDF cosine similarity.

With the full vocabulary, the nearest neighbours of a text just share its topic, because hundreds of
rare words outweigh a few insults. The vocabulary is therefore limited to discriminative words,
those associated with either label, plus one out-of-vocabulary (OOV) term for all other words. The
search is exact in that feature space.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.llm.block_max import BlockMaxIndex
from outlay.llm.labelling import sample_labelled_docs, sigmoid
from outlay.llm.shingles import build_shingle_sets
from outlay.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    iter_text_slices,
    split_words,
    make_text_udf,
)
from outlay.workspace import checkpointed, register_module_by_value

register_module_by_value(__name__)

_EVIDENCE_TYPE = "array<struct<doc_id: long, label: int, cosine: double>>"
_OOV_TERM_ID = 0
_MIN_EXAMPLES_PER_TERM = 3
_MIN_ODDS_RATIO = 4


@dataclass(frozen=True)
class KnnConfig:
    """The number of voting ``neighbours`` and the limits on model size.

    The model is fitted on at most ``max_examples`` labelled documents with at most ``max_postings``
    postings in total, using a vocabulary of at most ``max_terms`` words. These limits cap the size
    of the index sent to every task, at about 80 MB by default.
    """

    neighbours: int = 10
    max_examples: int = 40_000
    max_terms: int = 2048
    max_postings: int = 5_000_000


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and nearest examples as ``evidence``.

    Training examples are the documents with a (``doc_id``, ``label``) row; document frequencies are
    computed over all documents. Votes are weighted by cosine similarity and calibrated to a
    probability by Platt scaling, fitted on the examples' leave-one-out votes. Ties are broken by
    the smaller id.

    A score depends only on the full text, so duplicate rows and null ids are scored normally. A
    text that is null, empty or entirely out of vocabulary has no evidence and gets the base rate of
    such examples. Null labels are ignored; with no labels, all scores are 0.5. Empty input returns
    an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sampled_labels = sample_labelled_docs(texts, labels, config.max_examples)
    train_labels = F.broadcast(
        checkpointed(_deduplicate_examples(texts.join(sampled_labels, "doc_id")))
    )
    vocabulary = _select_vocabulary(
        texts.join(train_labels, "doc_id"), config.max_terms
    )
    count_terms = make_text_udf(
        lambda text_batch: _term_counts(text_batch, vocabulary),
        "terms array<int>, counts array<int>",
    )
    doc_vectors = checkpointed(
        texts.select("doc_id", count_terms("text").alias("vector"))
    )

    examples = checkpointed(
        _limit_postings(doc_vectors.join(train_labels, "doc_id"), config.max_postings)
    )
    indexed = (
        examples.filter(F.array_max("vector.terms") > _OOV_TERM_ID)
        .toArrow()
        .sort_by("doc_id")
    )
    model = _NeighbourIndex(
        indexed, _inverse_frequencies(doc_vectors, len(vocabulary) + 1)
    )

    def with_evidence(df: DataFrame, k: int) -> DataFrame:
        @F.arrow_udf(_EVIDENCE_TYPE)
        def search(vectors: pa.Array) -> pa.Array:
            return model.evidence(vectors, k)

        return df.withColumn("evidence", search("vector"))

    leave_one_out_sql = (
        f"slice(filter(evidence, e -> e.doc_id != doc_id), 1, {config.neighbours})"
    )
    calibration_data = with_evidence(examples, config.neighbours + 1).selectExpr(
        _toxic_vote_share_sql(leave_one_out_sql), "label"
    )
    slope, intercept = _fit_platt_scaling(calibration_data.toArrow())
    score_sql = f"0.5d + 0.5d * tanh(0.5d * ({slope}d * {_toxic_vote_share_sql('evidence')} + {intercept}d)) AS score"
    return with_evidence(doc_vectors, config.neighbours).selectExpr(
        "doc_id", score_sql, "evidence"
    )


def _toxic_vote_share_sql(evidence: str) -> str:
    """Build the SQL expression for the toxic share of weighted votes, or 0 if there are none."""
    toxic_votes = f"aggregate({evidence}, 0d, (total, e) -> total + e.label * e.cosine)"
    total_votes = f"aggregate({evidence}, 0d, (total, e) -> total + e.cosine)"
    return f"coalesce(try_divide({toxic_votes}, {total_votes}), 0d)"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep one id per label and minimum shingle hash, so duplicates do not skew term statistics."""

    def get_min_shingle(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, 5)
        min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
        return pa.array(min_hashes, mask=np.diff(offsets) == 0)

    hashed = labelled.withColumn(
        "family", make_text_udf(get_min_shingle, "long")("text")
    )
    deduplicated = hashed.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduplicated.select("doc_id", "label").distinct()


def _select_vocabulary(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select up to ``max_terms`` words that are significantly associated with either label.

    Words must pass an odds ratio threshold and a likelihood-ratio test adjusted for multiple
    comparisons.
    """
    schema = "term binary, a long, b long"
    counts = examples.select("text", "label").mapInArrow(_count_terms_by_label, schema)
    counts = counts.groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    counts = checkpointed(
        counts.filter(f"term IS NULL OR a + b >= {_MIN_EXAMPLES_PER_TERM}")
    )
    n_toxic, n_clean, n_tests = counts.agg(F.max("a"), F.max("b"), F.count("*")).first()
    if not n_toxic or not n_clean:
        return pa.array([], pa.binary())

    def log_likelihood(*cells: str) -> str:
        return " + ".join(f"({cell}) * ln(greatest({cell}, 1))" for cell in cells)

    # Contingency table: toxic and clean examples with the word (a, b) and without it (c, d).
    observed = log_likelihood("a", "b", "c", "d", "a + b + c + d")
    independent = log_likelihood("a + b", "c + d", "a + c", "b + d")
    log_odds = "ln((a + .5d) * (d + .5d) / (b + .5d) / (c + .5d))"
    ranked_terms = (
        counts.withColumns({"c": n_toxic - F.col("a"), "d": n_clean - F.col("b")})
        .withColumn("gain", F.expr(f"{observed} - ({independent})"))
        .filter(
            f"gain > {math.log(n_tests)} AND abs({log_odds}) > ln({_MIN_ODDS_RATIO})"
        )
        .filter("term IS NOT NULL")
        .orderBy(F.desc("gain"), "term")
    )
    return pa.array(
        [bytes(row.term) for row in ranked_terms.take(max_terms)], pa.binary()
    )


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples containing each term. The null term holds the totals."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], 4 << 20):
            words = _tokenize(batch["text"][row_slice])
            encoded = words.values.dictionary_encode()
            terms = encoded.dictionary.cast(pa.binary())
            doc_indices, term_ids, _ = _count_occurrences(
                words.owners, encoded.indices.to_numpy()
            )
            columns = {"term": pa.concat_arrays([terms, pa.nulls(1, pa.binary())])}
            for name, label in (("a", 1), ("b", 0)):
                has_label = batch["label"][row_slice].to_numpy() == label
                counts = np.bincount(
                    term_ids[has_label[doc_indices]], minlength=len(terms)
                )
                columns[name] = np.append(counts, has_label.sum())
            yield pa.record_batch(columns)


def _count_occurrences(
    doc_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (document index, term id) pairs and their counts."""
    pairs, counts = np.unique(doc_indices << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _term_counts(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Build a sparse term count vector per text. Vocabulary word ``i`` has term id ``i + 1``."""
    words = _tokenize(texts)
    doc_indices, terms, counts = _count_occurrences(
        words.owners, words.numbers_in(vocabulary) + 1
    )
    offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    list_arrays = [
        to_list_array(values.astype(np.int32), offsets) for values in (terms, counts)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])


def _inverse_frequencies(doc_vectors: DataFrame, term_count: int) -> np.ndarray:
    doc_frequencies = np.zeros(term_count)
    for term, count in (
        doc_vectors.select(F.explode("vector.terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = count
    return 1 + np.log((1 + doc_vectors.count()) / (1 + doc_frequencies))


def _limit_postings(examples: DataFrame, max_postings: int) -> DataFrame:
    """Truncate the sample to ``max_postings`` postings. The window only processes ids and sizes."""
    vector = F.max("vector").alias("vector")
    examples = checkpointed(examples.groupBy("doc_id", "label").agg(vector))
    sizes = examples.select("doc_id", F.size("vector.terms").alias("size"))
    running_total = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    over_limit = sizes.withColumn("so_far", running_total).filter(
        F.col("so_far") > max_postings
    )
    return examples.join(F.broadcast(over_limit), "doc_id", "anti")


class _NeighbourIndex:
    """Nearest-neighbour index over the TF-IDF vectors of the labelled examples."""

    def __init__(self, examples: pa.Table, inverse_frequencies: np.ndarray) -> None:
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["label"].to_numpy()
        self._inverse_frequencies = inverse_frequencies
        vectors = self._weighted(examples["vector"].combine_chunks())
        self._index = BlockMaxIndex(*vectors, term_count=len(inverse_frequencies))

    def evidence(self, vectors: pa.Array, k: int) -> pa.Array:
        terms, weights, offsets = self._weighted(vectors)
        matches = [(np.empty(0, np.int64), np.empty(0))]
        sizes = np.zeros(len(vectors), np.int64)
        in_vocab_positions = np.flatnonzero(terms != _OOV_TERM_ID)
        for row in np.unique(
            np.searchsorted(offsets, in_vocab_positions, side="right") - 1
        ):
            term_slice = slice(offsets[row], offsets[row + 1])
            matches.append(
                self._index.nearest(terms[term_slice], weights[term_slice], k)
            )
            sizes[row] = len(matches[-1][0])
        example_indices, cosines = map(np.concatenate, zip(*matches))
        columns = [self._ids[example_indices], self._labels[example_indices], cosines]
        neighbours = pa.StructArray.from_arrays(columns, ["doc_id", "label", "cosine"])
        return to_list_array(neighbours, sizes_to_offsets(sizes))

    def _weighted(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term ids, L2-normalized ``(1 + log(tf)) * idf`` weights, and row offsets."""
        term_lists, count_lists = vectors.flatten()
        terms = term_lists.flatten().to_numpy()
        sizes = term_lists.value_lengths().to_numpy()
        weights = (
            1 + np.log(count_lists.flatten().to_numpy())
        ) * self._inverse_frequencies[terms]
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        return (
            terms,
            weights / np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices],
            sizes_to_offsets(sizes),
        )


def _fit_platt_scaling(calibration_data: pa.Table) -> tuple[float, float]:
    """Fit Platt scaling to (vote share, label) rows and return the slope and intercept."""
    vote_shares, labels = (column.to_numpy() for column in calibration_data.columns)
    order = np.lexsort((labels, vote_shares))
    vote_shares = vote_shares[order]
    labels = labels[order]
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([vote_shares, np.ones(len(vote_shares))])
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design @ coefs)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-3 * np.eye(2)
        coefs += np.clip(
            np.linalg.solve(hessian, design.T @ (targets - predicted)), -4, 4
        )
    return float(coefs[0]), float(coefs[1])
