"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index."""

import numpy as np

from outlay.llm.texts import sizes_to_offsets
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

# Round cosine similarities to this many decimals so that floating-point noise cannot break ties.
_DECIMALS = 12


class BlockMaxIndex:
    """Posting lists partitioned into blocks of examples, with each term's maximum weight per block.

    Example ``i`` has the positive ``weights[offsets[i]:offsets[i + 1]]`` for the same slice of
    ``terms``, and must have at least one term. Examples are grouped into blocks by their rarest
    term, which keeps the upper bounds tight.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ) -> None:
        num_examples = len(offsets) - 1
        example_ids = np.repeat(np.arange(num_examples), np.diff(offsets))
        rarest_postings = np.lexsort((np.bincount(terms)[terms], example_ids))[
            offsets[:-1]
        ]
        self._examples = np.lexsort((-weights[rarest_postings], terms[rarest_postings]))
        self._block_size = block_size
        self._blocks = -(-num_examples // block_size)

        positions = np.argsort(self._examples)[example_ids]
        list_ids = terms.astype(np.int64) * self._blocks + positions // block_size
        order = np.argsort(list_ids, kind="stable")
        self._places = (positions % block_size)[order].astype(np.int32)
        self._weights = weights[order]
        self._starts = sizes_to_offsets(
            np.bincount(list_ids, minlength=term_count * self._blocks)
        )
        self._maxima = np.zeros((term_count, self._blocks))
        np.maximum.at(self._maxima.ravel(), list_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` nearest examples that share a query term, with their cosine scores.

        Ties are broken by lowest example index. Blocks are scanned in descending order of upper
        bound until no remaining bound reaches the k-th best score.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        examples = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 8
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch_examples, batch_scores = self._score(terms, weights, batch)
            examples = np.append(examples, batch_examples)
            scores = np.append(scores, batch_scores)
            if len(scores) >= k:
                threshold = np.partition(scores, -k)[-k]
                examples = examples[scores >= threshold]
                scores = scores[scores >= threshold]
                pending = pending[upper_bounds[pending] + 10.0**-_DECIMALS >= threshold]
        top_k = np.lexsort((examples, -scores))[:k]
        return examples[top_k], scores[top_k]

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        list_ids = (terms[:, None].astype(np.int64) * self._blocks + blocks).ravel()
        sizes = self._starts[list_ids + 1] - self._starts[list_ids]
        shifts = self._starts[list_ids] - sizes_to_offsets(sizes)[:-1]
        postings = np.repeat(shifts, sizes) + np.arange(sizes.sum())
        term_indices, block_indices = np.divmod(np.arange(len(list_ids)), len(blocks))
        products = self._weights[postings] * np.repeat(weights[term_indices], sizes)
        score_indices = (
            np.repeat(block_indices, sizes) * self._block_size + self._places[postings]
        )
        scores = np.bincount(score_indices, products)
        block_indices, offsets_in_block = np.divmod(
            np.flatnonzero(scores), self._block_size
        )
        positions = blocks[block_indices] * self._block_size + offsets_in_block
        return self._examples[positions], scores[scores != 0].round(_DECIMALS)
