"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013)."""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from outlay.llm.labelling import sigmoid
from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

# Feature indices: one for a main effect, two for a pairwise interaction.
Term = tuple[int, ...]

# Added to each leaf's Hessian sum to shrink leaves with few rows towards zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting settings. Each cycle fits a shallow tree per term; top pairs follow main effects."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 8
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """A classifier whose log-odds are the ``intercept`` plus one lookup table entry per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Fit on one row of ``features`` per label. With no rows, the model always predicts 0.5."""
        edges = [_compute_bin_edges(column, config.bins) for column in features.T]
        positives = labels.sum()
        model = cls(
            edges, float(np.log((positives + 1) / (len(labels) - positives + 1))), {}
        )
        if 0 < positives < len(labels):
            bins = model._bins(features)
            varying_features = [
                index for index, bin_edges in enumerate(edges) if len(bin_edges)
            ]
            model._boost([(index,) for index in varying_features], bins, labels, config)
            pairs = model._ranked(list(combinations(varying_features, 2)), bins, labels)
            model._boost(pairs[: config.pairs], bins, labels, config)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        return sigmoid(self._logits(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.searchsorted(edges, x) for edges, x in zip(self.edges, features.T)]
        )

    def _logits(self, bins: np.ndarray) -> np.ndarray:
        logits = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[list(term)])]
        return logits

    def _cells(
        self, term: Term, bins: np.ndarray
    ) -> tuple[np.ndarray, tuple[int, ...]]:
        """Return each row's flat index into the term's lookup table, and the table's shape."""
        shape = tuple(len(self.edges[index]) + 1 for index in term)
        return np.ravel_multi_index(bins[list(term)], shape), shape

    def _boost(
        self,
        terms: list[Term],
        bins: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        logits = self._logits(bins)
        term_cells = {term: self._cells(term, bins) for term in terms}
        for _ in range(config.cycles):
            for term, (cells, shape) in term_cells.items():
                sums = _build_histograms(cells, shape, labels, sigmoid(logits))
                step = config.learning_rate * _fit_tree(sums, depth=2)
                self.tables[term] = self.tables.get(term, 0) + step
                logits += step.ravel()[cells]

    def _ranked(
        self, pairs: list[Term], bins: np.ndarray, labels: np.ndarray
    ) -> list[Term]:
        """Rank feature pairs by the gain of their best four-quadrant split on the residuals."""
        predicted = sigmoid(self._logits(bins))

        def score_pair(pair: Term) -> float:
            return _quadrant_gains(
                _build_histograms(*self._cells(pair, bins), labels, predicted)
            ).max()

        return sorted(pairs, key=score_pair, reverse=True)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges, each midway between two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
    )
    # A value that spans several quantiles needs a bin edge on both sides.
    indices = np.union1d(indices, np.flatnonzero(counts * num_bins > len(values)) - 1)
    indices = indices[(indices >= 0) & (indices < len(distinct) - 1)]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _build_histograms(
    cells: np.ndarray, shape: tuple[int, ...], labels: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Return the per-cell sums of residuals and Hessians, stacked on the first axis."""
    row_stats = labels - predicted, predicted * (1 - predicted)
    return np.stack(
        [np.bincount(cells, stat, np.prod(shape)).reshape(shape) for stat in row_stats]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting a 2D histogram after each row and column."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    return sum(map(_gain, quadrants))[:-1, :-1]


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree and return the Newton step for each cell.

    A pair is split on its first feature at the best quadrant split, then each child is split on
    the second. This detects interactions even when neither feature has a marginal effect.
    """
    axis = 1 if depth == 2 else sums.ndim - 1
    totals = sums.sum(
        axis=tuple(other for other in range(1, sums.ndim) if other != axis)
    )
    if depth == 0 or totals.shape[1] == 1:
        return np.full(
            sums.shape[1:], totals[0].sum() / (totals[1].sum() + _L2_PENALTY)
        )
    if sums.ndim == 3 and depth == 2:
        gains = _quadrant_gains(sums).max(axis=1)
    else:
        left_sums = totals.cumsum(axis=1)
        gains = (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1]
    children = np.split(sums, [gains.argmax() + 1], axis=axis)
    return np.concatenate(
        [_fit_tree(child, depth - 1) for child in children], axis=axis - 1
    )
