"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of *terms*, each a lookup table over the bins of one or two features.
Boosting cycles through the terms and adds one shallow tree to each in turn, so a table is the sum
of its trees. See Lou et al., "Accurate intelligible models with pairwise interactions" (2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

# L2 regularisation of leaf values, which keeps steps finite when a leaf contains only one class.
_L2_PENALTY = 1.0


class Term(NamedTuple):
    """A lookup `table` with one axis per feature in `features`, binned by `edges`."""

    features: Sequence[int]
    edges: Sequence[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], edges: Sequence[np.ndarray]) -> Term:
        term_edges = [edges[feature] for feature in features]
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            bin_edges.searchsorted(values[:, f])
            for f, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(self, cells: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Sum the gradients and Hessians in each cell."""
        sums = [np.bincount(cells, weights, self.table.size) for weights in grad_hess]
        return np.reshape(sums, (2, *self.table.shape))


class AdditiveModel(NamedTuple):
    intercept: float
    terms: Sequence[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature `values`."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _logistic(log_odds)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _gradients_and_hessians(labels: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the gradient and negative Hessian of the log-likelihood for each row."""
    probs = _logistic(log_odds)
    return np.array([labels - probs, probs * (1 - probs)])


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _leaf_values(histogram: np.ndarray) -> np.ndarray:
    """Return the Newton step for a leaf, repeated across all of its cells."""
    return np.full(
        histogram.shape[1:], histogram[0].sum() / (histogram[1].sum() + _L2_PENALTY)
    )


def _fit_single_feature_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree over the bins of one feature and return its lookup table."""
    if not depth or histogram.shape[1] == 1:
        return _leaf_values(histogram)
    left_sums = histogram.cumsum(axis=1)
    split = 1 + (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1].argmax()
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.hsplit(histogram, [split])
        ]
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features immediately after each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    return sum(map(_gain, quadrants))


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its lookup table."""
    row, column = np.unravel_index(
        _quadrant_gains(histogram).argmax(), histogram.shape[1:]
    )
    halves = np.split(histogram, [row + 1], axis=1)
    return np.block(
        [[*map(_leaf_values, np.split(half, [column + 1], axis=2))] for half in halves]
    )


@dataclass(frozen=True)
class CyclicBoosting:
    """Boosts one main effect per feature, then the top `pairs` interactions by residual gain."""

    rounds: int = 60
    learning_rate: float = 0.05
    bins: int = 64
    pairs: int = 8
    pair_bins: int = 16

    def fit(self, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit the model. With no training rows, it always predicts a probability of 0.5."""
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if not len(labels):
            return AdditiveModel(intercept, [])
        log_odds = np.full(len(labels), intercept)
        features = range(values.shape[1])

        edges = _quantile_edges(values, self.bins)
        main_effects = [Term.blank([feature], edges) for feature in features]
        self._boost(main_effects, values, labels, log_odds)

        edges, grad_hess = _quantile_edges(
            values, self.pair_bins
        ), _gradients_and_hessians(labels, log_odds)
        interactions = sorted(
            (Term.blank(pair, edges) for pair in combinations(features, 2)),
            key=lambda term: -_quadrant_gains(
                term.histogram(term.cells(values), grad_hess)
            ).max(),
        )[: self.pairs]
        self._boost(interactions, values, labels, log_odds)
        return AdditiveModel(intercept, main_effects + interactions)

    def _boost(
        self,
        terms: Sequence[Term],
        values: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Run the boosting rounds, updating the tables of `terms` and `log_odds` in place."""
        cells_by_term = [term.cells(values) for term in terms]
        for _ in range(self.rounds):
            for term, cells in zip(terms, cells_by_term):
                fit_tree = (
                    _fit_single_feature_tree
                    if len(term.features) == 1
                    else _fit_pair_tree
                )
                step = self.learning_rate * fit_tree(
                    term.histogram(cells, _gradients_and_hessians(labels, log_odds))
                )
                term.table[...] += step
                log_odds += step.take(cells)


def _quantile_edges(values: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Return bin edges per feature, midway between each quantile and the next larger value."""
    edges = []
    for column in np.sort(values, axis=0).T:
        quantiles = np.unique(column[np.arange(n_bins) * len(column) // n_bins])
        quantiles = quantiles[quantiles < column[-1]]
        edges.append(
            (quantiles + column[column.searchsorted(quantiles, side="right")]) / 2
        )
    return edges
