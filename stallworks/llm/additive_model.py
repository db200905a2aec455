"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions",
2013. The shallow trees are accumulated directly into lookup tables rather than stored.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_BINS = 48
PAIR_BINS = 12
TREE_DEPTH = 2

# L2 regularisation: added to a leaf's curvature (Hessian sum) to shrink its value.
RIDGE = 1.0
# Minimum deviance reduction for a split. Pairs need more because they overfit far more easily.
MIN_SPLIT_GAIN = 0.01
MIN_PAIR_GAIN = 8.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features. `edges` are the bin boundaries."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of feature values."""
        bins = [
            np.searchsorted(e, values[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    max_pairs: int = 8,
    max_rounds: int = 80,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit a main effect per feature, then the `max_pairs` interactions with the highest gain."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(labels) == 0:
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])

    def boost(terms: list[Term], fit_tree: Callable[..., np.ndarray]) -> None:
        cells_by_term = [term.cells(values) for term in terms]
        for _ in range(max_rounds):
            previous_log_odds = log_odds.copy()
            for term, cells in zip(terms, cells_by_term):
                step = learning_rate * fit_tree(
                    *_histograms(cells, term.table.shape, labels, log_odds)
                )
                term.table[...] += step
                log_odds[...] += step.ravel()[cells]
            if np.array_equal(previous_log_odds, log_odds):
                break

    def score_interaction(term: Term) -> float:
        histograms = _histograms(term.cells(values), term.table.shape, labels, log_odds)
        return _best_quadrants(*histograms)[0]

    main_edges = _quantile_edges(values, FEATURE_BINS)
    pair_edges = _quantile_edges(values, PAIR_BINS)
    main_effects = [Term.empty((feature,), main_edges) for feature in features]
    boost(main_effects, _interval_tree)
    candidates = [
        Term.empty(pair, pair_edges) for pair in itertools.combinations(features, 2)
    ]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:max_pairs]
    boost(interactions, _quadrant_tree)
    return AdditiveModel(
        intercept, [term for term in main_effects + interactions if term.table.any()]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-50, 50)))


def _quantile_edges(values: np.ndarray, num_bins: int) -> list[np.ndarray]:
    """Return bin edges per feature, halfway between each quantile and the next distinct value."""
    edges = []
    for column in values.T:
        distinct = np.unique(column)
        quantiles = np.quantile(
            column, np.arange(1, num_bins) / num_bins, method="lower"
        )
        lower_idx = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
        edges.append((distinct[lower_idx] + distinct[lower_idx + 1]) / 2)
    return edges


def _histograms(
    cells: np.ndarray, shape: tuple[int, ...], labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals and the log-loss curvature (Hessian) per cell."""
    probs = _sigmoid(log_odds)
    row_stats = labels - probs, probs * (1 - probs)
    return [
        np.bincount(cells, weights, np.prod(shape)).reshape(shape)
        for weights in row_stats
    ]


def _node_score(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return residual**2 / (curvature + RIDGE)


def _leaf_value(residual: np.ndarray, curvature: np.ndarray) -> float:
    return residual.sum() / (curvature.sum() + RIDGE)


def _interval_tree(
    residual: np.ndarray, curvature: np.ndarray, depth: int = 0
) -> np.ndarray:
    """Return per-bin values of a shallow single-feature tree; all 0 if no split has enough gain."""
    if depth < TREE_DEPTH and len(residual) > 1:
        left = np.cumsum(residual)[:-1], np.cumsum(curvature)[:-1]
        total = residual.sum(), curvature.sum()
        gains = (
            _node_score(*left)
            + _node_score(total[0] - left[0], total[1] - left[1])
            - _node_score(*total)
        )
        if gains.max() >= MIN_SPLIT_GAIN:
            sides = slice(gains.argmax() + 1), slice(gains.argmax() + 1, None)
            subtrees = [
                _interval_tree(residual[side], curvature[side], depth + 1)
                for side in sides
            ]
            return np.concatenate(subtrees)
    return np.full(len(residual), _leaf_value(residual, curvature) if depth else 0.0)


def _best_quadrants(
    residual: np.ndarray, curvature: np.ndarray
) -> tuple[float, int, int]:
    """Return the gain of the best two-feature split and the first bin after it on each axis."""

    def sum_quadrants(histogram: np.ndarray) -> list[np.ndarray]:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:]
        total = top_left[-1, -1]
        return [
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        ]

    gains = sum(map(_node_score, sum_quadrants(residual), sum_quadrants(curvature)))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    return (
        gains.max() - _node_score(residual.sum(), curvature.sum()),
        row + 1,
        column + 1,
    )


def _quadrant_tree(residual: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    gain, row, column = _best_quadrants(residual, curvature)
    values = np.zeros(residual.shape)
    if gain >= MIN_PAIR_GAIN:
        for quadrant in itertools.product(
            *((slice(split), slice(split, None)) for split in (row, column))
        ):
            values[quadrant] = _leaf_value(residual[quadrant], curvature[quadrant])
    return values
