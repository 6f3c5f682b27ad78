"""A generalized additive model with pairwise interactions (GA2M), trained by cyclic boosting.

Based on Lou et al., "Accurate intelligible models with pairwise interactions", KDD 2013. Boosting
cycles through the features, fitting a shallow tree on each feature's bins and adding it to that
feature's lookup table. The feature pairs that best explain the residuals are then added as
interaction terms. A text's log odds are the intercept plus one cell from each table, so each score
can be explained by its per-term contributions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from quartercast.llm.learning import prior_log_odds, sigmoid

_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for binning, interaction selection and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 80
    pair_cycles: int = 30
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's flat index into the lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms, in log odds."""

    intercept: float
    terms: list[Term]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each feature row."""
        baseline = np.full(len(rows), self.intercept)
        return sum((term.table.take(term.cells(rows)) for term in self.terms), baseline)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction from its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting after each bin along the last axis."""
    left_sums = histogram.cumsum(axis=-1)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:] - left_sums)


def _fit_stump(histogram: np.ndarray) -> np.ndarray:
    """Fit the best decision stump and return its value for each bin."""
    split_index = int(_split_gains(histogram).argmax()) + 1
    leaves = [
        _leaf_value(child.sum(axis=1))
        for child in np.split(histogram, [split_index], axis=1)
    ]
    return np.repeat(leaves, [split_index, histogram.shape[1] - split_index])


def _fit_univariate_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a depth-2 tree on a single feature and return its value for each bin."""
    children = np.split(histogram, [int(_split_gains(histogram).argmax()) + 1], axis=1)
    return np.concatenate([_fit_stump(child) for child in children if child.size])


def _root_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute each root split's gain on the first feature, with best child splits on the second."""
    left_sums = histogram.cumsum(axis=1)
    return _split_gains(left_sums).max(axis=-1) + _split_gains(
        left_sums[:, -1:] - left_sums
    ).max(axis=-1)


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits on one feature, then the other, and return its cell values."""
    transposed = histogram.transpose(0, 2, 1)
    is_transposed = (
        _root_split_gains(transposed).max() > _root_split_gains(histogram).max()
    )
    histogram = transposed if is_transposed else histogram
    children = np.split(
        histogram, [int(_root_split_gains(histogram).argmax()) + 1], axis=1
    )
    values = np.vstack(
        [
            np.tile(_fit_stump(child.sum(axis=1)), (child.shape[1], 1))
            for child in children
        ]
    )
    return values.T if is_transposed else values


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values, at quantiles and in the widest gaps.

    The gap edges separate small, outlying classes that quantile edges alone would miss.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, bins) / bins * len(values)
    )
    edge_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[: bins // 8]
    )
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: BoostingSettings,
) -> AdditiveModel:
    """Fit the main effects, rank all feature pairs on the residuals, then fit the top pairs."""
    intercept = prior_log_odds(labels, weights)
    logits, weights = np.full(len(rows), intercept), weights * len(weights) / max(
        weights.sum(), 1
    )

    def init_terms(feature_groups: list[tuple[int, ...]], bins: int) -> list[Term]:
        edges = [_bin_edges(values, bins) for values in rows.T]
        return [
            Term(
                group,
                tuple(edges[i] for i in group),
                np.zeros([len(edges[i]) + 1 for i in group]),
            )
            for group in feature_groups
        ]

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        probs = sigmoid(logits)
        derivatives = weights * (labels - probs), weights * probs * (1 - probs)
        sums = [
            np.bincount(cells, derivative, term.table.size)
            for derivative in derivatives
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(
        terms: list[Term], cycles: int, fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        for term, cells in [(term, term.cells(rows)) for term in terms] * cycles:
            step = settings.learning_rate * fit_tree(build_histogram(term, cells))
            np.add(term.table, step, out=term.table)
            np.add(logits, step.take(cells), out=logits)

    main_effects = init_terms([(i,) for i in range(rows.shape[1])], settings.bins)
    boost(main_effects, settings.cycles, _fit_univariate_tree)
    interactions = init_terms(
        list(combinations(range(rows.shape[1]), 2)), settings.pair_bins
    )
    interactions.sort(
        key=lambda term: -_root_split_gains(
            build_histogram(term, term.cells(rows))
        ).max()
    )
    boost(interactions[: settings.pairs], settings.pair_cycles, _fit_interaction_tree)
    return AdditiveModel(intercept, main_effects + interactions[: settings.pairs])
