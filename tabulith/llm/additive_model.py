"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log odds are the sum of an intercept and one lookup table value per feature and per selected feature pair.
Cyclic boosting adds a shallow tree to each table in turn, so every term can be inspected and plotted independently.
"""

import itertools
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 40
    learning_rate: float = 0.1
    tree_depth: int = 2
    l2: float = 3.0
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds with one axis per feature, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bin_indices = [
            edges.searchsorted(samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]
    training_rows: int

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _logistic(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects by boosting, then the pairwise interactions that best explain the residuals.

    Labels must be 0 or 1. If either class is missing, the model predicts the smoothed positive rate.
    """
    num_positives = int(labels.sum())
    intercept = float(
        np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    )
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, (), len(labels))
    features = range(samples.shape[1])
    log_odds = np.full(len(labels), intercept)

    main_edges = [_bin_edges(column, settings.bins) for column in samples.T]
    main_effects = [Term.empty((feature,), main_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, settings)

    interaction_edges = [_bin_edges(column, settings.pair_bins) for column in samples.T]
    interactions = [
        Term.empty(pair, interaction_edges)
        for pair in itertools.combinations(features, 2)
    ]
    probs = _logistic(log_odds)
    interactions.sort(
        key=lambda term: -_find_best_interaction_split(
            _histograms(term, term.cells(samples), labels, probs), settings.l2
        )[0]
    )
    _boost(interactions[: settings.pairs], samples, labels, log_odds, settings)
    return AdditiveModel(
        intercept, (*main_effects, *interactions[: settings.pairs]), len(labels)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-40, 40)))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute edges midway between adjacent values, combining quantile bins with equal-width bins to capture gaps."""
    distinct = np.unique(values)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)]
    )
    upper_indices = np.unique(distinct.searchsorted(candidates, "right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> None:
    """Run cyclic boosting over the terms, updating their tables and `log_odds` in place."""
    indices_per_term = [term.cells(samples) for term in terms]
    for _ in range(settings.rounds):
        for term, cell_indices in zip(terms, indices_per_term):
            hist = _histograms(term, cell_indices, labels, _logistic(log_odds))
            step = settings.learning_rate * _fit_tree(
                hist, settings.tree_depth, settings.l2
            )
            term.table[...] += step
            log_odds += step.take(cell_indices)


def _histograms(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the negative gradients and the Hessians of the log loss for each table cell."""
    hist = [
        np.bincount(cell_indices, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(hist, (2, *term.table.shape))


def _leaf_score(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + l2)


def _find_best_split(hist: np.ndarray, l2: float) -> tuple[int, int]:
    """Return the histogram axis and index of the highest-scoring binary split."""
    splits = []
    for axis in (axis for axis in range(1, hist.ndim) if hist.shape[axis] > 1):
        left_sums = (
            np.moveaxis(hist, axis, 1)
            .reshape(2, hist.shape[axis], -1)
            .sum(axis=2)
            .cumsum(axis=1)
        )
        scores = _leaf_score(left_sums[:, :-1], l2) + _leaf_score(
            left_sums[:, -1:] - left_sums[:, :-1], l2
        )
        splits.append((scores.max(), axis, int(scores.argmax()) + 1))
    return max(splits)[1:]


def _find_best_interaction_split(hist: np.ndarray, l2: float) -> tuple[float, int]:
    """Return the score of the best four-quadrant split of a feature pair and its index on the first feature."""
    prefix_sums = hist.cumsum(axis=1).cumsum(axis=2)
    upper = prefix_sums[:, :, -1:]
    left = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = (
        prefix_sums,
        upper - prefix_sums,
        left - prefix_sums,
        total - upper - left + prefix_sums,
    )
    scores = sum(_leaf_score(quadrant, l2) for quadrant in quadrants)[:-1, :-1]
    return (
        (scores.max(), int(scores.max(axis=1).argmax()) + 1)
        if scores.size
        else (0.0, 0)
    )


def _fit_tree(hist: np.ndarray, depth: int, l2: float) -> np.ndarray:
    """Fit a regression tree and return its leaf values (Newton steps) as a lookup table.

    The root of an interaction tree evaluates two splits jointly, since neither alone has gain for a pure interaction.
    """
    if depth == 0 or hist[0].size == 1:
        return np.full(hist.shape[1:], hist[0].sum() / (hist[1].sum() + l2))
    use_lookahead = depth > 1 and hist.ndim == 3 and min(hist.shape[1:]) > 1
    axis, split_index = (
        (1, _find_best_interaction_split(hist, l2)[1])
        if use_lookahead
        else _find_best_split(hist, l2)
    )
    return np.concatenate(
        [
            _fit_tree(child, depth - 1, l2)
            for child in np.split(hist, [split_index], axis)
        ],
        axis - 1,
    )
