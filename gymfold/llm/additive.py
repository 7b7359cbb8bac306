"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookups: one table per feature and one per selected pair of features, each
indexed by bins. The tables can be inspected and plotted to explain why a document was rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from gymfold.llm.probability import sigmoid

_MAIN_EFFECT_BINS = 256
_INTERACTION_BINS = 32
_LEARNING_RATE = 0.1
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of one or two ``features``, with their bin ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    def predict(self, samples: np.ndarray) -> np.ndarray:
        margins = np.full(len(samples), self.intercept)
        for term in self.terms:
            margins += term.table.take(term.cells(samples))
        return sigmoid(margins)


def fit_additive(
    samples: np.ndarray, labels: np.ndarray, pairs: int, cycles: int
) -> AdditiveModel:
    """Boost the main effects, then the ``pairs`` interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    margins = np.full(len(labels), intercept)
    main_effects = _init_terms(samples, 1, _MAIN_EFFECT_BINS)
    _boost(main_effects, samples, labels, margins, cycles)

    probabilities = sigmoid(margins)
    candidates = _init_terms(samples, 2, _INTERACTION_BINS)
    candidates.sort(
        key=lambda term: -_fit_best_tree(
            term, term.cells(samples), labels, probabilities
        )[0]
    )
    _boost(candidates[:pairs], samples, labels, margins, cycles)
    return AdditiveModel(intercept, main_effects + candidates[:pairs])


def _init_terms(samples: np.ndarray, arity: int, num_bins: int) -> list[Term]:
    quantiles = np.quantile(
        samples, np.linspace(0, 1, num_bins), axis=0, method="nearest"
    )
    edges = [(values[1:] + values[:-1]) / 2 for values in map(np.unique, quantiles.T)]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(range(samples.shape[1]), arity)
    ]


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    cycles: int,
) -> None:
    """Boost the terms round-robin in small steps, so correlated features share their effect."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            step = (
                _LEARNING_RATE
                * _fit_best_tree(term, cells, labels, sigmoid(margins))[1]
            )
            term.table[...] += step
            margins += step.take(cells)


def _fit_best_tree(
    term: Term, cells: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and table of the best tree that splits once on each of the term's features."""
    shape = term.table.shape
    residual_sums, hessian_sums = (
        _leaf_sums(np.bincount(cells, values, term.table.size).reshape(shape))
        for values in (labels - probabilities, probabilities * (1 - probabilities))
    )
    leaf_values = residual_sums / (hessian_sums + _LEAF_PENALTY)
    gains = (leaf_values * residual_sums).sum(axis=0)
    splits = np.unravel_index(gains.argmax(), shape)
    table = np.empty(shape)
    regions = product(*((slice(split + 1), slice(split + 1, None)) for split in splits))
    for region, leaf in zip(regions, leaf_values):
        table[region] = leaf[splits]
    return gains[splits], table


def _leaf_sums(histogram: np.ndarray) -> np.ndarray:
    """Return each leaf's histogram sum for every combination of split points."""
    sums = [histogram]
    for axis in range(histogram.ndim):
        left_sums = [part.cumsum(axis) for part in sums]
        sums = [
            side for left in left_sums for side in (left, left.take([-1], axis) - left)
        ]
    return np.stack(sums)
