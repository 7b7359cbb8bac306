"""A sparse factorization machine over hashed terms (Rendle, ICDM 2010).

Every 32-bit hash has a weight and a latent factor vector. A text's margin is the sum of its term
weights and the pairwise dot products of their factors, with no normalisation by text length.
Lasso regularisation keeps uninformative parameters at exactly zero, so the hundreds of neutral
words in a text add no noise. Only nonzero rows are stored, and their number is unbounded.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gymfold.llm.probability import sigmoid
from gymfold.llm.ragged import RaggedArray

# A z-score reached by chance in about one of twenty million trials.
_SIGNIFICANCE_THRESHOLD = 5.5
_ROUNDS = 3
_STEPS = 150
_LEARNING_RATE = 0.2
_DROPOUT = 0.3
_WEIGHT_L1_PENALTY = 0.3
_FACTOR_LASSO_PENALTY = 0.3
_L2_PENALTY = 0.05
_BLOCK_TERMS = 2048


@dataclass(frozen=True)
class FactorizationMachine:
    """Row ``i`` of ``weights`` and ``factors`` corresponds to ``terms[i]``. Unlisted terms are zero."""

    bias: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, texts: RaggedArray) -> np.ndarray:
        """Return the log odds of each text, given as a row of its distinct terms."""
        return self._forward(_term_indices(texts, self.terms))[0]

    def _forward(
        self, features: RaggedArray
    ) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
        """Return each text's margin, its terms with nonzero factors, and the sum of those factors."""
        interacting = features.where(self.factors.any(axis=1)[features.values])
        factors = self.factors[interacting.values]
        sums, square_sums = (
            interacting.like(values).reduce(np.add) for values in (factors, factors**2)
        )
        linear = features.like(self.weights[features.values]).reduce(np.add)
        return (
            self.bias + linear + (sums**2 - square_sums).sum(axis=1) / 2,
            interacting,
            sums,
        )


def fit_factorization_machine(
    texts: RaggedArray, labels: np.ndarray, rank: int, pair_examples: int
) -> FactorizationMachine:
    """Minimise the regularised log loss over all terms in ``texts`` with a working-set method.

    A term is added when its gradient exceeds its penalty, and removed when it shrinks to zero.
    Factors need nonzero initialisation, as their gradient vanishes while all are zero. They are
    initialised for significant term pairs in the ``pair_examples`` texts with the largest residuals
    under the linear model.
    """
    rng = np.random.default_rng(0)
    prior_odds = (labels.sum() + 0.1) / ((1 - labels).sum() + 0.9)
    encoded = pa.array(texts.values).dictionary_encode()
    texts, vocabulary = (
        texts.like(encoded.indices.to_numpy()),
        encoded.dictionary.to_numpy(),
    )
    model = FactorizationMachine(
        np.log([prior_odds]), np.zeros(0, int), np.zeros(0), np.zeros((0, rank))
    )
    if not len(vocabulary):
        return model

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return _sums_per_term(texts, values, len(vocabulary))

    residuals = sigmoid(model.bias) - labels
    chi_squared = (
        sum_by_term(residuals) ** 2 / sum_by_term(_variances(residuals)) + 1e-9
    )
    # Gradient noise grows with the square root of a term's frequency. Weight penalties also shrink
    # as a term's association with one class strengthens. Factor penalties don't, since an
    # interaction can matter even when its individual terms don't.
    noise_scale = np.sqrt(sum_by_term(np.ones(len(labels))))
    penalties = np.stack(
        [
            _WEIGHT_L1_PENALTY * noise_scale / chi_squared,
            _FACTOR_LASSO_PENALTY * noise_scale,
        ]
    )
    is_significant = chi_squared > _SIGNIFICANCE_THRESHOLD**2
    model, residuals = _refit(
        _expand_working_set(model, is_significant), texts, labels, penalties, rng
    )
    if rank:
        is_interacting = _flag_interacting_terms(
            texts, residuals, pair_examples, len(vocabulary)
        )
        model, residuals = _refit(
            _expand_working_set(model, is_interacting, 0.1),
            texts,
            labels,
            penalties,
            rng,
        )
    for _ in range(_ROUNDS):
        factor_sums = model._forward(_term_indices(texts, model.terms))[2]
        sq_grad_norms = sum(
            sum_by_term(residuals * column) ** 2
            for column in factor_sums.T
            if column.any()
        )
        model = _expand_working_set(
            model, np.abs(sum_by_term(residuals)) > penalties[0]
        )
        model = _expand_working_set(model, sq_grad_norms > penalties[1] ** 2, 1e-3)
        model, residuals = _refit(model, texts, labels, penalties, rng)
    return replace(model, terms=vocabulary[model.terms])


def _term_indices(texts: RaggedArray, terms: np.ndarray) -> RaggedArray:
    vocabulary = pa.array(terms, pa.int32())
    matched = texts.where(
        pc.is_in(texts.values, vocabulary).to_numpy(zero_copy_only=False)
    )
    return matched.like(pc.index_in(matched.values, vocabulary).to_numpy())


def _sums_per_term(texts: RaggedArray, values: np.ndarray, n_terms: int) -> np.ndarray:
    sums = np.zeros(n_terms, np.float32)
    np.add.at(sums, texts.values, texts.spread(values.astype(np.float32)))
    return sums


def _variances(residuals: np.ndarray) -> np.ndarray:
    """Return the larger of the model's predicted variance and the squared residual."""
    return np.maximum(residuals**2, np.abs(residuals) * (1 - np.abs(residuals))) + 1e-12


def _flag_interacting_terms(
    texts: RaggedArray, residuals: np.ndarray, n_examples: int, n_terms: int
) -> np.ndarray:
    """Flag terms whose co-occurrence with another term has significantly biased residuals."""
    hard_examples = np.argsort(-np.abs(residuals), kind="stable")[:n_examples]
    texts = texts.take(hard_examples)
    residuals = residuals[hard_examples] - residuals[hard_examples].mean()
    variances = _variances(residuals)
    # By the Cauchy-Schwarz inequality, only these terms can be part of a significant pair.
    candidates = np.flatnonzero(
        _sums_per_term(texts, residuals**2 / variances, n_terms)
        > _SIGNIFICANCE_THRESHOLD**2
    )
    features = _term_indices(texts, candidates)
    incidence = np.zeros((len(candidates), len(texts)), bool)
    is_interacting = np.zeros(n_terms, bool)
    incidence[features.values, features.owners] = True
    for i in range(0, len(candidates), _BLOCK_TERMS):
        weighted = incidence[i : i + _BLOCK_TERMS] * np.float32(
            [[residuals], [variances]]
        )
        for j in range(i, len(candidates), _BLOCK_TERMS):
            residual_sums, variance_sums = (
                block @ incidence[j : j + _BLOCK_TERMS].T for block in weighted
            )
            a, b = np.nonzero(
                np.triu(
                    residual_sums**2 > _SIGNIFICANCE_THRESHOLD**2 * variance_sums,
                    i - j + 1,
                )
            )
            is_interacting[candidates[np.append(i + a, j + b)]] = True
    return is_interacting


def _expand_working_set(
    model: FactorizationMachine, term_mask: np.ndarray, init_scale: float = 0.0
) -> FactorizationMachine:
    """Add the selected terms to the working set, randomly initialising zero factors at ``init_scale``."""
    terms = np.append(model.terms, np.setdiff1d(np.flatnonzero(term_mask), model.terms))
    n_added = len(terms) - len(model.terms)
    factors = np.pad(model.factors, [(0, n_added), (0, 0)])
    needs_init = term_mask[terms] & ~factors.any(axis=1)
    std = init_scale / np.sqrt(1 + needs_init.sum() / 16)
    factors[needs_init] = np.random.default_rng(n_added).normal(
        0, std, factors[needs_init].shape
    )
    return FactorizationMachine(
        model.bias, terms, np.pad(model.weights, (0, n_added)), factors
    )


def _refit(
    model: FactorizationMachine,
    texts: RaggedArray,
    labels: np.ndarray,
    penalties: np.ndarray,
    rng: np.random.Generator,
) -> tuple[FactorizationMachine, np.ndarray]:
    """Fit the working set with proximal Adam, and return the model and each text's mean residual.

    Dropout is applied to terms without factors, so a text is still detected when some are unseen.
    """
    features = _term_indices(texts, model.terms)
    penalties = [0, *penalties[:, model.terms, None]]
    params = model.bias[:, None], model.weights[:, None], model.factors
    first_moments, second_moments = (
        [np.zeros((len(param), 1)) for param in params] for _ in range(2)
    )
    mean_residuals = np.zeros(len(labels))
    for step in range(1, _STEPS + 1):
        dropout_rates = _DROPOUT * ~model.factors.any(axis=1)
        retained = features.where(
            rng.random(len(features.values)) >= dropout_rates[features.values]
        )
        margins, interacting, factor_sums = model._forward(retained)
        residuals = sigmoid(margins) - labels
        mean_residuals += (residuals - mean_residuals) / max(1, step - _STEPS // 2)
        factor_grads = np.zeros_like(model.factors)
        other_factor_sums = (
            interacting.spread(factor_sums) - model.factors[interacting.values]
        )
        np.add.at(
            factor_grads,
            interacting.values,
            interacting.spread(residuals)[:, None] * other_factor_sums,
        )
        weight_grads = (
            _sums_per_term(retained, residuals, len(model.terms))
            + _L2_PENALTY * model.weights
        )
        gradients = residuals.sum().reshape(1, 1), weight_grads[:, None], factor_grads

        learning_rate = _LEARNING_RATE * min(step / 10, 1 - step / (_STEPS + 1))
        for i, (param, gradient) in enumerate(zip(params, gradients)):
            first_moments[i] = first_moments[i] + (gradient - first_moments[i]) * max(
                1 / step, 0.2
            )
            second_moments[i] += (_row_norms(gradient) ** 2 - second_moments[i]) * max(
                1 / step, 0.05
            )
            step_size = learning_rate / (
                np.sqrt(second_moments[i]) + penalties[i] + 1e-3
            )
            param -= step_size * first_moments[i]
            param *= np.maximum(
                1 - step_size * penalties[i] / (_row_norms(param) + 1e-30), 0
            )
    is_nonzero = (model.weights != 0) | model.factors.any(axis=1)
    pruned = (
        values[is_nonzero] for values in (model.terms, model.weights, model.factors)
    )
    return FactorizationMachine(model.bias, *pruned), mean_residuals


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows, axis=1, keepdims=True)
