"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

A single weight vector scores each example, and ordered thresholds divide the scores into ranks:
P(rank > k) = sigmoid(score - threshold k). Examples are stored in CSR layout, as feature indices
delimited by offsets.
"""

from dataclasses import dataclass

import numpy as np

from moundline.llm.adam import minimise
from moundline.llm.kernels import offsets_to_parent_indices


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights and ascending thresholds, one between each pair of adjacent ranks."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sum of each example's feature weights."""
        return np.bincount(
            offsets_to_parent_indices(offsets), self.weights[features], len(offsets) - 1
        )

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each example's probability distribution over ranks."""
        exceedance = _compute_exceedance_probabilities(
            self.scores(features, offsets), self.thresholds
        )
        return exceedance[:, :-1] - exceedance[:, 1:]


def fit_ordinal(
    features: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
    prior_stds: np.ndarray,
    steps: int = 400,
) -> OrdinalModel:
    """Fit the maximum a posteriori model to zero-based `ranks`, weighted by `sample_weights`.

    Each feature weight has a zero-mean normal prior with its standard deviation in `prior_stds`.
    Thresholds are parameterised as the first threshold plus log gaps, which keeps them ordered.
    """
    parent_indices = offsets_to_parent_indices(offsets)
    rows = np.arange(len(ranks))
    standardised_weights = np.zeros(len(prior_stds))
    threshold_params = np.zeros(ranks.max())

    def build_model() -> OrdinalModel:
        gaps = np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
        return OrdinalModel(standardised_weights * prior_stds, np.cumsum(gaps))

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        model = build_model()
        exceedance = _compute_exceedance_probabilities(
            model.scores(features, offsets), model.thresholds
        )
        p_at_least = exceedance[rows, ranks]
        p_above = exceedance[rows, ranks + 1]
        score_grad = sample_weights * (p_at_least + p_above - 1)
        weight_grad = np.bincount(features, score_grad[parent_indices], len(prior_stds))

        # A rank's probability is p_at_least * (1 - p_above) * (1 - exp(-gap between its thresholds)).
        lower_terms = np.bincount(ranks, sample_weights * (1 - p_at_least))[1:]
        upper_terms = np.bincount(ranks, sample_weights * p_above)[:-1]
        threshold_grad = np.cumsum((lower_terms - upper_terms)[::-1])[::-1]
        gaps = np.exp(threshold_params[1:])
        threshold_grad[1:] += (
            np.bincount(ranks, sample_weights)[1:-1] * np.exp(-gaps) / np.expm1(-gaps)
        )
        threshold_grad[1:] *= gaps
        return weight_grad * prior_stds + standardised_weights, threshold_grad

    minimise(
        [standardised_weights, threshold_params], compute_gradients, steps, rate=0.2
    )
    return build_model()


def _compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(rank >= k) for each k from 0 to one past the highest rank."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh((scores[:, None] - bounds) / 2)) / 2
