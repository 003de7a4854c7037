"""Positive-unlabelled (PU) learning with the non-negative risk estimator (Kiryo et al., 2017).

Each example is a bag of items, and each item is a list of features. An item's score is the sum of its
feature weights, and a bag's score is a smooth maximum of its item scores. A few high-scoring items
therefore determine the prediction, however many others there are; a large bag only needs slightly
more of them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablerefinery.llm.arrays import sigmoid, segment_sums

_MAX_ITEM_SCORE = 50.0
# Relative step sizes and bounds for the bias, bag score and excess size coefficients.
_COEFFICIENT_STEPS = np.array([1, 0.2, 0.2])
_COEFFICIENT_BOUNDS = np.array([-np.inf, 1, -np.inf]), np.array([np.inf, np.inf, 0])


class Bags(NamedTuple):
    """The `features` of each distinct item and the `items` of each bag. `sizes` includes omitted items."""

    features: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    bag_bounds: np.ndarray
    sizes: np.ndarray


class BagModel(NamedTuple):
    """Feature `weights`, plus `coefficients` for the bias, bag score and log bag size in excess of `usual_size`."""

    weights: np.ndarray
    coefficients: np.ndarray
    usual_size: float

    def terms(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the exponentiated item scores and each bag's three terms. Items scoring 0 do not affect the bag score."""
        exp_scores = np.exp(
            np.minimum(
                segment_sums(self.weights[bags.features], bags.item_bounds),
                _MAX_ITEM_SCORE,
            )
        )
        bag_scores = np.log1p(
            segment_sums((exp_scores - 1)[bags.items], bags.bag_bounds)
        )
        excess_size = np.log(np.maximum(bags.sizes / self.usual_size, 1))
        return exp_scores, np.array([np.ones(len(bag_scores)), bag_scores, excess_size])

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return the probability that each bag is positive."""
        return sigmoid((self.coefficients[:, None] * self.terms(bags)[1]).sum(axis=0))


@dataclass(frozen=True)
class GradientDescentParams:
    """Hyperparameters for full-batch gradient descent with momentum. `rate` caps each weight's update per step.

    `l1` is the L1 penalty per unit of weight, relative to the loss of one positive example.
    """

    steps: int = 400
    rate: float = 0.15
    momentum: float = 0.8
    l1: float = 0.5


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the prior-corrected risk with respect to each example's logit.

    Unlabelled examples are positive with probability `prior`, so the negative-class risk is the risk on
    unlabelled examples minus `prior` times the risk on positives. True risk is non-negative, so an
    estimate below zero indicates overfitting, and the step ascends that term's gradient instead.

    The positive class uses the logistic loss. The negative class uses the sigmoid loss, which is
    bounded, so the subtraction cannot reward arbitrarily large logits.
    """
    probs = sigmoid(logits)
    sample_weights = np.where(
        is_positive, -prior / is_positive.sum(), 1 / (~is_positive).sum()
    )
    negative_risk_grad = sample_weights * probs * (1 - probs)
    if sample_weights @ probs < 0:
        return -negative_risk_grad
    return negative_risk_grad + is_positive * sample_weights * (1 - probs)


def fit_bag_model(
    bags: Bags,
    is_positive: np.ndarray,
    prior: float,
    num_features: int,
    params: GradientDescentParams = GradientDescentParams(),
) -> BagModel:
    """Fit a model with `num_features` non-negative weights. Requires both positive and unlabelled bags."""
    typical_size = float(np.exp(np.log1p(bags.sizes).mean()))
    model = BagModel(
        np.zeros(num_features),
        np.array([np.log(prior / (1 - prior)), 1, 0]),
        typical_size,
    )
    velocity = np.zeros(num_features + 3)
    scale = np.full(num_features + 3, 1e-12)
    l1_penalty = params.l1 * prior / is_positive.sum()
    items_per_bag = np.diff(bags.bag_bounds)
    features_per_item = np.diff(bags.item_bounds)
    for step in range(params.steps):
        exp_scores, terms = model.terms(bags)
        logit_grad = risk_gradient(model.coefficients @ terms, is_positive, prior)
        exp_score_grad = logit_grad * model.coefficients[1] * np.exp(-terms[1])
        item_grad = exp_scores * np.bincount(
            bags.items, np.repeat(exp_score_grad, items_per_bag), len(exp_scores)
        )
        weight_grad = (
            np.bincount(
                bags.features, np.repeat(item_grad, features_per_item), num_features
            )
            + l1_penalty
        )
        weight_grad[(model.weights == 0) & (weight_grad > 0)] = 0

        velocity += (1 - params.momentum) * (
            np.append(weight_grad, terms @ logit_grad) - velocity
        )
        scale = np.maximum(0.95 * scale, np.abs(velocity))
        # Share one scale across all weights so that frequent features fit the positives before rare ones do.
        scale[:num_features] = scale[:num_features].max(initial=0)
        update = params.rate * (1 - step / params.steps) * velocity / scale
        coefficients = np.clip(
            model.coefficients - _COEFFICIENT_STEPS * update[num_features:],
            *_COEFFICIENT_BOUNDS
        )
        model = BagModel(
            np.maximum(model.weights - update[:num_features], 0),
            coefficients,
            typical_size,
        )
    return model
