"""Multiple-instance logistic regression: a bag is positive if any of its instances is.

Instance ``i`` is positive with probability ``sigmoid(logit_i)``, so its bag is positive with the
noisy-OR probability ``1 - exp(-sum(softplus(logit_i)))``. Only bags have labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 400
_INITIAL_LEARNING_RATE = 0.5
_MAX_DROPOUT = 0.4


class Bags(NamedTuple):
    """Bags of sparse instances in COO format: ``features[n]`` is present in ``instances[n]``.

    Instance ``i`` belongs to bag ``owners[i]`` and represents ``copies[i]`` identical instances.
    """

    n_bags: int
    owners: np.ndarray
    copies: np.ndarray
    instances: np.ndarray
    features: np.ndarray

    def log_sizes(self) -> np.ndarray:
        """Return ``log(1 + bag size)`` for each instance."""
        return np.log1p(np.bincount(self.owners, self.copies, self.n_bags))[self.owners]


class NoisyOr(NamedTuple):
    """Noisy-OR model: ``logit = bias + sum of feature weights + size_weight * log(1 + bag size)``.

    The size term prevents many low-scoring instances from making a large bag positive.
    """

    weights: np.ndarray
    bias: float
    size_weight: float

    def hazards(
        self, bags: Bags, log_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``-log(1 - probability)`` per instance and per bag."""
        feature_scores = np.bincount(
            bags.instances, self.weights[bags.features], len(bags.owners)
        )
        instance_hazards = np.logaddexp(
            0, self.bias + feature_scores + self.size_weight * log_sizes
        )
        return instance_hazards, np.bincount(
            bags.owners, instance_hazards * bags.copies, bags.n_bags
        )

    def probabilities(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probability per instance and per bag."""
        instance_hazards, bag_hazards = self.hazards(bags, bags.log_sizes())
        return 0 - np.expm1(-instance_hazards), 0 - np.expm1(-bag_hazards)


def fit(bags: Bags, labels: np.ndarray, n_features: int, l1_penalty: float) -> NoisyOr:
    """Fit the model by maximising the L1-regularised log-likelihood of the bag labels.

    Weights are constrained to be non-negative, so adding benign words can't offset toxic ones.

    A single high-scoring instance explains its bag's label, so rare features seen only alongside
    such instances are never learned. A second fit therefore applies instance dropout. The rate is
    capped at the fraction of positive bags in which the first fit finds multiple positive instances:
    if positives usually occur alone, dropping them would misattribute the label to benign instances.
    """
    base_model = _fit_with_adam(bags, labels, n_features, l1_penalty, dropout=0)
    n_positive = np.bincount(
        bags.owners, base_model.probabilities(bags)[0] > 0.5, bags.n_bags
    )[labels]
    dropout = min((n_positive > 1).sum() / max(len(n_positive), 1), _MAX_DROPOUT)
    return (
        _fit_with_adam(bags, labels, n_features, l1_penalty, dropout)
        if dropout
        else base_model
    )


def _fit_with_adam(
    bags: Bags, labels: np.ndarray, n_features: int, l1_penalty: float, dropout: float
) -> NoisyOr:
    """Fit the model with full-batch Adam (Kingma and Ba 2015).

    At each step, instances that have features and belong to a positive bag are dropped with
    probability ``dropout``. The random seed is fixed for reproducibility.
    """
    log_sizes = bags.log_sizes()
    instance_counts = bags.copies
    rng = np.random.default_rng(0)
    is_droppable = labels[bags.owners] & (
        np.bincount(bags.instances, minlength=len(bags.owners)) > 0
    )
    params = np.append(np.zeros(n_features), [-3.0, -1.0])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        is_dropped = is_droppable & (rng.random(len(is_droppable)) < dropout)
        bags = bags._replace(copies=np.where(is_dropped, 0, instance_counts))
        instance_hazards, bag_hazards = NoisyOr(params[:-2], *params[-2:]).hazards(
            bags, log_sizes
        )
        bag_grad = np.where(labels, -1 / np.expm1(np.clip(bag_hazards, 1e-12, 50)), 1)
        logit_grad = bag_grad[bags.owners] * bags.copies * -np.expm1(-instance_hazards)
        weight_grad = np.bincount(bags.features, logit_grad[bags.instances], n_features)
        # Warm up the L1 penalty. At full strength it would pin useful weights at zero, where
        # the likelihood is still flat.
        weight_grad = weight_grad + l1_penalty * min(2 * step / _TRAINING_STEPS, 1)
        gradient = np.append(
            weight_grad, [logit_grad.sum(), (logit_grad * log_sizes).sum()]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params -= _INITIAL_LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        params[:-2] = np.maximum(params[:-2], 0)
        params[-1] = min(params[-1], 0)
    return NoisyOr(params[:-2], *params[-2:])
