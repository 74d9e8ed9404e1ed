"""A small neural network and risk estimators for positive-unlabelled (PU) learning; see :mod:`.quality`."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 16
_BATCH_ROWS = 256
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4

# Maps the scores of a positive and an unlabelled batch to the risk's gradient with respect to each row's logit.
Risk = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Network(NamedTuple):
    """A neural network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 per row. Rows are summed independently, so batching does not affect scores."""
        w_hidden, b_hidden, w_output, b_output = self.weights
        hidden = np.tanh(
            np.einsum("ij,jk->ik", self.standardised(features), w_hidden) + b_hidden
        )
        return _sigmoid((hidden * w_output).sum(axis=1) + b_output)

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Standardise and clip features, shrinking rows with low reliability (the last feature) towards the mean."""
        return np.clip((features - self.mean) / self.scale, -6, 6) * features[:, -1:]


def origin_risk(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Return the gradient of the positive-vs-unlabelled logistic loss.

    A model trained on this loss ranks rows by how likely they are to be positive.
    """
    return np.concatenate(
        [(positive - 1) / len(positive), unlabelled / len(unlabelled)]
    )


def non_negative_risk(prior: float) -> Risk:
    """Return the gradient function of the non-negative PU risk (Kiryo et al., 2017) with sigmoid loss.

    The risk is ``prior * mean(1 - positive) + max(0, mean(unlabelled) - prior * mean(positive))``. The difference in
    the second term is an unbiased estimate of the loss on negatives. It only goes negative through overfitting, in
    which case a gradient ascent step is taken on it instead.
    """

    def logit_gradients(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
        positive_grad = prior * positive * (1 - positive) / len(positive)
        unlabelled_grad = unlabelled * (1 - unlabelled) / len(unlabelled)
        if unlabelled.mean() >= prior * positive.mean():
            return np.concatenate([-2 * positive_grad, unlabelled_grad])
        return np.concatenate([positive_grad, -unlabelled_grad]) / 2

    return logit_gradients


def train(
    positives: np.ndarray, unlabelled: np.ndarray, risk: Risk, seed: int
) -> Network:
    """Train a network by minimising ``risk`` with mini-batch Adam. Weight decay is stronger with fewer positives."""
    rng = np.random.default_rng(seed)
    shapes = [(positives.shape[1], _HIDDEN_UNITS), _HIDDEN_UNITS, _HIDDEN_UNITS, 1]
    weights = [rng.normal(0, 0.05, shape) for shape in shapes]
    network = Network(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.05, weights)
    samples = network.standardised(positives), network.standardised(unlabelled)
    decay = _WEIGHT_DECAY + 0.5 / len(positives)
    w_hidden, b_hidden, w_output, b_output = weights
    first_moments = [np.zeros(shape) for shape in shapes]
    second_moments = [np.zeros(shape) for shape in shapes]

    for step in range(1, _TRAINING_STEPS + 1):
        batch = np.concatenate([rng.choice(sample, _BATCH_ROWS) for sample in samples])
        hidden = np.tanh(batch @ w_hidden + b_hidden)
        d_logits = risk(*np.split(_sigmoid(hidden @ w_output + b_output), 2))
        d_hidden = np.outer(d_logits, w_output) * (1 - hidden**2)
        grads = (
            batch.T @ d_hidden + decay * w_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden + decay * w_output,
            d_logits.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def estimate_best_bin_prior(
    positive_counts: np.ndarray, corpus_counts: np.ndarray
) -> float:
    """Estimate the fraction of positives in the corpus from score histograms of held-out positives and the corpus.

    At any threshold, the ratio of the corpus tail mass to the positive tail mass is an upper bound on the prior, and
    is exact once no negatives remain. The threshold with the lowest upper confidence bound is used (Garg et al., 2021).
    """
    tails = [
        counts[::-1].cumsum() / counts.sum()
        for counts in (positive_counts, corpus_counts)
    ]
    positive_tail, corpus_tail = (tail[tails[0] > 0] for tail in tails)
    confidence_margin = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, corpus_counts)
    )
    best_bin = np.argmin((corpus_tail + confidence_margin) / positive_tail)
    return float(corpus_tail[best_bin] / positive_tail[best_bin])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
