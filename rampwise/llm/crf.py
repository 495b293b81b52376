"""A binary linear-chain conditional random field (CRF), vectorised across sequences.

Sequences are concatenated in flat arrays. With two labels, each message is a single log-odds value.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from rampwise.llm.training import load_parameters, save_parameters
from rampwise.model.trees import sigmoid

_LBFGS_HISTORY_SIZE = 20
_MAX_ITERATIONS = 150
_MODEL_TYPE = "conditional random field"


def _compute_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
):
    """Compute the incoming log-odds message at each position, traversing from ``starts`` in direction ``step``."""
    order = np.argsort(-lengths, kind="stable")
    positions = starts[order]
    messages = np.zeros(len(emissions))
    for num_active in np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    ):
        positions = positions[:num_active]
        belief = messages[positions] + emissions[positions]
        score_zero, score_one = np.logaddexp(
            transitions[0][:, None], transitions[1][:, None] + belief
        )
        positions = positions + step
        messages[positions] = score_one - score_zero
    return messages


@dataclass(frozen=True)
class ChainCrf:
    """A CRF where ``weights`` map features to label 1 emission scores and ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model parameters to a new file."""
        save_parameters(
            spark, path, _MODEL_TYPE, weights=self.weights, transitions=self.transitions
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChainCrf":
        """Load a model written by ``save``."""
        return cls(
            **{
                name: np.array(values)
                for name, values in load_parameters(spark, path, _MODEL_TYPE).items()
            }
        )

    def _forward_backward(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        return (
            _compute_messages(emissions, self.transitions, offsets[:-1], lengths, 1),
            _compute_messages(
                emissions, self.transitions.T, offsets[1:] - 1, lengths, -1
            ),
        )

    def marginals(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given the whole sequence's emission scores."""
        return sigmoid(emissions + sum(self._forward_backward(emissions, offsets)))

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights, then the transitions."""
        emissions = features @ self.weights
        forward, backward = self._forward_backward(emissions, offsets)
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        pair_starts = np.delete(np.arange(len(labels)), last_indices)
        alpha = (emissions + forward)[pair_starts]
        beta = (emissions + backward)[pair_starts + 1]
        log_partition = np.logaddexp(
            self.transitions[0, 0], self.transitions[1, 0] + alpha
        ).sum()
        log_partition += np.logaddexp(0, (emissions + forward)[last_indices]).sum()

        pair_scores = self.transitions.reshape(4, 1) + np.array(
            [np.zeros_like(alpha), beta, alpha, alpha + beta]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        observed_counts = np.bincount(
            2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
        )
        residuals = sigmoid(emissions + forward + backward) - labels
        loss = (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_counts
        )
        return loss, np.append(residuals @ features, expected_counts - observed_counts)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS. ``objective`` returns the value and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (np.ones(1), 1 + np.abs(gradient).sum(keepdims=True))
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -gradient @ direction < 1e-6 * max(1, abs(value)):
            break
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    prior_weights: np.ndarray,
    l2_penalty: float,
) -> ChainCrf:
    """Fit a CRF by maximum likelihood with L2 regularisation towards ``prior_weights``."""
    prior = np.append(prior_weights, np.zeros(4))

    def build_crf(parameters: np.ndarray) -> ChainCrf:
        return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_crf(parameters).loss(features, labels, offsets)
        delta = parameters - prior
        return loss + l2_penalty / 2 * delta @ delta, gradient + l2_penalty * delta

    return build_crf(minimise(objective, prior))
