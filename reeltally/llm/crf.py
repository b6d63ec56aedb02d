"""A binary linear-chain conditional random field (CRF), vectorized across chains.

Chains are concatenated into a matrix with one row per element, and ``chain_lengths`` defines their boundaries.
With two labels, each message is a single log-odds value, so no rescaling is needed at any chain length.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from reeltally.llm.batches import lengths_to_offsets


class LinearChainCRF(NamedTuple):
    """Parameters of a binary linear-chain CRF.

    The emission score of label 1 relative to label 0 is ``features @ weights + bias``. ``transitions[a, b]`` is the
    score of a transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, chain_lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each element, conditioned on its entire chain."""
        emissions = features @ self.weights + self.bias
        forward, backward = _forward_backward(
            emissions, self.transitions, chain_lengths
        )
        return _sigmoid(forward + backward - emissions)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, chain_lengths: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximum conditional likelihood, with L2 regularization of strength ``penalty``."""
    features, labels = features.astype(np.float64), labels.astype(np.int64)
    offsets = lengths_to_offsets(chain_lengths)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    non_first_idx = np.setdiff1d(np.arange(len(labels)), first_idx)
    observed_counts = np.bincount(
        2 * labels[non_first_idx - 1] + labels[non_first_idx], minlength=4
    ).reshape(2, 2)

    def unpack_params(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[5:], params[4], params[:4].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias, transitions = unpack_params(params)
        emissions = features @ weights + bias
        forward, backward = _forward_backward(emissions, transitions, chain_lengths)
        log_normalizers = np.logaddexp(
            transitions[0, 0], forward[non_first_idx - 1] + transitions[1, 0]
        )
        log_partition = log_normalizers.sum() + np.logaddexp(0, forward[last_idx]).sum()
        loss = (
            log_partition - emissions @ labels - (observed_counts * transitions).sum()
        )

        states = np.array([[0], [1]])
        pair_scores = (
            transitions[:, :, None]
            + (states * forward[non_first_idx - 1])[:, None]
            + states * backward[non_first_idx]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
        expected_counts = (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2)
        residuals = _sigmoid(forward + backward - emissions) - labels
        gradient = np.concatenate(
            [
                (expected_counts - observed_counts).ravel(),
                [residuals.sum()],
                residuals @ features,
            ]
        )
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return unpack_params(
        _minimise_lbfgs(loss_and_gradient, np.zeros(5 + features.shape[1]))
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each element's forward and backward log-odds. Both include the element's own emission score."""
    backward = _propagate_messages(emissions[::-1], transitions.T, chain_lengths[::-1])[
        ::-1
    ]
    return _propagate_messages(emissions, transitions, chain_lengths), backward


def _propagate_messages(
    emissions: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Run the forward recursion on all chains at once, advancing one position per iteration."""
    log_odds = emissions.copy()
    offsets = lengths_to_offsets(chain_lengths)
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        previous = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(
            trans_01, previous + trans_11
        ) - np.logaddexp(trans_00, previous + trans_10)
        positions += 1
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 150,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    for _ in range(max_steps):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step *= (
            history[-1][0] @ history[-1][1] / (history[-1][1] ** 2).sum()
            if history
            else 1 / (1 + abs(step).sum())
        )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        params = params + step
        if loss - trial[0] <= tolerance * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return params
