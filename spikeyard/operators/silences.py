"""Exact forward-backward computation over silences (long runs of empty bins) using matrix powers.

Every bin in a silence has the same step matrix M: the transition matrix times each state's
probability of emitting no spikes. A silence of L bins therefore takes O(log L) matrix products and
gives the same result as L individual steps.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Log-odds thresholds for treating messages as converged and two states as tied, respectively.
_CONVERGENCE_TOLERANCE = 1e-12
_TIE_TOLERANCE = 1e-3
_PROBABILITY_FLOOR = 1e-300


class Silences(NamedTuple):
    """Step matrix, length, and forward (`before`) and backward (`after`) messages per silence."""

    matrix: np.ndarray
    n_bins: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _normalize(arrays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each array normalized to sum to 1, along with the log of its original sum."""
    sums = arrays.sum(axis=tuple(range(1, arrays.ndim)), keepdims=True)
    return arrays / sums, np.log(sums.ravel())


def scaled_matrix_powers(
    matrices: np.ndarray, exponents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Raise each matrix to its exponent, returning the rescaled powers and log scale factors."""
    result = np.broadcast_to(np.eye(matrices.shape[1]), matrices.shape)
    log_scales = np.zeros(len(matrices))
    for bit in reversed(range(int(exponents.max(initial=0)).bit_length())):
        squared = result @ result
        is_set = exponents >> bit & 1 == 1
        result, log_sums = _normalize(
            np.where(is_set[:, None, None], squared @ matrices, squared)
        )
        log_scales = 2 * log_scales + log_sums
    return result, log_scales


def compute_expected_transitions(silences: Silences) -> np.ndarray:
    """Compute the expected transition counts between each pair of states for each silence.

    The sum over all bins is the upper-right block of a block matrix power (Van Loan, 1978).
    """
    matrix, n_bins, alpha, beta = silences
    n_states = matrix.shape[1]
    outer = beta[:, :, None] * alpha[:, None, :]
    block_power, _ = scaled_matrix_powers(
        np.block([[matrix, outer], [0 * matrix, matrix]]), n_bins
    )
    fractions, _ = _normalize(
        matrix * block_power[:, :n_states, n_states:].swapaxes(1, 2)
    )
    return fractions * n_bins[:, None, None]


def _forward(message: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    return (
        _normalize(np.einsum("si,sij->sj", message, matrices))[0] + _PROBABILITY_FLOOR
    )


def _backward(matrices: np.ndarray, message: np.ndarray) -> np.ndarray:
    return _forward(message, matrices.swapaxes(1, 2))


def decode_state_runs(silences: Silences) -> Iterator[np.ndarray]:
    """Yield the silence index, offset, length and state of each run with one most likely state.

    Because M is a contraction, a message never changes more in one bin than in the previous one.
    This bounds the log-odds drift within a run. Runs in which the state might change are bisected.
    """
    matrix, n_bins, alpha, beta = silences
    silence_idx = np.arange(len(n_bins))
    offset = np.zeros_like(n_bins)
    while len(silence_idx):
        run_matrix = matrix[silence_idx]
        tail_power = scaled_matrix_powers(run_matrix, n_bins - 1)[0]
        first_alpha = _forward(alpha, run_matrix)
        log_posterior = np.log(first_alpha) + np.log(_backward(tail_power, beta))
        state = log_posterior.argmax(axis=1)
        last_state = (_forward(first_alpha, tail_power) * beta).argmax(axis=1)
        ratios = (
            _forward(first_alpha, run_matrix) / first_alpha,
            _backward(run_matrix, beta) / beta,
        )
        drift = sum(np.ptp(np.log(ratio), axis=1) for ratio in ratios)
        margin = np.maximum(
            np.ptp(np.sort(log_posterior)[:, -2:], axis=1), _TIE_TOLERANCE
        )
        is_stable = (n_bins == 1) | (state == last_state) & (
            (drift < _CONVERGENCE_TOLERANCE) | (drift * n_bins <= margin)
        )
        yield np.stack([silence_idx, offset, n_bins, state])[:, is_stable]

        columns = silence_idx, offset, n_bins, alpha, beta, run_matrix
        silence_idx, offset, n_bins, alpha, beta, run_matrix = (
            column[~is_stable] for column in columns
        )
        half = n_bins // 2
        left = (
            silence_idx,
            offset,
            half,
            alpha,
            _backward(scaled_matrix_powers(run_matrix, n_bins - half)[0], beta),
        )
        right = (
            silence_idx,
            offset + half,
            n_bins - half,
            _forward(alpha, scaled_matrix_powers(run_matrix, half)[0]),
            beta,
        )
        silence_idx, offset, n_bins, alpha, beta = map(np.concatenate, zip(left, right))
