"""Infer each session's population activity states with a Poisson hidden Markov model.

Spark aggregates each session's spikes into time bins. The resulting size depends only on session
duration, not on neuron or spike counts: a day is 172,800 half-second bins. Each task fits batches
of whole sessions and checks convergence per session. Converged sessions are replaced with pending
ones, so a straggler does not occupy a task on its own.

A chain *step* covers a few bins or an entire long silence. This is purely an optimization: a step's
matrix is the product of its bins' matrices, and `silences` gives the same result as bin-by-bin
evaluation.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spikeyard.operators import silences
from spikeyard.operators.firing import explode_spikes
from spikeyard.operators.keyed import count_by
from spikeyard.runtime import repartition_across_cores

# The gain in log-likelihood per bin below which a session's fit has converged.
TOLERANCE = 1e-8

_LONG_SILENCE_BINS = 64
# Small enough that the product over a step's bins cannot underflow, so it needs no rescaling.
_STEP_BINS = 8
_STEPS_AT_ONCE = 6250
# Refill a batch once converged sessions account for this fraction of its steps.
_SETTLED_SHARE = 0.1
_INITIAL_STAY = 0.9
_TINY = 1e-9
# Clamp extreme spike times to the outermost bins so that bin indices cannot overflow.
_FARTHEST_BIN = 2.0**60


class _SessionFit(NamedTuple):
    """A session's chain, current model parameters and last mean log-likelihood (`reached`)."""

    session_id: str
    chain: np.ndarray
    rates: np.ndarray
    moves: np.ndarray
    reached: float


class _ChainBatch:
    """Concatenated steps of several sessions. Per-bin arrays have one row per offset in a step.

    Bins with the same session and count share a `kind`. Padding past a session's end has count -1.
    """

    def __init__(self, chains: list[np.ndarray]):
        steps = np.hstack(chains)
        self.first_bin = steps[0]
        self.n_bins = steps[1]
        self.n_spikes = steps[2:].astype(float)
        self.n_steps = np.array([chain.shape[1] for chain in chains])
        self.starts = self.n_steps.cumsum() - self.n_steps
        self.session = np.arange(len(chains)).repeat(self.n_steps)
        self.long = np.flatnonzero(self.n_bins > _STEP_BINS)
        self.past_end = np.nonzero(np.arange(_STEP_BINS)[:, None] >= self.n_bins)

        counts = steps[2:]
        counts[self.past_end] = -1
        kind_keys, self.kind = np.unique(
            counts * len(chains) + self.session, return_inverse=True
        )
        self.kind_count, self.kind_session = np.divmod(kind_keys, len(chains))
        bins_per_offset = np.maximum(self.n_bins / _STEP_BINS, 1)
        self.kind_bins = np.bincount(
            self.kind.ravel(), np.tile(bins_per_offset, _STEP_BINS)
        )


def population_states(
    neurons: DataFrame, n_states: int, bin_seconds: float, tolerance: float = TOLERANCE
) -> DataFrame:
    """Segment each session into episodes of constant `state`, numbered from 0 by ascending rate.

    Episodes are contiguous and cover a session from its first spike to its last.
    """
    position = f"least(greatest(spike_time / {bin_seconds}D, -{_FARTHEST_BIN}), {_FARTHEST_BIN})"
    spikes = explode_spikes(neurons.filter("session_id IS NOT NULL"))
    bins = count_by(
        spikes.selectExpr("*", f"floor({position}) AS bin"), ["session_id", "bin"], "n"
    )
    return (
        repartition_across_cores(bins, "session_id")
        .groupBy("session_id")
        .agg(expr("sort_array(collect_list(struct(bin, n))) AS bins"))
        .mapInArrow(
            partial(_iter_episode_batches, n_states=n_states, tolerance=tolerance),
            "session_id string, episode_index long, state int, "
            "first_bin long, n_bins long, n_spikes long",
        )
        .selectExpr(
            "session_id",
            "episode_index",
            "state",
            f"first_bin * {bin_seconds}D AS start_time",
            f"(first_bin + n_bins) * {bin_seconds}D AS end_time",
            "n_spikes",
            f"n_spikes / n_bins / {bin_seconds}D AS rate_hz",
        )
    )


def _build_chain(bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Convert a session's non-empty bins to one column per step: first bin, length and counts."""
    chunk_idx, offset = np.divmod(bins - bins[0], _STEP_BINS)
    chunks, chunk_idx = np.unique(chunk_idx, return_inverse=True)
    gaps = np.diff(chunks, append=chunks[-1] + 1) - 1
    n_steps = 1 + np.where(gaps * _STEP_BINS > _LONG_SILENCE_BINS, 1, gaps)
    step_idx = n_steps.cumsum() - n_steps
    chain = np.zeros((2 + _STEP_BINS, n_steps.sum()), np.int64)
    chunks = np.repeat(chunks - step_idx, n_steps) + np.arange(n_steps.sum())
    chain[0] = bins[0] + _STEP_BINS * chunks
    chain[1] = np.diff(chain[0], append=bins[-1] + 1)
    chain[2 + offset, step_idx[chunk_idx]] = counts
    return chain


def _initialize_fits(
    batches: Iterator[pa.RecordBatch], n_states: int
) -> Iterator[_SessionFit]:
    """Yield initial fits with rates evenly spaced around the mean count and sticky transitions."""
    factors = 0.5 + (np.arange(n_states) + 0.5) / n_states
    moves = _INITIAL_STAY * np.eye(n_states) + (1 - _INITIAL_STAY) / n_states
    for batch in batches:
        for session_id, session_bins in zip(
            batch["session_id"].to_pylist(), batch["bins"]
        ):
            bins, counts = (field.to_numpy() for field in session_bins.values.flatten())
            mean = counts.sum() / (bins[-1] - bins[0] + 1)
            yield _SessionFit(
                session_id, _build_chain(bins, counts), factors * mean, moves, -np.inf
            )


def _messages(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward message before and the backward message after each step matrix.

    Adjacent steps are multiplied pairwise, so the recursion depth is logarithmic.
    """
    n_states, _, n_steps = steps.shape
    if n_steps == 1:
        return np.ones((n_states, 1)) / n_states, np.ones((n_states, 1))
    if n_steps % 2:
        steps = np.dstack([steps, np.eye(n_states)])
    even_steps = steps[:, :, ::2]
    odd_steps = steps[:, :, 1::2]
    merged = np.einsum("ijt,jkt->ikt", even_steps, odd_steps)
    alpha, beta = (
        msg.repeat(2, axis=1) for msg in _messages(merged / merged.sum(axis=(0, 1)))
    )
    forward = np.einsum("it,ijt->jt", alpha[:, ::2], even_steps)
    backward = np.einsum("ijt,jt->it", odd_steps, beta[:, ::2])
    alpha[:, 1::2], beta[:, ::2] = forward / forward.sum(
        axis=0
    ), backward / backward.sum(axis=0)
    return alpha[:, :n_steps], beta[:, :n_steps]


def _compute_emissions(
    chains: _ChainBatch, rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return emission probabilities scaled by each bin's maximum, and the log scale per session."""
    count = chains.kind_count
    session = chains.kind_session
    log_probs = (count * np.log(rates).take(session, 1) - rates.take(session, 1)) * (
        count >= 0
    )
    log_max = log_probs.max(axis=0)
    return np.exp(log_probs - log_max).take(chains.kind, 1), np.bincount(
        session, log_max * chains.kind_bins
    )


def _run_em_step(chains: _ChainBatch, rates: np.ndarray, moves: np.ndarray) -> tuple:
    """Run one iteration of expectation-maximization (Baum-Welch).

    The last axis of `rates` and `moves` (the transition matrices) indexes sessions. Returns the
    per-bin state posteriors, the `Silences` among the steps, and each session's mean log-likelihood
    per bin, updated rates and updated transition matrix.
    """
    starts, silence_idx = chains.starts, chains.long
    sum_by_session = partial(np.add.reduceat, indices=starts, axis=-1)
    emissions, log_scale = _compute_emissions(chains, rates)
    transitions = moves.repeat(chains.n_steps, axis=-1)

    steps = transitions * emissions[:, 0]
    log_factors = np.zeros(len(chains.session))
    steps[:, :, starts] = emissions[:, 0, starts] / len(rates)
    bin_matrices = steps[:, :, silence_idx].transpose(2, 0, 1)
    for offset in range(1, _STEP_BINS):
        steps = np.einsum("ijt,jkt->ikt", steps, transitions)
        steps *= emissions[:, offset]
    if len(silence_idx):
        powers, log_factors[silence_idx] = silences.scaled_matrix_powers(
            bin_matrices, chains.n_bins[silence_idx]
        )
        steps[:, :, silence_idx] = np.moveaxis(powers, 0, 2)

    alpha, beta = _messages(steps)
    next_alpha = np.einsum("it,ijt->jt", alpha, steps)
    log_scale += sum_by_session(np.log(next_alpha.sum(axis=0)) + log_factors)
    silent_steps = silences.Silences(
        bin_matrices,
        chains.n_bins[silence_idx],
        alpha[:, silence_idx].T,
        beta[:, silence_idx].T,
    )

    # Propagate the forward and backward messages to the individual bins within each step.
    forward, backward, posterior = (np.empty_like(emissions) for _ in range(3))
    forward[:, 0] = alpha
    np.einsum("it,ijt->jt", alpha, transitions, out=posterior[:, 0])
    forward[:, 0, starts], posterior[:, 0, starts] = 0, 1 / len(rates)
    for offset in range(1, _STEP_BINS):
        np.multiply(
            posterior[:, offset - 1], emissions[:, offset - 1], out=forward[:, offset]
        )
        np.einsum(
            "it,ijt->jt", forward[:, offset], transitions, out=posterior[:, offset]
        )
    backward[:, -1] = emissions[:, -1] * (
        beta / np.einsum("jt,jt->t", next_alpha, beta)
    )
    backward[:, -1, silence_idx] = 0
    for offset in reversed(range(_STEP_BINS - 1)):
        np.einsum(
            "ijt,jt->it", transitions, backward[:, offset + 1], out=backward[:, offset]
        )
        backward[:, offset] *= emissions[:, offset]
    posterior *= backward
    backward[:, *chains.past_end] = 0

    transition_counts = np.einsum("ipt,jpt->ijt", forward, backward) * transitions
    if len(silence_idx):
        transition_counts[:, :, silence_idx] = np.moveaxis(
            silences.compute_expected_transitions(silent_steps), 0, 2
        )
    transition_counts = sum_by_session(transition_counts)
    n_bins = transition_counts.sum(axis=0) + posterior[:, 0, starts]
    rates = sum_by_session(np.einsum("jpt,pt->jt", posterior, chains.n_spikes)) / (
        n_bins + _TINY
    )
    moves = transition_counts + _TINY
    loglik = log_scale / sum_by_session(chains.n_bins)
    return (
        posterior,
        silent_steps,
        loglik,
        rates + _TINY**4,
        moves / moves.sum(axis=1, keepdims=True),
    )


def _decode_states(
    chains: _ChainBatch,
    posterior: np.ndarray,
    silent_steps: silences.Silences,
    session_mask: np.ndarray,
) -> np.ndarray:
    """Decode the sessions selected by `session_mask` into ordered segments.

    Each segment holds its session, first bin, length, spike count and most likely state. A silence
    is only split where its state may change.
    """
    n_single_bins = np.where(
        session_mask[chains.session] & (chains.n_bins <= _STEP_BINS), chains.n_bins, 0
    )
    step, bin_offset = np.nonzero(np.arange(_STEP_BINS) < n_single_bins[:, None])
    n_spikes = chains.n_spikes[bin_offset, step].astype(int)
    state = posterior[:, bin_offset, step].argmax(0)
    extent = chains.first_bin[step] + bin_offset, np.ones_like(step)
    parts = [np.stack([chains.session[step], *extent, n_spikes, state])]

    silence_mask = session_mask[chains.session[chains.long]]
    session = chains.session[chains.long[silence_mask]]
    first_bin = chains.first_bin[chains.long[silence_mask]]
    selected_silences = silences.Silences(
        *(column[silence_mask] for column in silent_steps)
    )
    for idx, offset, n_bins, state in silences.decode_state_runs(selected_silences):
        parts.append(
            np.stack([session[idx], first_bin[idx] + offset, n_bins, 0 * n_bins, state])
        )
    segments = np.hstack(parts)
    return segments[:, np.lexsort(segments[1::-1])]


def _build_episodes(
    ids: tuple[str, ...], segments: np.ndarray, rates: np.ndarray
) -> pa.RecordBatch:
    """Merge consecutive segments with the same state into episodes, and rank states by rate."""
    session, first_bin, n_bins, n_spikes, state = segments
    starts = np.flatnonzero(np.diff(session * len(rates) + state, prepend=-1))
    session = session[starts]
    ranks = rates.argsort(axis=0).argsort(axis=0)
    return pa.record_batch(
        {
            "session_id": pa.array(ids).take(session),
            "episode_index": np.arange(1, len(starts) + 1)
            - session.searchsorted(session),
            "state": ranks[state[starts], session].astype(np.int32),
            "first_bin": first_bin[starts],
            "n_bins": np.add.reduceat(n_bins, starts),
            "n_spikes": np.add.reduceat(n_spikes, starts),
        }
    )


def _fit_batch(
    fits: list[_SessionFit], tolerance: float
) -> tuple[pa.RecordBatch, list[_SessionFit]]:
    """Run EM until enough sessions converge. Return their episodes and the unconverged fits."""
    ids, steps, *models = zip(*fits)
    chains, improving = _ChainBatch(list(steps)), np.ones(len(fits), bool)
    rates, moves, prev_loglik = (np.stack(column, axis=-1) for column in models)
    while chains.n_steps[~improving].sum() < _SETTLED_SHARE * len(chains.session):
        posterior, silent_steps, loglik, new_rates, new_moves = _run_em_step(
            chains, rates, moves
        )
        improving, prev_loglik = improving & (loglik > prev_loglik + tolerance), loglik
        rates, moves = np.where(improving, new_rates, rates), np.where(
            improving, new_moves, moves
        )
    unconverged = [
        fits[idx]._replace(
            rates=rates[:, idx], moves=moves[:, :, idx], reached=prev_loglik[idx]
        )
        for idx in np.flatnonzero(improving)
    ]
    return (
        _build_episodes(
            ids, _decode_states(chains, posterior, silent_steps, ~improving), rates
        ),
        unconverged,
    )


def _iter_episode_batches(
    batches: Iterator[pa.RecordBatch], n_states: int, tolerance: float
) -> Iterator[pa.RecordBatch]:
    active_fits, n_steps = [], 0
    for fit in _initialize_fits(batches, n_states):
        active_fits.append(fit)
        n_steps += fit.chain.shape[1]
        while n_steps >= _STEPS_AT_ONCE:
            episodes, active_fits = _fit_batch(active_fits, tolerance)
            n_steps = sum(active_fit.chain.shape[1] for active_fit in active_fits)
            yield episodes
    while active_fits:
        episodes, active_fits = _fit_batch(active_fits, tolerance)
        yield episodes
