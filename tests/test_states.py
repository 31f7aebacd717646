"""Test HMM states against a reference Baum-Welch implementation, and check the fitting cost."""

import numpy as np
import pyarrow as pa
import pytest

from spikeyard.operators import states


@pytest.fixture
def sessions() -> list[np.ndarray]:
    """Return binned spike counts for one session of each length from 60 to 75 bins."""
    rng = np.random.default_rng(5)
    rates = (rng.permutation([2, 9, 24] * 3).repeat(9) for _ in range(16))
    return [rng.poisson(rate[: 60 + n]) + 1 for n, rate in enumerate(rates)]


def fitted_states(sessions: list[np.ndarray]) -> list[int]:
    rows = [
        {
            "session_id": f"{key:02}",
            "bins": [{"bin": t, "n": n} for t, n in enumerate(counts)],
        }
        for key, counts in enumerate(sessions)
    ]
    batches = states._iter_episode_batches(
        [pa.RecordBatch.from_pylist(rows)], 3, states.TOLERANCE
    )
    episodes = (
        pa.Table.from_batches(batches)
        .to_pandas()
        .sort_values(["session_id", "first_bin"])
    )
    return episodes.state.repeat(episodes.n_bins).tolist()


def plain_states(counts: np.ndarray) -> np.ndarray:
    rates = counts.mean() * np.array([2, 3, 4]) / 3
    transitions = 0.9 * np.eye(3) + 0.1 / 3
    prev_log_likelihood = -np.inf
    while True:
        emissions = np.exp(np.outer(counts, np.log(rates)) - rates)
        forward = np.ones_like(emissions)
        backward = np.ones_like(emissions)
        log_likelihood = 0.0
        for t in range(len(counts)):
            joint = (forward[t - 1] @ transitions if t else 1 / 3) * emissions[t]
            forward[t] = joint / joint.sum()
            log_likelihood += np.log(joint.sum()) / len(counts)
        xi_sum = np.full((3, 3), 1e-9)
        for t in reversed(range(len(counts) - 1)):
            backward_terms = transitions * emissions[t + 1] * backward[t + 1]
            backward_terms /= (forward[t] @ backward_terms).sum()
            backward[t] = backward_terms.sum(axis=1)
            xi_sum += forward[t][:, None] * backward_terms
        gamma = forward * backward
        if log_likelihood <= prev_log_likelihood + states.TOLERANCE:
            return rates.argsort().argsort()[gamma.argmax(axis=1)]
        rates = counts @ gamma / gamma.sum(axis=0)
        transitions = xi_sum / xi_sum.sum(axis=1)[:, None]
        prev_log_likelihood = log_likelihood


def test_batched_sessions_match_reference_baum_welch(sessions, monkeypatch):
    monkeypatch.setattr(states, "_STEPS_AT_ONCE", 40)
    assert (
        fitted_states(sessions)
        == np.concatenate([*map(plain_states, sessions)]).tolist()
    )


def test_message_passing_combines_multiple_bins_per_step(sessions, monkeypatch):
    lengths, original_messages = [], states._messages

    def spy_messages(steps: np.ndarray):
        lengths.append(steps.shape[-1])
        return original_messages(steps)

    monkeypatch.setattr(states, "_messages", spy_messages)
    fitted_states(sessions)
    assert max(lengths) <= sum(map(len, sessions)) / 6
