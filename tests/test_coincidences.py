"""Tests for partitioning large sessions so chance coincidences yield no candidate neuron pairs."""

import numpy as np

from spikeyard.operators.coincidences import (
    CoincidenceCriteria,
    find_frequent_pairs,
    plan_partitions,
)
from tests.building import table
from tests.comparing import assert_rows

MAX_LAG_SECONDS = 0.003
FIVE_TIMES_CHANCE = CoincidenceCriteria(
    MAX_LAG_SECONDS,
    False,
    lambda m, n, span: np.maximum(5 * 2 * MAX_LAG_SECONDS * m * n / span, 10),
)
# (neurons, spikes per neuron) for each synthetic session of 12,000 spikes in 20 seconds.
SHAPES = {"crowded": (300, 40), "mixed": (80, 150), "long": (12, 1000)}


def sessions() -> list[dict]:
    """Generate independent spike trains, except that each session's second neuron lags its first."""
    rng, rows = np.random.default_rng(0), []
    for session_id, shape in SHAPES.items():
        trains = rng.uniform(0, 20, shape)
        trains[1] = trains[0] + MAX_LAG_SECONDS / 2
        rows += [{"session_id": session_id, "spike_times": train} for train in trains]
    return [row | {"neuron_id": neuron_id} for neuron_id, row in enumerate(rows)]


def test_partitions_long_trains_by_time_and_many_short_trains_by_neuron(spark):
    plan = plan_partitions(
        table(spark, "neurons", sessions()), FIVE_TIMES_CHANCE, block_spikes=1000
    )
    assert_rows(
        plan.drop("span"), [("crowded", 1, 12), ("mixed", 4, 3), ("long", 12, 1)]
    )


def test_returns_only_coincident_pairs_with_exact_counts(spark):
    rows = sessions()
    pairs = find_frequent_pairs(
        table(spark, "neurons", rows), FIVE_TIMES_CHANCE, block_spikes=1000
    )
    counts = {(pair.neuron_id, pair.other_id): pair.n_close for pair in pairs.collect()}
    assert {(0, 1), (300, 301), (380, 381)} <= set(counts)
    assert len(counts) < 30
    for (a, b), n_close in counts.items():
        lags = np.subtract.outer(rows[a]["spike_times"], rows[b]["spike_times"])
        assert n_close == (np.abs(lags) <= MAX_LAG_SECONDS).sum()
