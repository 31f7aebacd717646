"""Test jobs with no SQL equivalent against brute force, and check that tiling preserves results."""

from statistics import NormalDist

import numpy as np
import pytest

from spikeyard.operators import blocks, components, correlations, resampling, synchrony
from spikeyard.plans import (
    behavior,
    learning,
    responses,
    responses_sql,
    spikes,
    spikes_sql,
)
from spikeyard.sources.tables import read_table, read_tables
from spikeyard.sources.warehouse import Warehouse
from tests import brute_force as plain
from tests.building import read_rows, table
from tests.comparing import assert_matches_sql, assert_rows, rows_of


def test_recognition_performance(spark, data_dir):
    answered_trials = [
        trial
        for trial in read_rows(data_dir, "trials")
        if plain.is_memory_test(trial) and trial["response_value"] in range(1, 7)
    ]
    expected = []
    for session_id, trials in plain.group_by(answered_trials, "session_id").items():
        is_old, rated_old = plain.old_flags(trials), np.array(
            [t["response_value"] > 3 for t in trials]
        )
        counts = [
            int(n.sum())
            for n in (is_old, ~is_old, is_old & rated_old, ~is_old & rated_old)
        ]
        z_h, z_f = (
            NormalDist().inv_cdf((counts[i + 2] + 0.5) / (counts[i] + 1))
            for i in (0, 1)
        )
        scores = (z_h - z_f, -(z_h + z_f) / 2) if all(counts[:2]) else (None, None)
        if session_id is not None:
            expected.append((session_id, *counts, *scores))
    assert_rows(
        behavior.recognition_performance(spark, data_dir), expected, tolerance=1e-8
    )


def test_encoding_models_match_dense_ridge_regression(spark, data_dir):
    expected = []
    for neurons, trials, counts in plain.session_responses(
        data_dir, plain.has_category
    ):
        names, codes = np.unique(
            [trial["category_name"] for trial in trials], return_inverse=True
        )
        terms = ["intercept", "old", *(f"category:{name}" for name in names)]
        design = np.column_stack(
            [np.ones(len(trials)), plain.old_flags(trials), np.eye(len(names))[codes]]
        )
        penalty = np.diag([0] + [1] * (len(terms) - 1))
        weights = np.linalg.solve(design.T @ design + penalty, design.T @ counts)
        for neuron, coefs in zip(neurons, weights.T.tolist()):
            expected += [
                (neuron["neuron_id"], *pair, len(trials)) for pair in zip(terms, coefs)
            ]
    assert_rows(learning.neuron_encoding_models(spark, data_dir), expected)


def session_covariances(data_dir: str):
    for neurons, trials, counts in plain.session_responses(data_dir):
        if np.ptp(counts, axis=0).any():
            yield neurons, len(trials), np.atleast_2d(np.cov(counts.T))


def assert_principal_components(loadings, data_dir: str, tolerance: float) -> None:
    actual = plain.group_by(loadings.toArrow().to_pylist(), "session_id")
    for neurons, _, covariance in session_covariances(data_dir):
        by_component = plain.group_by(actual.pop(neurons[0]["session_id"]), "component")
        assert len(by_component) == min(3, len(neurons))
        for rank, rows in by_component.items():
            by_neuron = {row["neuron_id"]: row["loading"] for row in rows}
            vector = np.array([by_neuron[neuron["neuron_id"]] for neuron in neurons])
            variance = np.linalg.eigvalsh(covariance)[-rank]
            assert rows[0]["variance"] == pytest.approx(variance, rel=1e-9, abs=1e-9)
            assert rows[0]["explained_share"] == pytest.approx(
                variance / covariance.trace()
            )
            assert covariance @ vector == pytest.approx(
                variance * vector, abs=tolerance
            )
            assert variance < 1e-9 or np.linalg.norm(vector) == pytest.approx(1)
    assert not actual


def test_population_components(spark, data_dir, tmp_path):
    expected = [
        (
            neurons[0]["session_id"],
            rank,
            len(neurons),
            n_trials,
            value,
            value / covariance.trace(),
        )
        for neurons, n_trials, covariance in session_covariances(data_dir)
        for rank, value in enumerate(np.linalg.eigvalsh(covariance)[::-1][:3], start=1)
    ]
    assert_rows(
        learning.population_components(spark, data_dir, str(tmp_path)), expected
    )
    loadings = Warehouse(spark, str(tmp_path)).read("component_loadings")
    assert_principal_components(loadings, data_dir, tolerance=1e-9)


@pytest.mark.parametrize(("n_neurons", "n_trials"), [(5, 40), (40, 5), (9, 9)])
def test_distributed_and_direct_pca_loadings_match_including_sign(
    spark, n_neurons, n_trials
):
    trains = np.random.default_rng(0).uniform(0, n_trials, (n_neurons, 5 * n_trials))
    neurons = [
        {"neuron_id": n, "session_id": "S", "spike_times": t}
        for n, t in enumerate(trains)
    ]
    trials = [
        {"trial_id": n, "session_id": "S", "stim_on_time": n} for n in range(n_trials)
    ]
    inputs = table(spark, "neurons", neurons), table(spark, "trials", trials), 3
    columns = ["component", "neuron_id", "loading", "variance", "explained_share"]
    distributed = components.component_loadings(*inputs, direct_responses=30)
    direct = components.component_loadings(*inputs)
    assert_rows(distributed.select(columns), direct.select(columns), tolerance=1e-7)


def test_pca_handles_sessions_too_large_for_one_task(spark, odd_dir):
    neurons, trials = read_tables(spark, odd_dir, "neurons", "trials")
    loadings = components.component_loadings(neurons, trials, 3, direct_responses=120)
    assert_principal_components(loadings, odd_dir, tolerance=1e-5)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    actual = plain.group_by(
        spikes.spike_time_quantiles(spark, data_dir).toArrow().to_pylist(),
        "brain_region",
    )
    for region, neurons in plain.group_by(
        read_rows(data_dir, "neurons"), "brain_region"
    ).items():
        times = np.concatenate([plain.spikes_of(neuron) for neuron in neurons])
        assert [row["percentile"] for row in actual[region]] == [
            5,
            25,
            50,
            75,
            95,
        ] * bool(len(times))
        for row in actual[region]:
            assert row["n_spikes"] == len(times)
            assert 100 * np.mean(times < row["spike_time"]) <= row["percentile"] + 1
            assert 100 * np.mean(times <= row["spike_time"]) >= row["percentile"] - 1


def exact_p_value(counts: np.ndarray, is_old: np.ndarray) -> float:
    """Compute the exact two-sided p-value by counting label assignments per old-trial total."""
    n = len(counts)
    n_old = is_old.sum()
    total = counts.sum()
    freq = np.zeros((n_old + 1, total + 1))
    freq[0, 0] = 1
    for count in counts:
        freq[1:, count:] += freq[:-1, : total + 1 - count].copy()
    distances = np.abs(np.arange(total + 1) * n - total * n_old)
    return (
        freq[n_old, distances >= distances[counts[is_old].sum()]].sum()
        / freq[n_old].sum()
    )


def test_permutation_test_approximates_exact_p_value(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in rows_of(responses.memory_permutation_test(spark, data_dir))
    }
    errors = []
    for neurons, trials, count_matrix in plain.session_responses(
        data_dir, plain.is_memory_test
    ):
        is_old = plain.old_flags(trials)
        for neuron, counts in (
            zip(neurons, count_matrix.T) if 0 < is_old.sum() < len(trials) else ()
        ):
            n_trials, difference, p_value = actual.pop(neuron["neuron_id"])
            assert n_trials == len(trials)
            assert difference == pytest.approx(
                counts[is_old].mean() - counts[~is_old].mean()
            )
            assert 0 < p_value <= 1 and (np.ptp(counts) or p_value == 1)
            errors.append(abs(p_value - exact_p_value(counts, is_old)))
    assert not actual
    assert np.quantile(errors, 0.99) <= 0.06


def assert_bootstrap_intervals(result, neurons: list[dict]) -> None:
    valid_neurons = [
        n
        for n in neurons
        if n["session_id"] is not None and plain.finite(n["mean_firing_rate"])
    ]
    actual = {row[0]: row[1:] for row in rows_of(result)}
    within_bounds = []
    for region, region_neurons in plain.group_by(valid_neurons, "brain_region").items():
        sessions = plain.group_by(region_neurons, "session_id").values()
        rates = np.array(
            [np.mean([n["mean_firing_rate"] for n in group]) for group in sessions]
        )
        n_sessions, mean, low, high = actual.pop(region)
        assert (n_sessions, mean) == (len(rates), pytest.approx(rates.mean()))
        assert rates.min() - 1e-12 <= low <= high <= rates.max() + 1e-12
        means = (
            np.random.default_rng(0).choice(rates, (20_000, len(rates))).mean(axis=1)
        )
        a, b, c, d = np.quantile(means, [0.005, 0.05, 0.95, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        within_bounds.append(a <= low <= b and c <= high <= d)
    assert not actual
    assert np.mean(within_bounds) >= 0.95


def test_bootstrap_intervals(spark, data_dir):
    result = spikes.region_rate_bootstrap(spark, data_dir)
    assert_bootstrap_intervals(result, read_rows(data_dir, "neurons"))


def test_partitioned_bootstrap_preserves_between_block_variance(spark, like_a_cluster):
    neurons = [
        {"session_id": f"{n:03}", "brain_region": "R", "mean_firing_rate": float(n)}
        for n in range(50)
    ]
    result = resampling.region_rate_bootstrap(
        table(spark, "neurons", neurons), 1000, 0.95, block_size=7
    )
    assert_bootstrap_intervals(result, neurons)


def test_noise_correlations_match_sql_with_small_tiles(spark, odd_dir):
    neurons, trials = read_tables(spark, odd_dir, "neurons", "trials")
    tiled = correlations.noise_correlations(
        neurons, trials, block_neurons=4, slice_trials=5
    )
    assert_matches_sql(tiled, responses_sql.NOISE_CORRELATIONS, odd_dir)


def test_synchrony_matches_sql_with_small_tiles(spark, sample_dir):
    neurons = read_table(spark, sample_dir, "neurons")
    results = {
        spikes_sql.CROSS_CORRELOGRAMS: synchrony.cross_correlograms(
            neurons, 0.005, 10, 8
        ),
        spikes_sql.DUPLICATE_UNITS: synchrony.find_duplicate_units(
            neurons, 0.0005, 20, 0.5, 700
        ),
        spikes_sql.NEURON_ASSEMBLIES: synchrony.find_neuron_assemblies(
            neurons, 0.003, 10, 5.0, 700
        ),
    }
    for sql, result in results.items():
        assert_matches_sql(result, sql, sample_dir)


def test_time_blocks_preserve_coincidences_for_edge_case_spike_trains(spark, odd_dir):
    neurons = read_table(spark, odd_dir, "neurons")
    lags = synchrony.cross_correlograms(
        neurons, 0.005, 10, block_neurons=6, block_spikes=50
    )
    assert_matches_sql(lags, spikes_sql.CROSS_CORRELOGRAMS, odd_dir)
    duplicates = synchrony.find_duplicate_units(
        neurons, 0.0005, 20, 0.5, block_spikes=50
    )
    assert_matches_sql(duplicates, spikes_sql.DUPLICATE_UNITS, odd_dir)
    assemblies = synchrony.find_neuron_assemblies(
        neurons, 0.003, 10, 5.0, block_spikes=50
    )
    assert_matches_sql(assemblies, spikes_sql.NEURON_ASSEMBLIES, odd_dir)


@pytest.mark.parametrize("stored_count", [None, 10**9])
def test_tile_sizing_uses_spike_train_length_not_stored_count(spark, stored_count):
    neuron = {"session_id": "S", "spike_times": [1.0] * 100, "n_spikes": stored_count}
    actual = blocks.count_time_blocks(
        table(spark, "neurons", [neuron] * 20), 256, block_spikes=500
    )
    assert_rows(actual, [("S", 4)])


def test_trial_slices_depend_on_trial_count_not_id_range(spark):
    trials = [
        {"trial_id": 20_000 * n, "session_id": "AB"[n >= 250]} for n in range(300)
    ]
    sliced = correlations.with_trial_slice(table(spark, "trials", trials), 100)
    actual = sliced.select("session_id", "trial_slice").distinct()
    assert_rows(actual, [("A", 0), ("A", 1), ("A", 2), ("B", 0)])


def test_counts_duplicate_spikes_without_enumerating_pairs(spark):
    n_copies = 200_000
    trains = {1: [5.0] * n_copies, 2: [5.0] * n_copies + [5.007]}
    rows = [
        {"neuron_id": key, "session_id": "S", "spike_times": trains[key]}
        for key in trains
    ]
    actual = synchrony.cross_correlograms(table(spark, "neurons", rows), 0.005, 2)
    assert_rows(
        actual, [(1, 2, "S", [0, 0, n_copies**2, n_copies], n_copies**2 + n_copies)]
    )
