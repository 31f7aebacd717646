"""Tests for model quality on held-out data and the reproducibility of all randomised jobs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spikeyard.operators import classification, decoding, kmeans, neuron_models, states
from spikeyard.plans import learning, responses, spikes
from spikeyard.sources.tables import read_tables
from spikeyard.sources.warehouse import Warehouse
from tests import brute_force as plain
from tests.building import read_rows, table
from tests.comparing import assert_rows, rows_of


def test_neuron_types_have_expected_features_and_compact_clusters(
    spark, sample_dir, tmp_path
):
    result = sorted(
        rows_of(learning.cluster_neuron_types(spark, sample_dir, str(tmp_path)))
    )
    isis_by_neuron = {
        n["neuron_id"]: np.diff(plain.spikes_of(n))
        for n in read_rows(sample_dir, "neurons")
    }
    expected = [
        (
            neuron_id,
            np.log(isis.mean()),
            isis.std() / isis.mean(),
            np.mean(isis < 0.012),
        )
        for neuron_id, isis in isis_by_neuron.items()
        if len(isis) >= 19 and isis.any()
    ]
    assert_rows([row[:4] for row in result], expected)

    features = np.array([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centres = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.mean(((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) == labels)
        >= 0.97
    )
    assert ((points - centres[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows(
        warehouse.read("type_centres").drop("n_neurons"),
        [(n, *c) for n, c in enumerate(centres)],
    )
    scaling = zip(
        neuron_models.FIRING_FEATURES, features.mean(axis=0), features.std(axis=0)
    )
    assert_rows(warehouse.read("feature_scaling"), list(scaling))


def test_isolation_predictions_beat_mean_baseline(spark, sample_dir):
    result = learning.predict_isolation(spark, sample_dir).toPandas().dropna()
    log_errors = np.log(result.predicted / result.measured)
    assert np.sqrt(np.mean(log_errors**2)) <= 0.75 * np.log(result.measured).std()


def test_every_neuron_has_finite_isolation_prediction(spark, odd_dir):
    result = rows_of(learning.predict_isolation(spark, odd_dir))
    measured = {
        n["neuron_id"]: n["isolation_dist"] for n in read_rows(odd_dir, "neurons")
    }
    expected = [
        (neuron_id, neuron_id % 5, d if plain.finite(d) and d > 0 else None)
        for neuron_id, d in measured.items()
    ]
    assert_rows([row[:3] for row in result], expected)
    assert all(plain.finite(row[3]) and row[3] > 0 for row in result)


def test_isolation_model_excludes_held_out_fold_from_training(spark):
    neurons = [
        {"neuron_id": 0, "isolation_dist": 8.0},
        {"neuron_id": 5},
        {"neuron_id": 1},
    ]
    result = neuron_models.predict_isolation(table(spark, "neurons", neurons))
    assert_rows(
        result,
        [(0, 0, 8.0, None), (5, 0, None, None), (1, 1, None, 8.0)],
        tolerance=1e-6,
    )


def test_category_decoder_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    result = learning.decode_category(spark, sample_dir, str(tmp_path)).toPandas()
    correct = result.category_name == result.predicted_category
    majority_counts = (
        result.value_counts(["session_id", "category_name"]).groupby("session_id").max()
    )
    assert correct.mean() >= majority_counts.sum() / len(result) + 0.08
    expected = (
        correct.groupby(result.session_id).agg(["size", "mean"]).itertuples(name=None)
    )
    assert_rows(
        Warehouse(spark, str(tmp_path)).read("category_accuracy"), list(expected)
    )


def test_old_new_decoder_auc_is_above_chance(spark, sample_dir, tmp_path):
    result = learning.decode_old_new(spark, sample_dir, str(tmp_path)).toPandas()

    def compute_auc(pdf):
        return plain.area_under_curve(pdf.p_old.to_numpy(), pdf.is_old.to_numpy())

    assert result.p_old.between(0, 1).all()
    assert compute_auc(result) >= 0.68
    expected = [
        (session_id, len(pdf), compute_auc(pdf))
        for session_id, pdf in result.groupby("session_id")
    ]
    assert_rows(Warehouse(spark, str(tmp_path)).read("old_new_auc"), expected)


def test_every_trial_gets_category_from_training_folds_of_its_session(spark, odd_dir):
    rows_by_trial = {
        row[0]: row for row in rows_of(learning.decode_category(spark, odd_dir))
    }
    for _, trials, _ in plain.session_responses(odd_dir, plain.has_category):
        for trial in trials:
            _, session_id, fold, category, predicted = rows_by_trial.pop(
                trial["trial_id"]
            )
            assert (session_id, category) == (
                trial["session_id"],
                trial["category_name"],
            )
            assert fold == trial["trial_id"] % 5
            assert predicted in {
                t["category_name"] for t in trials if t["trial_id"] % 5 != fold
            }
    assert not rows_by_trial


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir):
    neurons, trials = read_tables(spark, odd_dir, "neurons", "trials")
    label_col = "new_old_labels_recog"
    flip_expr = f"CASE {label_col} WHEN 'old' THEN 'new' WHEN 'new' THEN 'old' END"
    flipped = trials.withColumn(
        label_col, expr(f"IF(pmod(trial_id, 5) = 0, {flip_expr}, {label_col})")
    )
    before, after = (
        decoding.decode_old_new(neurons, input_trials).where("fold = 0").drop("is_old")
        for input_trials in (trials, flipped)
    )
    assert_rows(after, before, tolerance=0)


def test_decoders_abstain_when_training_folds_are_uninformative(spark):
    neurons = table(
        spark,
        "neurons",
        [{"neuron_id": n, "session_id": s} for n, s in enumerate("AB")],
    )
    trial_labels = [
        (0, "A", "old"),
        (5, "A", "new"),
        (1, "B", "old"),
        (2, "B", "new"),
        (3, "C", "new"),
    ]
    trials = table(
        spark,
        "trials",
        [
            {
                "trial_id": trial_id,
                "session_id": session_id,
                "stim_on_time": 0.0,
                "stim_phase": "recognition",
                "category_name": label,
                "new_old_labels_recog": label,
            }
            for trial_id, session_id, label in trial_labels
        ],
    )
    categories = decoding.decode_category(neurons, trials).select(
        "trial_id", "predicted_category"
    )
    assert_rows(categories, [(0, None), (5, None), (1, "new"), (2, "old")])
    assert_rows(decoding.decode_old_new(neurons, trials).select("p_old"), [(0.5,)] * 4)


def test_classifies_images_and_writes_label_mismatches(spark, sample_dir, tmp_path):
    result = rows_of(learning.classify_stimuli(spark, sample_dir, str(tmp_path)))
    labelled = [row for row in result if row[1] is not None]
    mismatches = [row for row in labelled if row[1] != row[2]]
    assert len(mismatches) <= 0.12 * len(labelled)
    assert {row[2] for row in result} <= {row[1] for row in labelled}
    assert_rows(Warehouse(spark, str(tmp_path)).read("disputed_categories"), mismatches)


def test_image_label_does_not_leak_into_its_prediction(spark):
    stimuli = [
        {
            "external_image_file": "named",
            "category_name": "pets",
            "embedding": [1.0] * 32,
        },
        {"external_image_file": "unnamed", "embedding": [-1.0] * 32},
        {
            "external_image_file": "blank",
            "category_name": "meals",
            "embedding": [0.0] * 32,
        },
    ]
    result = classification.classify_stimuli(table(spark, "stimuli", stimuli))
    assert_rows(result, [("named", "pets", None), ("unnamed", None, "pets")])


def test_recovers_true_states_from_synthetic_spikes(spark):
    rng = np.random.default_rng(0)
    true_states = np.repeat(rng.permutation([0, 1, 2] * 8), 25)
    counts = rng.poisson(np.array([2, 9, 24])[true_states]) + 1
    times = np.repeat(np.arange(len(true_states)), counts) + rng.random(counts.sum())
    neurons = table(
        spark,
        "neurons",
        [{"session_id": "S", "spike_times": times[n::3]} for n in range(3)],
    )
    episodes = states.population_states(neurons, 3, 1.0).toPandas()
    episodes = episodes.sort_values("episode_index")

    assert episodes.episode_index.tolist() == list(range(1, len(episodes) + 1))
    assert episodes.start_time.tolist() == [0, *episodes.end_time[:-1]]
    assert np.diff(episodes.state).all()
    decoded = np.repeat(
        episodes.state, (episodes.end_time - episodes.start_time).astype(int)
    )
    assert np.mean(decoded == true_states) >= 0.97


def test_episodes_are_contiguous_across_long_spike_gaps(spark):
    neurons = table(
        spark, "neurons", [{"session_id": "S", "spike_times": [1, 2, 3, 900, 1e12]}]
    )
    episodes = (
        states.population_states(neurons, 3, 0.5).orderBy("episode_index").toPandas()
    )
    assert [1, *episodes.end_time] == [*episodes.start_time, 1e12 + 0.5]


def test_long_gap_optimisation_matches_full_chain_states(spark, monkeypatch):
    rng, rows = np.random.default_rng(3), []
    for session_id in range(12):
        rates = np.repeat(
            rng.choice([0, 0.004, 0.05, 1.5], 14), rng.integers(40, 400, 14)
        )
        times = np.repeat(np.arange(len(rates)), rng.poisson(rates)) + 0.5
        rows.append({"session_id": str(session_id), "spike_times": times})
    neurons = table(spark, "neurons", rows)
    matrix_power_result = states.population_states(neurons, 3, 1.0).toArrow()
    monkeypatch.setattr(states, "_LONG_SILENCE_BINS", 10**9)
    assert_rows(matrix_power_result, states.population_states(neurons, 3, 1.0))


def test_states_converge_and_do_not_depend_on_batch_size(
    spark, sample_dir, monkeypatch
):
    [neurons] = read_tables(spark, sample_dir, "neurons")

    def decode_bin_states(**options) -> np.ndarray:
        result = states.population_states(neurons, 3, 0.5, **options)
        episodes = result.orderBy("session_id", "episode_index").toPandas()
        n_bins = ((episodes.end_time - episodes.start_time) / 0.5).astype(int)
        return np.repeat(episodes.state.to_numpy(), n_bins)

    baseline = decode_bin_states()
    assert (
        np.mean(decode_bin_states(tolerance=states.TOLERANCE / 100) == baseline) >= 0.99
    )
    monkeypatch.setattr(states, "_STEPS_AT_ONCE", 1000)
    assert np.mean(decode_bin_states() == baseline) >= 0.9999


def test_kmeans_assigns_rare_outliers_to_separate_clusters(spark):
    points = spark.range(100_000).selectExpr(
        "id", "IF(id < 6, 100D * (1 + id % 3), 0D) AS x"
    )
    assert kmeans.fit_centres(points, "id", ["x"], 4).ravel().tolist() == [
        0,
        100,
        200,
        300,
    ]


def test_episodes_count_every_spike_exactly_once(spark, odd_dir):
    expected = Counter()
    for neuron in read_rows(odd_dir, "neurons"):
        if neuron["session_id"] is not None:
            expected[neuron["session_id"]] += len(plain.spikes_of(neuron))
    episodes = learning.population_states(spark, odd_dir)
    assert_rows(
        episodes.groupBy("session_id").sum("n_spikes"), list((+expected).items())
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.cluster_neuron_types,
        learning.decode_category,
        learning.classify_stimuli,
        responses.memory_permutation_test,
        spikes.region_rate_bootstrap,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, odd_dir, configure, job):
    baseline = rows_of(job(spark, odd_dir))
    configure({"spark.sql.shuffle.partitions": "11"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows(job(spark, odd_dir), baseline)
