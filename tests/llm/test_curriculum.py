"""Test source targets against iterative reallocation, and positions against schedule integrals."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from spikeyard.llm import curriculum, jobs
from tests.building import make_df
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import write_corpus_dir, read_documents, split_words


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_each_source_meets_target_with_whole_documents(spark, any_corpus):
    rows = read_documents(any_corpus)
    docs = [
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source in rows
    ]
    sizes = Counter()
    max_doc_sizes = defaultdict(int)
    sampled_words = Counter()
    for _, size, source in docs:
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = expected_targets(sizes)

    actual = rows_of(jobs.mix_sources(spark, any_corpus))
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    assert_rows([row[:4] for row in actual], expected)
    for _, size, _, _, n_sampled, source, positions, sequences in actual:
        assert n_sampled == size * len(positions) <= 2 * size
        assert len(sequences) == len(positions)
        assert all(0 < position < 1 for position in positions)
        sampled_words[source] += n_sampled
    assert all(
        abs(sampled_words[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1e-6 for s in sizes
    )


def test_assigns_sequence_numbers_in_training_order(spark, tmp_path, like_a_cluster):
    rows = [(n, "word " * (n % 7), "en", "abc"[n % 3]) for n in range(900)]
    actual = jobs.mix_sources(
        spark, write_corpus_dir(tmp_path, rows + rows[:20])
    ).collect()
    samples = [
        (*sample, row.source)
        for row in actual
        for sample in zip(row.sequences, row.positions)
    ]
    sequences, positions, sources = zip(*sorted(samples))

    assert len(actual) == 920
    assert list(sequences) == list(range(len(samples)))
    assert list(positions) == sorted(positions)
    early_counts = Counter(sources[:300])
    late_counts = Counter(sources[-300:])
    assert early_counts["a"] > late_counts["a"] and early_counts["b"] < late_counts["b"]


def test_mix_is_deterministic_across_partition_counts(spark, odd_corpus, configure):
    baseline = rows_of(jobs.mix_sources(spark, odd_corpus))
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert_rows(jobs.mix_sources(spark, odd_corpus), baseline)


def test_mix_follows_schedules_throughout_training(spark, like_a_cluster):
    sources = ["rising", "falling", "pausing", "steady", "unscheduled"]
    docs = make_df(
        spark, "doc_id source size", [(n, sources[n % 5], 10) for n in range(5000)]
    )
    weights = [[0.0, 2.0], [2.0, 0.0], [3.0, None, -1.0, 3.0], [1.0]]
    schedules = make_df(spark, "source schedule", zip(sources, weights))
    positions_df = curriculum.assign_positions(
        docs, schedules, budget=1.2, most_epochs=2
    )
    order = curriculum.build_training_order(positions_df).toPandas()

    assert order.position.is_monotonic_increasing
    assert order.source.value_counts().to_dict() == dict.fromkeys(sources[:4], 1500)
    for progress in (0.35, 0.5, 0.65):
        fraction_seen = (
            (order.position < progress).groupby(order.source).mean()[sources[:4]]
        )
        assert np.allclose(
            fraction_seen,
            [progress**2, 1 - (1 - progress) ** 2, 0.5, progress],
            atol=1e-3,
        )


def expected_quotas(targets: np.ndarray, n_phases: int) -> np.ndarray:
    """Compute word quotas per source and equal phase from the default schedules on a fine grid."""
    grid = (np.arange(6000) + 0.5) / 6000
    shares = np.array(
        [np.interp(grid, [0, 0.5, 1], schedule) for schedule in jobs.SCHEDULES]
    )
    for _ in range(100):
        shares *= (targets / shares.sum(axis=1))[:, None]
        shares /= shares.sum(axis=0)
    return (
        shares.reshape(len(targets), n_phases, -1).mean(axis=2)
        * targets.sum()
        / n_phases
    )


def test_each_training_phase_meets_source_quotas(spark, tmp_path):
    rows = [(n, "word " * (1 + n % 4), "en", "abc"[n % 3]) for n in range(6000)]
    actual = jobs.mix_sources(spark, write_corpus_dir(tmp_path, rows)).toPandas()
    samples = (
        actual[actual.taken > 0]
        .explode(["sequences", "positions"])
        .sort_values("sequences")
    )
    word_counts = samples["size"].to_numpy()
    progress = (word_counts.cumsum() - word_counts / 2) / word_counts.sum()
    assert np.allclose(samples.positions.astype(float), progress, atol=5e-4)

    sampled_words = (
        samples.groupby(["source", (progress * 6).astype(int)])["size"].sum().unstack()
    )
    targets = actual.groupby("source").target.first().to_numpy()
    assert np.allclose(sampled_words, expected_quotas(targets, 6), atol=8)


def test_zero_weight_interval_spans_expected_token_fraction(spark, like_a_cluster):
    # With an odd number of equal-sized rows, the middle one lands exactly where the weight hits 0.
    docs = make_df(
        spark, "doc_id source size", [(n, "abc"[n % 3], 10) for n in range(4503)]
    )
    schedules = make_df(
        spark, "source schedule", [("a", [3.0, 0.0, 0.0, 3.0]), ("b", [1.0])]
    )
    positions_df = curriculum.assign_positions(
        docs, schedules, budget=1, most_epochs=1, n_phases=30
    )
    order = curriculum.build_training_order(positions_df).toPandas()

    assert positions_df.count() == 4503
    assert order.source.value_counts().to_dict() == {"a": 1501, "b": 1501}
    assert np.allclose(order.position, (order.index + 0.5) / 3002, atol=1e-3)
    assert set(order.source[1002:2000]) == {"b"}


def test_meets_targets_when_schedules_are_infeasible(spark):
    docs = make_df(
        spark, "doc_id source size", [(n, "ab"[n % 2], 10) for n in range(200)]
    )
    spike_schedule = [0.0] * 3 + [10.0] + [0.0] * 7
    schedules = make_df(spark, "source schedule", [("a", spike_schedule), ("b", [1.0])])
    with pytest.warns(UserWarning, match="evenly"):
        positions_df = curriculum.assign_positions(
            docs, schedules, budget=1, most_epochs=1, n_phases=2
        )
    order = curriculum.build_training_order(positions_df).toPandas()

    assert order.source.value_counts().to_dict() == {"a": 100, "b": 100}
    assert order.position[order.source == "a"].between(0.15, 0.45).all()
