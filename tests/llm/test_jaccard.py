"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import pytest
from pyspark.sql.functions import expr

from spikeyard.llm import jaccard, jobs, prefix_paths
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import (
    documents,
    ascii_lower,
    edge_case_rows,
    random_text,
    read_documents,
    split_words,
)


def hash_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(hash(tuple(words[start : start + width])) for start in starts)


def links_of(sets: list[frozenset], threshold_pct: int) -> dict[tuple, float]:
    edges = {}
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            union := len(left) + len(right) - overlap
        ):
            edges[a, b] = overlap / union
    return edges


def expected_components(
    rows: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    sets = [hash_shingles(row[1], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in links_of(sets, threshold_pct):
        merged = components[a] | components[b]
        for i in merged:
            components[i] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip((row[0] for row in rows), map(len, sets), min_ids, map(len, components))
    )


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate small-vocabulary texts by lightly editing earlier ones; many sit on the threshold."""
    rng = random.Random(seed)
    texts = [rng.choices("abcdefgh", k=rng.randint(3, 40)) for _ in range(15)]
    for _ in range(250):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 3)] = rng.choices(
            "abcdefgh", k=rng.randint(1, 3)
        )
        texts.append(words)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_components_match_brute_force(spark, any_corpus):
    actual = jobs.group_near_duplicates(spark, any_corpus)
    assert_rows(actual, expected_components(read_documents(any_corpus)))


@pytest.mark.parametrize(("width", "percent"), [(3, 80), (2, 50)])
def test_finds_all_similar_pairs_near_threshold(spark, like_a_cluster, width, percent):
    rows = make_near_duplicates(seed=percent)
    sets = jaccard.build_shingle_sets(documents(spark, rows), width, percent)
    assert_rows(jaccard.components(sets), expected_components(rows, width, percent))

    min_id_by_set = dict(rows_of(sets.members.groupBy("set_id").min("doc_id")))
    actual = [
        (*sorted([min_id_by_set[src], min_id_by_set[dst]]), similarity)
        for src, dst, similarity in rows_of(jaccard.find_similar_pairs(sets))
    ]
    edges = links_of([hash_shingles(text, width) for _, text in rows], percent)
    min_ids = set(min_id_by_set.values())
    assert_rows(
        actual,
        [(*pair, value) for pair, value in edges.items() if min_ids >= set(pair)],
    )


def test_prunes_boilerplate_candidates_before_shuffling_tokens(spark, monkeypatch):
    rng = random.Random(1)
    boilerplate = [random_text(50, seed) for seed in range(14)]
    rows = [
        (doc_id, " ".join(sorted(rng.sample(boilerplate, 8)))) for doc_id in range(300)
    ]
    rows += [
        (300 + doc_id, f"{text} and a few words more") for doc_id, text in rows[:20]
    ]
    counts, original_filter = [], jaccard._plausible

    def filter_spy(sets, candidates):
        filtered_df = original_filter(sets, candidates)
        counts.extend([candidates.count(), filtered_df.count()])
        return filtered_df

    monkeypatch.setattr(jaccard, "_plausible", filter_spy)
    assert_rows(
        jaccard.components(jaccard.build_shingle_sets(documents(spark, rows))),
        expected_components(rows),
    )
    assert counts[0] > 10 * counts[1]


def test_boilerplate_candidate_count_grows_subquadratically(spark, monkeypatch):
    rng = random.Random(2)
    boilerplate = [random_text(50, seed) for seed in range(40)]
    rows = [(doc_id, " ".join(rng.sample(boilerplate, 8))) for doc_id in range(4000)]
    counts = []

    def count_candidates(sets, candidates):
        counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(jaccard, "_plausible", count_candidates)
    for n_texts in (1000, 4000):
        jaccard.find_similar_pairs(
            jaccard.build_shingle_sets(documents(spark, rows[:n_texts]))
        )
    assert counts[1] < 8 * counts[0]
    assert counts[1] < 10 * len(rows)


@pytest.mark.parametrize("percent", [80, 60])
def test_longer_prefix_paths_find_all_similar_pairs(spark, monkeypatch, percent):
    rng = random.Random(percent)
    boilerplate = [random_text(rng.choice([1, 4, 12, 40]), seed) for seed in range(14)]
    texts = {" ".join(rng.sample(boilerplate, rng.randint(1, 7))) for _ in range(400)}
    rows = list(enumerate(sorted(texts)))
    monkeypatch.setattr(prefix_paths, "_PAIRS_PER_ROW", 0.01)
    actual = jaccard.count_links(
        jaccard.build_shingle_sets(documents(spark, rows), 2, percent)
    )
    edges = links_of([hash_shingles(text, 2) for _, text in rows], percent)
    degrees = Counter(chain.from_iterable(edges))
    assert len(edges) > 100
    assert_rows(actual, [(doc_id, degrees[doc_id]) for doc_id, _ in rows])


def test_64_bit_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    rows = [(doc_id, random_text(20 + doc_id % 5, doc_id % 30)) for doc_id in range(40)]
    _, checksum = jaccard._text_hashes()
    monkeypatch.setattr(jaccard, "_text_hashes", lambda: (expr("7L AS hash"), checksum))
    docs = documents(spark, rows)
    assert_rows(
        jaccard.components(jaccard.build_shingle_sets(docs)), expected_components(rows)
    )
    assert_rows(jaccard.drop_near_duplicates(docs).select("doc_id", "text"), rows[:30])


def test_link_counts_match_brute_force(spark):
    rows = [*edge_case_rows(), *make_near_duplicates(seed=1)]
    edges = links_of([hash_shingles(row[1], 5) for row in rows], 80)
    degrees = Counter(chain.from_iterable(edges))
    actual = jaccard.count_links(jaccard.build_shingle_sets(documents(spark, rows)))
    assert_rows(actual, [(row[0], degrees[i]) for i, row in enumerate(rows)])
    assert jaccard.count_links(
        jaccard.build_shingle_sets(documents(spark, []))
    ).isEmpty()


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard._links

    def links_spy(sets, candidates):
        candidate_counts.append(candidates.count())
        return original_links(sets, candidates)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    rows = [(n, f"{random_text(100, 0)} ending{n}") for n in range(600)]
    actual = jaccard.components(jaccard.build_shingle_sets(documents(spark, rows)))
    assert_rows(actual.select("component_id", "component_size").distinct(), [(0, 600)])
    assert sum(candidate_counts) < 2 * len(rows)


def test_deduplication_keeps_one_full_row_per_component(spark):
    rows = edge_case_rows()
    docs = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    labeled_rows = list(zip(rows, expected_components(rows)))
    representatives = {
        row for row, (doc_id, n, min_id, _) in labeled_rows if n and doc_id == min_id
    }
    blank_rows = [row for row, (_, n, _, _) in labeled_rows if not n]
    assert_rows(deduplicated_df, documents(spark, [*representatives, *blank_rows]))
