"""Test exact and approximate vector search against brute force, and test text embeddings."""

import re

import numpy as np
import pytest

from spikeyard.operators import text_model, text_search, vector_index
from spikeyard.operators.vector_search import (
    MatchCriteria,
    candidates,
    rank_matches,
    select_valid_vectors,
)
from spikeyard.plans import search
from spikeyard.runtime import materialize
from spikeyard.schemas import IMAGE_KEY
from spikeyard.sources.tables import read_tables
from spikeyard.sources.warehouse import Warehouse
from tests import brute_force as plain
from tests.building import write_data_dir, make_df, read_rows, table
from tests.comparing import assert_rows, rows_of


def unit_vectors(rows: list[dict], key: str) -> dict:
    vectors = {row[key]: row["embedding"] or [] for row in rows}
    valid = {
        k: v
        for k, v in vectors.items()
        if len(v) == 32 and all(map(plain.finite, v)) and any(v)
    }
    return {
        name: np.array(vector) / np.linalg.norm(vector)
        for name, vector in valid.items()
    }


def check_and_compute_recall(matches_df, queries: dict, items: dict, k: int) -> float:
    """Validate (query, rank, item, similarity) rows and return recall@k."""
    matches = plain.group_by(rows_of(matches_df), 0)
    hits = n_relevant = 0
    for query, vector in queries.items():
        exact = {name: other @ vector for name, other in items.items() if name != query}
        rows = sorted(matches.pop(query))
        assert [row[1] for row in rows] == list(
            range(1, len({row[2] for row in rows}) + 1)
        )[:k]
        assert rows == sorted(rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in rows] == pytest.approx(
            [exact[row[2]] for row in rows], abs=1e-12
        )
        top_scores = sorted(exact.values())[-k:]
        hits += sum(row[3] >= top_scores[0] - 1e-6 for row in rows)
        n_relevant += len(top_scores)
    assert not matches
    return hits / n_relevant


def test_persisted_index_meets_recall_target(spark, data_dir, tmp_path):
    searches = unit_vectors(read_rows(data_dir, "searches"), "search_id")
    images = unit_vectors(read_rows(data_dir, "stimuli"), IMAGE_KEY)
    matches = search.search_stimuli_approx(spark, data_dir, str(tmp_path))
    assert check_and_compute_recall(matches, searches, images, 10) >= 0.9
    assert_rows(
        search.search_stimuli_approx(spark, data_dir, str(tmp_path), reuse_index=True),
        matches,
    )


def test_similar_stimuli_meets_recall_target(spark, data_dir):
    images = unit_vectors(read_rows(data_dir, "stimuli"), IMAGE_KEY)
    assert (
        check_and_compute_recall(
            search.similar_stimuli(spark, data_dir), images, images, 5
        )
        >= 0.8
    )


def test_multilevel_index_handles_unclustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(640, 32)).astype(np.float32).tolist()
    corpus = vectors[40:] + [vectors[0]] * 300
    stimuli = [
        {IMAGE_KEY: f"{n:03}", "embedding": vector} for n, vector in enumerate(corpus)
    ]
    searches = [
        {"search_id": n, "embedding": vector} for n, vector in enumerate(vectors[:40])
    ]

    items = select_valid_vectors(table(spark, "stimuli", stimuli), IMAGE_KEY)
    index = vector_index.build_index(items, max_children=6)
    index = index._replace(members=materialize(index.members))
    assert (index.depth, index.members.selectExpr("inline(items)").count()) == (2, 900)
    queries = select_valid_vectors(table(spark, "searches", searches), "search_id")
    matches = vector_index.search_index(index, queries, 5, recall=0.95)
    result = matches.select("query_id", "match_rank", "item_id", "similarity")
    assert (
        check_and_compute_recall(
            result,
            unit_vectors(searches, "search_id"),
            unit_vectors(stimuli, IMAGE_KEY),
            5,
        )
        >= 0.9
    )


def test_reused_index_retains_duplicates_and_supports_larger_k(spark, tmp_path):
    stimuli = [{IMAGE_KEY: f"{n:02}", "embedding": [1.0] * 32} for n in range(30)]
    folder = write_data_dir(
        tmp_path, stimuli=stimuli, searches=[{"search_id": 1} | stimuli[0]]
    )
    search.search_stimuli_approx(spark, folder, folder)
    matches = search.search_stimuli_approx(
        spark, folder, folder, k=20, reuse_index=True
    )
    assert_rows(
        matches.select("match_rank", IMAGE_KEY), [(n + 1, f"{n:02}") for n in range(20)]
    )


def test_search_pushes_down_filter_on_probed_leaves(
    spark, sample_dir, tmp_path, capsys
):
    search.search_stimuli_approx(spark, sample_dir, str(tmp_path))
    index = search.read_index(Warehouse(spark, str(tmp_path)).snapshot())
    query = make_df(spark, "id vector", [(1, [1.0] * 32)])
    vector_index.probe_leaves(index, query, 10, n_probes=2).explain("formatted")
    assert re.search(
        r"PushedFilters: \[In\(shelf, \[\d+,\d+\]\)", capsys.readouterr().out
    )


def test_empty_corpus_returns_no_matches(spark, empty_dir):
    assert search.search_stimuli_approx(spark, empty_dir).isEmpty()


def test_matches_are_unchanged_when_queries_exceed_broadcast_limit(spark, odd_dir):
    searches, stimuli = read_tables(spark, odd_dir, "searches", "stimuli")
    inputs = select_valid_vectors(searches, "search_id"), select_valid_vectors(
        stimuli, IMAGE_KEY
    )
    batched = candidates(*inputs, MatchCriteria(4), broadcast_limit=3)
    assert_rows(
        rank_matches(batched, 4),
        rank_matches(candidates(*inputs, MatchCriteria(4)), 4),
        tolerance=0,
    )


def make_stimuli(**texts: tuple) -> list[dict]:
    return [
        {IMAGE_KEY: name, "label": label, "description": text}
        for name, (label, text) in texts.items()
    ]


def test_vector_table_stays_in_sync_with_stimuli(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    unchanged = make_stimuli(a=("cat", "A red cat."), c=(None, None))
    before = make_stimuli(b=("dog", "A wet dog."), gone=("van", "A van."))
    after = make_stimuli(b=("fern", "Fern."), d=("CAT", "a RED cat"))
    for name, stimuli in {"before": before, "after": after}.items():
        folder = write_data_dir(tmp_path / name, stimuli=unchanged + stimuli)
        vectors = search.embed_stimulus_texts(
            spark, folder, warehouse.root, keep_encoder=True
        )

    latest_path = warehouse.snapshot().paths(search.TEXT_VECTORS)[-1]
    assert_rows(spark.read.parquet(latest_path).select(IMAGE_KEY), [("b",), ("d",)])
    embeddings = dict(rows_of(vectors.select(IMAGE_KEY, "embedding")))
    assert set(embeddings) == set("abcd")
    assert embeddings["a"] == embeddings["d"] and not any(embeddings["c"])

    retrained = search.embed_stimulus_texts(spark, folder, warehouse.root)
    assert_rows(retrained, search.embed_stimulus_texts(spark, folder), tolerance=2e-6)
    [(fern_embedding,)] = rows_of(
        retrained.filter("label = 'fern'").select("embedding")
    )
    assert np.linalg.norm(fern_embedding) == pytest.approx(1, abs=1e-5)
    search.embed_stimulus_texts(spark, folder, warehouse.root)
    assert warehouse.latest_version() == 3


def test_words_with_shared_context_have_similar_embeddings(spark):
    topics = {
        "purrs and licks its soft fur": ("cat", "kitten", "tom", "tabby"),
        "drives fast on the open road": ("van", "lorry", "bus", "coach"),
    }
    texts = [
        (f"{noun} {context}",) for context, nouns in topics.items() for noun in nouns
    ]
    word_vectors = text_model.learn_word_vectors(make_df(spark, "text", texts), size=2)
    queries = make_df(spark, "text", [("cat",), ("kitten",), ("van",)])
    vectors = dict(rows_of(text_model.embed(queries, word_vectors, size=2)))
    assert (
        np.dot(vectors["cat"], vectors["kitten"])
        > 0.9
        > np.dot(vectors["cat"], vectors["van"])
    )


def test_text_search_retrieves_keyword_label_matches(spark, sample_dir):
    # A very long description contains nearly every word, so also require a match on the label.
    label_matches = search.search_stimuli_by_word(spark, sample_dir).filter("in_label")
    exact = plain.group_by(rows_of(label_matches), 0)
    actual = plain.group_by(
        rows_of(search.search_stimuli_by_text(spark, sample_dir, k=5)), 0
    )
    recalls = [
        len({row[1] for row in rows} & {row[2] for row in actual[key]})
        / min(len(rows), 5)
        for key, rows in exact.items()
    ]
    assert len(recalls) > 50 and np.mean(recalls) >= 0.95
    texts = {
        row["search_id"]: row["search_text"]
        for row in read_rows(sample_dir, "searches")
    }
    for key in exact:
        assert any(str(row[3]).lower() in texts[key].lower() for row in actual[key])


def test_encoder_supports_custom_model(spark):
    class LengthModel:
        def encode(self, texts):
            return np.array([[len(text), 1] for text in texts], dtype=np.float32)

    encoder = text_search.create_model_encoder("length", LengthModel)
    assert_rows(
        encoder.embed(make_df(spark, "text", [("cat",), ("",)])),
        [("cat", [3, 1]), ("", [0, 1])],
    )
