"""Test substring deduplication against a brute-force set of previously seen substrings."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spikeyard.llm import jobs, suffix_dedup
from spikeyard.llm.suffix_sort import anchored_runs, multikey_quicksort
from tests.comparing import assert_rows
from tests.llm.corpus import documents, random_text, read_documents


def brute_force_deduplicate(rows: list[tuple], length: int) -> list[tuple]:
    """Return (ID, byte count, removed span starts, removed span ends, remaining bytes) per row."""
    seen, results = set(), {}
    docs = [(row[0], (row[1] or "").encode()) for row in rows]
    for doc_id, data in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed[start : start + length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        deduped = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results[doc_id, data] = (
            doc_id,
            len(data),
            boundaries[::2],
            boundaries[1::2],
            deduped,
        )
    return [results[doc] for doc in docs]


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, suffixes_per_bucket: int
) -> None:
    actual = suffix_dedup.remove_repeats(
        documents(spark, rows), length, suffixes_per_bucket
    )
    spans = actual.select("doc_id", "n_bytes", "removed.start", "removed.end", "kept")
    assert_rows(spans, brute_force_deduplicate(rows, length))


def test_digests_match_brute_force(spark, any_corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(starts),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, starts, _, deduped in brute_force_deduplicate(
            read_documents(any_corpus), 100
        )
    ]
    assert_rows(jobs.remove_repeated_passages(spark, any_corpus), expected)


@pytest.mark.parametrize("length", [8, 21, 100])
def test_finds_duplicates_across_bucket_boundaries(spark, like_a_cluster, length):
    rng = random.Random(length)
    blocks = [
        "".join(rng.choices("ab\x00é", k=rng.randint(1, length // 2))) for _ in range(6)
    ]
    rows = [
        (doc_id, "".join(rng.choices(blocks, k=rng.randint(0, 30))))
        for doc_id in range(200)
    ]
    assert_matches_brute_force(spark, rows, length, suffixes_per_bucket=400)


def test_periodic_text_is_deduplicated_exactly_with_fewer_suffixes_than_prose(spark):
    texts = [
        "-" * 150_000,
        f"{random_text(30, 1)}{'-' * 100}|{'ab ' * 30_000}é{'=+' * 70}",
        "-" * 99,
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[1:])), 100, suffixes_per_bucket=100
    )

    def count_suffixes(text: str) -> int:
        data = np.frombuffer(text.encode(), np.uint8)
        return sum(
            (~r.is_echo).sum()
            for r in anchored_runs(data, np.array([0, len(data)]), 100)
        )

    assert count_suffixes("-" * 12_000_000) < count_suffixes(random_text(2000, 2))


def test_duplicate_must_reach_minimum_length_within_one_document(spark):
    passage = random_text(40, 0).replace("é", "e")
    rows = [
        (1, f"<{passage[:100]}>"),
        (2, f"({passage[:99]})"),
        (3, f"[{passage[:100]}]"),
        (4, passage[:50]),
        (5, passage[50:100]),
        (6, passage[:100]),
        (7, passage[:100]),
    ]
    assert_matches_brute_force(spark, rows, 100, suffixes_per_bucket=2)


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3)))
def test_multikey_quicksort_sorts_lexicographically(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[i] for i in order] == sorted(rows)
