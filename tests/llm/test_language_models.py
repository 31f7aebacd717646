"""Test context-tree weighting against its definition and unigram scores against token counts."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, reverse

from spikeyard.llm import context_tree, jobs, unigram
from spikeyard.llm.frames import stage
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import (
    documents,
    ascii_lower,
    edge_case_rows,
    read_documents,
    split_words,
)


def expected_unigram_scores(rows: list[tuple], is_train) -> list[tuple]:
    tokens = [[*split_words(ascii_lower(row[1])), None] for row in rows]
    counts = Counter(
        token for row, doc in zip(rows, tokens) if is_train(row[0]) for token in doc
    )
    n_train = counts.total()
    return [
        (
            row[0],
            len(doc),
            sum(token in counts for token in doc),
            n_train,
            sum(
                math.log10((counts[token] + 1) / (n_train + len(counts) + 1))
                for token in doc
            ),
        )
        for row, doc in zip(rows, tokens)
    ]


def binary_decisions(text: str | None, depth: int) -> list[tuple]:
    """Return (preceding bits in the byte, context, bit value) for each bit of the encoded text."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    return [
        (bits[:bit_index], data[offset - depth : offset][::-1], int(bits[bit_index]))
        for offset in range(depth, len(data))
        for bits in [f"{data[offset]:08b}"]
        for bit_index in range(8)
    ]


def log_weighted(events: list[tuple], depth: int) -> float:
    """Recursively compute the weighted log probability of one decision's (context, bit) events."""
    estimate, counts = 0.0, [0, 0]
    for _, bit in events:
        estimate += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
    if not depth:
        return estimate
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    children_log_prob = sum(
        log_weighted(child, depth - 1) for child in children.values()
    )
    return np.logaddexp(estimate, children_log_prob) - math.log(2)


def test_unigram_baseline_matches_brute_force(spark, any_corpus):
    def is_train(doc_id: int | None) -> bool:
        return doc_id is None or crc32(str(doc_id).encode()) % 7 != 2

    actual = rows_of(jobs.score_texts(spark, any_corpus))
    unigram_scores = expected_unigram_scores(read_documents(any_corpus), is_train)
    expected = [
        (doc_id, not is_train(doc_id), *rest) for doc_id, *rest in unigram_scores
    ]
    assert_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < score < 0 < bits for *_, score, bits in actual)


def test_unigram_scores_match_when_vocabulary_exceeds_broadcast_limit(
    spark, like_a_cluster
):
    docs = documents(spark, edge_case_rows()).withColumn("train", col("doc_id") > 5)
    expected = expected_unigram_scores(
        edge_case_rows(), lambda doc_id: (doc_id or 0) > 5
    )
    assert_rows(unigram.score(docs, most_broadcast=50), expected)


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(context_tree, "stage", explain_and_stage)
    docs = documents(spark, enumerate(["the cat", "the hat"])).withColumn(
        "train", lit(True)
    )
    context_tree.score(docs, depth=1, most_broadcast=2).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


@pytest.mark.parametrize(("depth", "most_broadcast"), [(0, 1000), (2, 0), (6, 10)])
def test_scores_match_weighted_probability_ratios(spark, depth, most_broadcast):
    texts = ["abab abab Abab", "the cat, the hat", "", "aé", "abab abab Abab"]
    train_events = [event for text in texts for event in binary_decisions(text, depth)]
    texts += ["abba the", None, "zq"]

    def compute_log_prob(bit_prefix: str, context: bytes, bit: int) -> float:
        events = [event[1:] for event in train_events if event[0] == bit_prefix]
        return log_weighted([*events, (context, bit)], depth) - log_weighted(
            events, depth
        )

    expected = []
    for doc_id, text in enumerate(texts):
        log_probs = [
            compute_log_prob(*event) for event in binary_decisions(text, depth)
        ]
        expected.append(
            (
                doc_id,
                sum(log_probs) / math.log(10),
                -8 * np.mean(log_probs) / math.log(2),
            )
        )
    docs = documents(spark, enumerate(texts)).withColumn("train", col("doc_id") < 5)
    assert_rows(
        context_tree.score(docs, depth=depth, most_broadcast=most_broadcast), expected
    )


def test_context_reduces_bits_per_byte_for_held_out_text_but_not_reversed_text(
    spark, sample_dir
):
    docs = jobs.read_documents(spark, sample_dir).selectExpr(
        "text", "doc_id % 5 != 0 AS train"
    )
    reversed_df = docs.where("NOT train").withColumn("text", reverse("text"))
    df = docs.withColumn("real", lit(True)).union(
        reversed_df.withColumn("real", lit(False))
    )

    def compute_median_bits(depth: int):
        scores = (
            context_tree.score(df, ["train", "real"], depth)
            .where("NOT train")
            .toPandas()
        )
        return scores.groupby("real").bits_per_byte.median()

    no_context = compute_median_bits(0)
    with_context = compute_median_bits(4)
    assert (
        with_context[True] < 0.65 * no_context[True]
        and with_context[False] > no_context[False]
    )
