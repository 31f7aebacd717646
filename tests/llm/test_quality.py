"""Test quality metrics and per-group thresholds against brute-force references."""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from spikeyard.llm import jobs, quality, quantile_sketch
from tests.building import make_df
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_documents,
    split_words,
)


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    dup_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(dup_positions),
        len(words) < 10 or 100 * len(dup_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark, any_corpus):
    actual = rows_of(jobs.judge_quality(spark, any_corpus))
    expected = [
        (doc_id, *expected_metrics(text))
        for doc_id, text, *_ in read_documents(any_corpus)
    ]
    assert_rows([row[:7] for row in actual], expected)
    assert all(
        kept == (not failed and not violations)
        for *_, failed, kept, violations in actual
    )


def test_filtering_matches_iqr_thresholds_from_exact_quantiles(spark, sample_dir):
    gamma = 1.01 / 0.99
    candidates = {}
    groups = defaultdict(list)
    for doc_id, text, lang, source in read_documents(sample_dir):
        n_words, n_chars, n_symbols, n_dup_lines, _, failed = expected_metrics(text)
        if not failed:
            ratios = [
                n_chars / n_words,
                n_symbols / n_words,
                sum(unicodedata.category(char) == "Lu" for char in text) / n_chars,
                n_dup_lines / sum(bool(split_words(line)) for line in text.split("\n")),
                sum(
                    word == next_word for word, next_word in pairwise(split_words(text))
                )
                / n_words,
            ]
            candidates[doc_id] = (
                n_words,
                np.array(ratios),
                [(lang, source), (lang,), ()],
            )
            for key in candidates[doc_id][2]:
                groups[key].append(ratios)

    @np.vectorize
    def round_to_bucket(value: float) -> float:
        return value and 2 * gamma ** math.ceil(math.log(value, gamma)) / (gamma + 1)

    expected = []
    for doc_id, (n_words, ratios, group_keys) in candidates.items():
        baseline = next(
            groups[key] for key in group_keys if len(groups[key]) >= 50 or not key
        )
        q1, q3 = round_to_bucket(
            np.quantile(baseline, [0.25, 0.75], axis=0, method="inverted_cdf")
        )
        iqr = np.maximum(q3 - q1, [rule.least_spread for rule in quality.RULES])
        margin = 3 * iqr * math.sqrt(max(1, 250 / n_words))
        if (ratios <= q3 + margin).all() and ratios[0] >= q1[0] - margin[0]:
            expected.append((doc_id,))
    assert len(expected) < len(candidates)
    assert_rows(
        jobs.judge_quality(spark, sample_dir).where("kept").select("doc_id"), expected
    )


def test_filtering_does_not_shuffle_text(spark, odd_corpus, capsys):
    quality.drop_rejected(jobs.read_documents(spark, odd_corpus)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_filtering_agrees_with_quality_labels(spark, sample_dir):
    labelled = (
        jobs.judge_quality(spark, sample_dir)
        .where("NOT base_failed")
        .join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
    )
    pass_rates = labelled.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_thresholds_are_per_group_and_small_groups_fall_back_to_language(spark):
    def make_table_text(seed: int) -> str:
        return random_text(150, seed).replace(" ", " | ")

    rows = [(n, random_text(300, n), "en", "news") for n in range(40)]
    rows += [(100 + n, make_table_text(n), "en", "tables") for n in range(8)]
    rows += [
        (200, make_table_text(1), "en", "news"),
        (201, make_table_text(2), "en", "tiny"),
    ]
    rows += [
        (202, random_text(300, 0).upper(), "xx", None),
        (203, random_text(300, 50), "xx", None),
    ]
    rows += [(204, " ".join(sorted(split_words(random_text(10, 0)) * 2)), "en", "news")]
    rejected = quality.evaluate_quality(documents(spark, rows), least_docs=5).where(
        "NOT kept"
    )
    violations = ["word_length", "symbols"]
    expected = [
        (200, violations),
        (201, violations),
        (202, ["capitals"]),
        (204, ["stutter"]),
    ]
    assert_rows(rejected.select("doc_id", "broken_rules"), expected)


def test_filtering_preserves_row_contents_and_duplicates(spark):
    docs = documents(spark, edge_case_rows())
    evaluated = quality.evaluate_quality(docs)
    filtered = quality.drop_rejected(docs)
    assert filtered.columns == docs.columns and filtered.exceptAll(docs).isEmpty()
    assert_rows(filtered.select("doc_id"), evaluated.where("kept").select("doc_id"))


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    rng = random.Random(0)
    values = [0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(1800)]
    df = make_df(
        spark,
        "key part value",
        [("k", n % 7, v) for n, v in enumerate([*values, None])],
    )
    merged = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["key", "part"], "value"), ["key"]
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    [(_, n, *actual)] = rows_of(
        quantile_sketch.quantiles(merged, ["key"], **probabilities)
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert n == 2000 and actual == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )
