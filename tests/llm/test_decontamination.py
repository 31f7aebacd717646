"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest
from pyspark.sql.functions import lit, reverse

from spikeyard.llm import decontamination, frames
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import documents, ascii_lower, edge_case_rows, random_text

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = random_text(25, 40)
LONG_TEXT = random_text(30_000, 6).split()
# Synthetic benchmark items covering overlaps, short texts, no words, duplicates and null IDs.
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[5:17]).upper()),
    (3, "One!"),
    (4, "again, and again"),
    (5, None),
    (6, " ... "),
    (None, "four words are few"),
    (7, " ".join(LONG_TEXT[250:262] + ["gap"] + LONG_TEXT[-10:])),
    (8, "😀 ÉÈ İ"),
    (9, random_text(600, 41)),
]
CONTAMINATED_DOCS = [
    (200, f"(Intro) {QUESTION.replace(' ', ',\n')}. The end."),
    (201, " ".join(QUESTION.split()[:9])),
    (202, f"{QUESTION} {QUESTION} between {random_text(600, 41)}"),
    (203, "😀 éè İ"),
    (204, "".join(f"{chr(code)}one" for code in range(200))),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").withColumn(
        "hash", lit(1)
    )


def search(text, items, width=10) -> tuple[list[bool], list[int]]:
    """Return a per-word match mask and the IDs of the matching benchmark items."""
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    ids_by_ngram = {}
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, ascii_lower(item_text))
        for start in range(max(len(item_words) - width + 1, bool(item_words))):
            ids_by_ngram.setdefault(
                tuple(item_words[start : start + width]), set()
            ).add(item_id)
    hit_mask = [False] * len(words)
    matched_ids = set()
    for size in {len(ngram) for ngram in ids_by_ngram}:
        for start in range(len(words) - size + 1):
            if ids := ids_by_ngram.get(tuple(words[start : start + size])):
                hit_mask[start : start + size] = [True] * size
                matched_ids |= ids
    return hit_mask, sorted(matched_ids - {None})


def assert_annotated(docs, leaks, rows, items, width=10):
    actual = decontamination.annotate(docs, leaks).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    matches = [(row[0], *search(row[1], items, width)) for row in rows]
    assert_rows(
        actual, [(doc_id, len(mask), sum(mask), ids) for doc_id, mask, ids in matches]
    )


@pytest.fixture(scope="module")
def odd_case(spark):
    rows = [*edge_case_rows(), *CONTAMINATED_DOCS]
    docs = documents(spark, rows)
    index = decontamination.index_benchmark(benchmark(spark, BENCHMARK_ITEMS))
    return rows, docs, decontamination.find_leaks(docs, index)


def test_edge_case_annotations_match_brute_force(odd_case):
    rows, docs, leaks = odd_case
    assert_annotated(docs, leaks, rows, BENCHMARK_ITEMS)
    spans = (
        decontamination.annotate(docs, leaks).filter("doc_id = 202").first().hit_spans
    )
    assert spans == [(0, 50), (51, 651)]


@pytest.mark.parametrize("sieve_words", [1, 1000])
def test_removes_contaminated_spans_or_documents(
    odd_case, like_a_cluster, monkeypatch, sieve_words
):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", sieve_words)
    rows, docs, leaks = odd_case

    def clean_text(text):
        if text is None:
            return None
        starts = [
            word.start() for word in re.finditer(WORD_PATTERN, ascii_lower(text))
        ] + [len(text)]
        spans = zip(starts, starts[1:], search(text, BENCHMARK_ITEMS)[0])
        return text[: starts[0]] + "".join(
            text[start:end] for start, end, hit in spans if not hit
        )

    cleaned_df = decontamination.remove_spans(docs, leaks)
    assert cleaned_df.columns == docs.columns
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(row[0], clean_text(row[1])) for row in rows],
    )
    assert clean_text(CONTAMINATED_DOCS[0][1]) == "(Intro) The end."
    uncontaminated_rows = [
        row for row in rows_of(docs) if not any(search(row[1], BENCHMARK_ITEMS)[0])
    ]
    assert_rows(decontamination.drop_contaminated(docs, leaks), uncontaminated_rows)


def test_benchmark_exceeding_broadcast_limit_matches_brute_force(spark, like_a_cluster):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("abcd", k=rng.randint(2, 7)))) for n in range(12)]
    rows = [
        (n, "-".join(rng.choices("abcdE", k=rng.randint(0, 600)))) for n in range(20)
    ]
    docs = documents(spark, rows)
    index = decontamination.index_benchmark(benchmark(spark, items), width=4)
    leaks = decontamination.find_leaks(docs, index, most_hashes=index.n_windows // 2)
    assert_annotated(docs, leaks, rows, items, width=4)


def test_hash_collision_is_not_a_match(spark):
    index = decontamination.index_benchmark(benchmark(spark, BENCHMARK_ITEMS[:1]))
    # Simulate hash collisions by changing each n-gram while keeping its hash.
    colliding_index = index._replace(
        windows=index.windows.withColumn("gram", reverse("gram"))
    )
    assert decontamination.find_hits(
        documents(spark, CONTAMINATED_DOCS), colliding_index
    ).isEmpty()


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (CONTAMINATED_DOCS, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    docs = documents(spark, rows)
    index = decontamination.index_benchmark(benchmark(spark, items))
    assert_annotated(docs, decontamination.find_leaks(docs, index), rows, items)


def test_report_does_not_shuffle_text(
    spark, odd_case, odd_corpus, like_a_cluster, capsys
):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    decontamination.annotate(docs, odd_case[2]).select("doc_id", "n_hit").explain(
        "formatted"
    )
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    exchanges = [node for node in plan_nodes if ") Exchange" in node]
    assert exchanges and not any(
        re.search(r"\b(text|_row)#", node) for node in exchanges
    )
