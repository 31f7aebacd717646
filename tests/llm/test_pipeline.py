"""Test the corpus pipeline end to end, and its stages on edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from spikeyard.llm import bpe, jobs
from spikeyard.llm.frames import stage
from tests.comparing import rows_of
from tests.llm.corpus import write_corpus_dir, random_text, split_words

pytestmark = pytest.mark.usefixtures("tokenizer_dir")
# IDs of duplicate edge-case rows. Row -1 is not a duplicate because É is not lowercased.
EDGE_CASE_COPIES = Counter([-3, -2, 0, 5, 8, None])


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, odd_corpus, name, apply_stage):
    docs = jobs.read_documents(spark, odd_corpus)
    output_df = apply_stage(spark, docs, odd_corpus)
    if name == "bpe":
        assert len(rows_of(output_df)) == docs.count()
    else:
        input_df = docs.select(*corpus_pipeline.COLUMNS)
        assert output_df.dtypes == input_df.dtypes
        outputs = Counter(rows_of(output_df))
        inputs = Counter(rows_of(input_df))
        assert set() < set(outputs) <= set(inputs)
        id_counts = Counter(row[0] for row in outputs.elements())
        if name == "quality_rules":
            assert id_counts[-3] == 2 and all(
                len(split_words(row[1])) >= 10 for row in outputs
            )
        elif name == "jaccard_join":
            assert (
                Counter(row[0] for row in (inputs - outputs).elements())
                == EDGE_CASE_COPIES
            )
        elif name == "pii":
            assert outputs == inputs
        else:
            assert all(
                split_words(row[1]) and n <= 2 * inputs[row]
                for row, n in outputs.items()
            )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_tokenized_output_reflects_all_stages(spark, tmp_path):
    texts = {doc_id: random_text(200, doc_id) for doc_id in range(30)}
    # The email address is synthetic test data.
    texts[5] += " write to someone@example.org"
    dropped = {
        30: "too short",
        31: random_text(200, 31).replace(" ", "### "),
        32: f"{texts[0]} again",
    }
    rows = [
        (n, text, "en", "abc"[n % 3], len(text))
        for n, text in (texts | dropped).items()
    ]
    tokens = corpus_pipeline.run(spark, write_corpus_dir(tmp_path, rows))

    decoded = bpe.decode(tokens, jobs.load_tokenizer())
    actual = rows_of(decoded.select("doc_id", "source", "text", "n_chars"))
    texts[5] = texts[5].replace("someone@example.org", "<EMAIL>")
    assert all(
        text == texts[doc_id] and n_chars == len(text)
        for doc_id, _, text, n_chars in actual
    )
    # Of the 45-document budget, source a is capped at 20; b and c split the remaining 25 at 1:2.
    assert Counter(source for _, source, _, _ in actual) == {"a": 20, "b": 8, "c": 17}


def test_tokenization_preserves_training_order(spark, like_a_cluster, tmp_path):
    rows = [
        (n, random_text(20 + 7 * n % 300, n), "en", "abc"[n % 3], 0) for n in range(90)
    ]
    data_dir = write_corpus_dir(tmp_path, rows)
    mixed = corpus_pipeline.mix_sources(
        spark, jobs.read_documents(spark, data_dir), data_dir
    )
    tokens = corpus_pipeline.tokenize(spark, stage(mixed), data_dir)
    expected = [(position, row[0]) for position, row in enumerate(rows_of(mixed))]
    assert sorted(rows_of(tokens.select("sequence", "doc_id"))) == expected
