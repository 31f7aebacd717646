"""Test BPE for parity with the tokenizers library and for lossless round trips."""

import hashlib
import os
import random
import sys
from itertools import batched
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from spikeyard.llm import bpe, jobs
from tests.building import make_df
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import documents, edge_case_rows, read_documents

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(Path(tokenizer_dir, jobs.TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def vocabulary() -> dict:
    return jobs.load_tokenizer()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_same_ids(spark, tokenizer, vocabulary, texts: list[str]) -> None:
    actual = dict(
        rows_of(bpe.encode(make_df(spark, "key text", enumerate(texts)), vocabulary))
    )
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert not [
        texts[key][:80]
        for key, encoding in enumerate(expected)
        if actual[key] != encoding.ids
    ]


def test_digests_match_reference_tokenizer(spark, library, any_corpus):
    expected = []
    for doc_id, text, *_ in read_documents(any_corpus):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert_rows(jobs.tokenize_and_restore(spark, any_corpus), expected)


def test_encodes_whitespace_contractions_and_special_tokens(spark, library, vocabulary):
    parts = [*" " * 6, *"\n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\x00"]
    parts += [
        "'s",
        "'S",
        "'ll",
        "'",
        "the",
        "aaa",
        "12",
        "½",
        "é",
        "e\u0301",
        "漢",
        "😀",
        "—",
        "!",
    ]
    parts += ["<|endoftext|>", "<|endoftext|", "<"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)]
    assert_same_ids(spark, library, vocabulary, [*texts, "ab" * 50_000, " " * 5000])


def test_code_point_splitting_matches_reference_tokenizer(spark, library, vocabulary):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(code)}'s" for code in batch)
        for batch in batched(code_points, 64)
    ]
    assert_same_ids(spark, library, vocabulary, texts)


def test_round_trip_preserves_full_rows(spark, vocabulary):
    docs = documents(spark, edge_case_rows())
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    expected = docs.fillna({"text": ""})
    assert set(decoded.columns) == set(docs.columns) - {"ids"}
    assert_rows(decoded, expected.select(*(f"`{name}`" for name in decoded.columns)))


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library, vocabulary):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [
        (1, [64, *partial_char_ids, 65]),
        (2, [64, None, -1, 10**6]),
        (3, None),
        (4, [50256]),
    ]
    expected = [
        (1, library.decode(rows[0][1])),
        (2, "a"),
        (3, ""),
        (4, "<|endoftext|>"),
    ]
    assert_rows(bpe.decode(make_df(spark, "key ids", rows), vocabulary), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
