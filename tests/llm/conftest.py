"""Data directory fixtures for the corpus jobs."""

import os

import pytest

from tests.llm.corpus import write_corpus_dir, edge_case_rows


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus_dir(tmp_path_factory.mktemp("odd_corpus"), edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus_dir(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return os.environ["TOKENIZER_DIR"]
