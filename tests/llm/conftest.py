"""Corpus fixtures for comparing each report with its reference implementation."""

import pytest
from tokenizers import Tokenizer

from pricecrate.llm.queries import TOKENIZER_FILE
from pricecrate.llm.token_counts import resolve_tokenizer_path
from tests.llm.corpora import Corpus, build_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def given(sample):
    return Corpus(sample.folder)


@pytest.fixture(scope="session", params=["given", "awkward", "empty"])
def corpus(request, spark, tmp_path_factory):
    if request.param == "given":
        return request.getfixturevalue("given")
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        **(build_edge_case_tables() if request.param == "awkward" else {})
    )


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
