"""Tests that transducer token counts match the tokenizer library regardless of chunk boundaries."""

import json
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricecrate.llm.licence_templates import LICENCE_NOTICES
from pricecrate.llm.queries import TOKENIZER_FILE, read_corpus, token_report
from pricecrate.llm.token_counts import (
    count_tokens,
    count_shard_tokens,
    resolve_tokenizer_path,
)
from pricecrate.llm.transducer import Transducer
from tests.llm.corpora import edge_case_texts, create_documents_df, generate_text
from tests.support.compare import assert_rows_equal

PLAIN_TOKENIZER = "byte_bpe_50k.json"


def reference_token_counts(tokenizer, texts):
    return [
        len(encoding.ids)
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, PLAIN_TOKENIZER])
def assert_counts(request):
    """Return a helper that checks transducer counts against the library. A low capacity forces frequent table resets."""
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    transducer = Transducer(tokenizer_json, capacity=2000)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def assert_counts_match(shard, chunk_bytes):
        assert count_shard_tokens(
            transducer, pa.array(shard), chunk_bytes
        ).tolist() == reference_token_counts(tokenizer, shard)

    return assert_counts_match


def test_report_matches_tokenizer_library(spark, corpus, library_ids):
    counts = {
        doc_id: (len(text.encode()), len(library_ids(text)))
        for doc_id, text in corpus.texts.items()
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in counts.items()
    ]
    assert_rows_equal(token_report(spark, corpus.folder), expected)


def test_counts_match_for_whitespace_preserving_tokenizer(spark, corpus):
    path = resolve_tokenizer_path(PLAIN_TOKENIZER)
    texts = corpus.texts
    expected = zip(
        texts,
        reference_token_counts(Tokenizer.from_file(path), texts.values()),
        strict=True,
    )
    assert_rows_equal(
        count_tokens(read_corpus(spark, corpus.folder), path).select(
            "doc_id", "n_tokens"
        ),
        list(expected),
    )


@settings(deadline=None, max_examples=300)
@given(
    shard=st.lists(edge_case_texts, min_size=1, max_size=6),
    chunk_bytes=st.sampled_from([1, 2, 7, 64]),
)
def test_counts_match_for_any_text_and_chunk_size(assert_counts, shard, chunk_bytes):
    assert_counts(shard, chunk_bytes)


def test_counts_match_for_combinations_of_whitespace_contractions_and_special_tokens(
    assert_counts,
):
    parts = [" ", "\n", "\u00a0", "'", "l", "s", "1", "!", "<|endoftext|>"]
    assert_counts(["".join(combination) for combination in product(parts, repeat=4)], 3)


def test_counts_match_for_pretokens_spanning_many_chunks(assert_counts):
    concatenated_words = "".join(
        filter(str.isalpha, "".join(notice.wording for notice in LICENCE_NOTICES))
    )
    shard = [
        "a" * 5001,
        "!" * 3003,
        "ha" * 2000,
        "😀" * 777,
        "-" * 999 + "x" + "." * 999,
        concatenated_words,
    ]
    assert_counts(
        [*shard, " " * 999 + "x", "\n" * 1001, "\u00a0 " * 500, "0123456789" * 99], 50
    )


def test_counts_all_tokens_in_text_exceeding_shard_size(
    spark, tokenizer_path, library_ids
):
    line = generate_text(1, 300) + "\n"
    repeats = 7 * 2**20 // len(line)
    counts_df = count_tokens(
        create_documents_df(spark, [line * repeats, line]), tokenizer_path
    )
    assert_rows_equal(
        counts_df.select("n_tokens"),
        [(count * len(library_ids(line)),) for count in (repeats, 1)],
    )


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_unsupported_tokenizer_raises(spark, tmp_path, change):
    spec = json.loads(
        Path(resolve_tokenizer_path(PLAIN_TOKENIZER)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(json.dumps(spec | change))
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(create_documents_df(spark, ["text"]), str(tmp_path / "other.json"))
