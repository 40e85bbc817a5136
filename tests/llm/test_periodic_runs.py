"""Tests for suffix-array periodic run detection against a brute-force search over all periods."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricecrate.llm import tandems
from pricecrate.llm.periodic_runs import find_periodic_runs
from pricecrate.llm.queries import periodic_run_report
from tests.llm.corpora import (
    digest,
    create_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import assert_rows_equal


def reference_periodic_runs(words, min_words):
    symbols = np.unique(np.array(words, object), return_inverse=True)[1].astype(
        np.int32
    )
    min_period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        matches = symbols[period:] == symbols[:-period]
        if np.count_nonzero(matches) >= period:
            spans = np.flatnonzero(
                np.diff(matches, prepend=False, append=False)
            ).reshape(-1, 2) + [0, period]
            for start, end in spans[
                np.diff(spans)[:, 0] >= max(min_words, 2 * period)
            ].tolist():
                min_period_by_span.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_digests(words):
    runs = reference_periodic_runs(words, 12)
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        digest(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        digest(
            " ".join(
                word for index, word in enumerate(words) if index not in dropped_indices
            )
        ),
        len(words),
        len(dropped_indices),
    )


def runs_of(symbols):
    return list(
        map(tuple, tandems.find_maximal_runs(np.array([*symbols, 0])).T.tolist())
    )


def test_report_matches_reference(spark, corpus):
    expected = [
        (doc_id, *reference_digests(split_on_whitespace(text)))
        for doc_id, text in corpus.texts.items()
    ]
    assert_rows_equal(periodic_run_report(spark, corpus.folder), expected)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), max_size=7), st.integers(1, 4)),
        max_size=6,
    ),
    st.integers(1, 3),
)
def test_finds_all_runs_in_short_sequences(patterns, copies):
    symbols = [
        symbol for pattern, repeats in patterns for symbol in pattern * repeats
    ] * copies
    assert runs_of(symbols) == reference_periodic_runs(symbols, 0)


@pytest.mark.parametrize("at_once", [16, 2**20])
def test_finds_dense_runs_in_fibonacci_word(monkeypatch, at_once):
    monkeypatch.setattr(tandems, "_AT_ONCE", at_once)
    previous_word, word = [1], [1, 2]
    while len(word) < 2000:
        previous_word, word = word, word + previous_word
    assert (
        runs_of(word) == reference_periodic_runs(word, 0) and len(runs_of(word)) > 1900
    )


def test_collapsing_preserves_whitespace_and_document_boundaries(spark):
    cases = {
        " Start:\tgo on\ngo on\ngo  end\n": ([(1, 5, 2)], " Start:\tgo on  end\n"),
        "a a a a b a a a a b": ([(0, 4, 1), (0, 10, 5), (5, 4, 1)], "a b"),
        "é é é é ": ([(0, 4, 1)], "é "),
        "a a A a": ([], "a a A a"),
        "a a a": ([], "a a a"),
        " \n": ([], " \n"),
        "": ([], ""),
        None: ([], None),
    }
    runs_df = find_periodic_runs(
        create_documents_df(
            spark, [(0, text) for text in cases for _ in range(2)]
        ).coalesce(1),
        min_words=4,
    )
    assert_rows_equal(
        runs_df.select("text", "runs", "collapsed"),
        [(text, *expected) for text, expected in cases.items()] * 2,
    )


def test_handles_very_long_runs_and_periods(spark):
    passage = f"first {generate_text(1, 99_999)} "
    runs_df = find_periodic_runs(
        create_documents_df(spark, ["ha " * 500_000 + "ho", passage * 3 + "end"])
    )
    expected = [
        ([(0, 500_000, 1)], "ha ho"),
        ([(0, 300_000, 100_000)], passage + "end"),
    ]
    assert_rows_equal(runs_df.select("runs", "collapsed"), expected)
