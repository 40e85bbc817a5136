"""Tests that licence scans detect all base phrases and slightly modified notices."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricecrate.llm.licence_templates import LICENCE_NOTICES, Template
from pricecrate.llm.licences import scan_licences
from pricecrate.llm.queries import licence_report
from pricecrate.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import create_documents_df, split_normalized_words, generate_text
from tests.support.compare import assert_rows_equal, rows

LICENCE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

token_lists = st.lists(st.integers(0, 2), max_size=12)


@settings(deadline=None, max_examples=300)
@given(st.lists(token_lists, max_size=4), token_lists)
def test_matching_statistics_match_naive_search(sequences, tokens):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(tokens), 1):
        expected_matches = {
            (sequence_index, sequence_end): size
            for sequence_index, sequence in enumerate(sequences)
            for sequence_end in range(1, len(sequence) + 1)
            for size in range(1, min(sequence_end, end) + 1)
            if sequence[sequence_end - size : sequence_end] == tokens[end - size : end]
        }
        assert length == max(expected_matches.values(), default=0)
        assert automaton.matches(state, length, 1) == expected_matches


def test_base_phrases_match_naive_search(spark, corpus):
    expected = []
    for doc_id, text in corpus.texts.items():
        words = split_normalized_words(text)
        windows = (
            (start, " ".join(words[start : start + 3]) + " ")
            for start in range(len(words))
        )
        matches = {
            start: LICENCE_PHRASES[phrase]
            for start, window in windows
            for phrase in LICENCE_PHRASES
            if window.startswith(f"{phrase} ")
        }
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(matches, default=None),
                max(matches, default=None),
                labels,
            )
        )
    report = licence_report(spark, corpus.folder)
    assert_rows_equal(report.drop("labels", "score"), expected)
    for base_labels, labels, score in rows(
        report.select("base_labels", "labels", "score")
    ):
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )


def test_distinguishes_similar_notices_in_code_comments(spark):
    comments = [
        notice.wording.upper().replace("\n", "\n * ") for notice in LICENCE_NOTICES
    ]
    documents = create_documents_df(
        spark,
        [
            f"{generate_text(1, 50)} /* {comment} */ {generate_text(2, 50)}"
            for comment in comments
        ],
    )
    result = scan_licences(documents, LICENCE_NOTICES).select(
        "doc_id", "labels", "score"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, [notice.label], 1.0)
            for doc_id, notice in enumerate(LICENCE_NOTICES)
        ],
    )


@pytest.mark.parametrize(
    ("text", "findings", "score"),
    [
        ("x a b c d e x x g h i j", [(1, 11, 0.9)], 0.9),
        ("a b c d e f g h i j a b c d e f g h", [(0, 10, 1.0), (10, 8, 0.8)], 1.0),
        ("a b c d e x x x x f g h i j", [], 0.5),
        ("f g h i j a b c d e", [], 0.5),
        ("a b c x e f g x i j", [], 0.0),
    ],
    ids=["changed", "twice", "far apart", "out of order", "short matches"],
)
def test_long_matches_are_chained_in_order(spark, text, findings, score):
    result = scan_licences(
        create_documents_df(spark, [text]),
        [Template("ten", "a b c d e f g h i j", 70)],
        max_gap=3,
    )
    assert_rows_equal(
        result.select("findings", "score"),
        [([(0, "ten", *finding) for finding in findings], score)],
    )
