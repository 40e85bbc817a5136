"""Tests for FM-index search and for detecting and removing contaminated spans."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricecrate.llm.decontamination import find_contamination, remove_spans
from pricecrate.llm.fm_index import NO_SYMBOL, FMIndex, suffix_array
from pricecrate.llm.queries import contamination_report
from pricecrate.llm.statements import CONTAMINATION_SQL
from tests.llm.corpora import (
    digest,
    create_documents_df,
    split_normalized_words,
    generate_text,
)
from tests.support.compare import assert_rows_equal

sequences = st.lists(st.integers(1, 5), min_size=1, max_size=300)


def create_items_df(spark, items):
    return create_documents_df(spark, items).toDF("item_id", "text")


@settings(deadline=None)
@given(sequences)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(sequences, st.data())
def test_fm_index_locates_all_occurrences(symbols, hypothesis_data):
    pattern = hypothesis_data.draw(
        st.lists(st.sampled_from(symbols), min_size=1, max_size=4)
    )
    index = FMIndex(np.array(symbols))
    (range_start,), (range_end,) = index.search(np.array([[*pattern, NO_SYMBOL]]))
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(range_start, range_end))) == expected


def test_report_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        contamination_report(spark, corpus.folder), corpus.sql(CONTAMINATION_SQL)
    )


def test_merges_spans_within_document_and_across_benchmark_blocks(spark):
    documents = create_documents_df(
        spark, ["Ä: red FOX, jumps! Then é over; it", "red", "fox", None]
    )
    items = create_items_df(
        spark,
        [
            (9, "red fox"),
            (10, "fox jumps"),
            (10, "fox jumps"),
            (None, "é over"),
            (3, None),
        ],
    )
    for block_bytes in (1, 1000):
        result = find_contamination(documents, items, block_bytes=block_bytes)
        assert_rows_equal(
            result.select("doc_id", "spans", "item_ids", remove_spans()),
            [
                (0, [(1, 3, 4, 18), (5, 2, 25, 32)], ["", "10", "9"], "Ä: ! Then ; it"),
                (1, [], [], "red"),
                (2, [], [], "fox"),
                (3, [], [], None),
            ],
        )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text("item", 13)
    documents = create_documents_df(
        spark, [f"{item}{' filler' * count}" for count in (247, 248)]
    )
    result = find_contamination(documents, create_items_df(spark, [item]))
    assert_rows_equal(
        result.select("n_words", "n_hit", "contaminated"),
        [(260, 13, True), (261, 13, False)],
    )


def test_report_matches_naive_search(spark, corpus):
    item_ids_by_ngram, expected = defaultdict(set), []
    for item_id, text in corpus.rows("benchmark", "item_id", "text"):
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in corpus.texts.items():
        words, matched_positions, matched_item_ids = (
            split_normalized_words(text),
            set(),
            set(),
        )
        for start, end in (
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                matched_positions.update(range(start, end))
                matched_item_ids |= item_ids
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                digest(",".join(sorted(matched_item_ids))),
                is_contaminated,
            )
        )
    assert_rows_equal(contamination_report(spark, corpus.folder), expected)


def test_scans_corpus_once_for_multiple_benchmark_blocks(spark):
    shared_prefix = generate_text("instruction", 13)
    items = create_items_df(
        spark, [f"{shared_prefix} {generate_text(seed, 20)}" for seed in range(300)]
    )
    result = find_contamination(
        create_documents_df(spark, [generate_text(7, 20), shared_prefix, "none"]),
        items,
        block_bytes=2000,
    )
    assert_rows_equal(
        result.selectExpr("doc_id", "n_hit", "size(item_ids)"),
        [(0, 20, 1), (1, 13, 300), (2, 0, 0)],
    )
    assert (
        not result.inputFiles()
        and result._jdf.queryExecution().executedPlan().toString().count("ArrowEval")
        == 1
    )
