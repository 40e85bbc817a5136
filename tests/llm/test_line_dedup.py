"""Tests for line deduplication, which keeps a repeated line only in the first document containing it."""

import pytest
from pyspark.sql import functions as F

from pricecrate.llm import line_dedup
from pricecrate.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from pricecrate.llm.queries import repeated_line_report
from pricecrate.llm.statements import REPEATED_LINES_SQL
from pricecrate.session import staged
from tests.llm.corpora import ascii_lower, digest, create_documents_df
from tests.support.compare import assert_rows_equal


def test_report_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        repeated_line_report(spark, corpus.folder), corpus.sql(REPEATED_LINES_SQL)
    )


def test_normalizes_line_keys_and_handles_null_and_duplicate_ids(spark):
    cases = [
        (
            1,
            "0123456789\n0123456789\n012345678",
            "0123456789\n0123456789\n012345678",
            3,
            0,
        ),
        (2, " 0123456789\r\n012345678\nSecond Line", "012345678\nSecond Line", 3, 1),
        (2, "second line\n0123456789", "second line", 2, 1),
        (3, "SECOND LINE", "", 1, 1),
        (3, "SECOND LINE", "", 1, 1),
        (None, "only without id\nsecond line", "only without id", 2, 1),
        (4, None, None, 1, 0),
    ]
    deduplicated = drop_repeated_lines(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    assert_rows_equal(deduplicated, [(case[0], *case[2:]) for case in cases])


def test_stores_only_bitmap_words_with_dropped_lines(spark):
    lines = [
        "a shared line" if index in (0, 63, 200) else f"line number {index}"
        for index in range(300)
    ]
    bitmaps = build_keep_bitmaps(
        create_documents_df(spark, ["a shared line", "\n".join(lines)])
    )
    assert_rows_equal(
        bitmaps.drop("text_hash"), [(1, [(0, 2**63 - 2), (3, ~(1 << 8))])]
    )


def test_line_shared_by_all_documents_is_kept_once(spark):
    documents = create_documents_df(
        spark, [f"a line in all of them\nown line {doc_id}" for doc_id in range(20_000)]
    )
    deduplicated = drop_repeated_lines(documents.repartition(7))
    assert_rows_equal(
        deduplicated.groupBy("n_dropped").agg({"doc_id": "max"}), [(0, 0), (1, 19_999)]
    )


@pytest.mark.parametrize(
    ("max_filtered", "shuffled"), [(199, range(199, 330)), (198, [2000])]
)
def test_documents_without_bitmap_skip_join_within_filter_limit(
    spark, monkeypatch, max_filtered, shuffled
):
    texts = [
        f"own line {doc_id}" + "\na shared line" * (doc_id % 10 == 0)
        for doc_id in range(2000)
    ]
    documents = create_documents_df(spark, texts)
    join_row_counts = []
    original_lookup = line_dedup.lookup
    monkeypatch.setattr(
        line_dedup,
        "lookup",
        lambda df, *args: join_row_counts.append(df.count())
        or original_lookup(df, *args),
    )

    # Stored bitmaps also apply to a copy with a different ID type and column names that collide with the filter's.
    documents_copy = documents.withColumns(
        {"doc_id": F.col("doc_id").cast("int"), "_word": F.lit(1), "_bits": F.lit(2)}
    )
    deduplicated = apply_bitmaps(
        documents_copy, staged(build_keep_bitmaps(documents)), max_filtered=max_filtered
    )
    expected = [
        (0, texts[0], 1, 2),
        *((doc_id, f"own line {doc_id}", 1, 2) for doc_id in range(1, 2000)),
    ]
    assert_rows_equal(deduplicated.select(documents_copy.columns), expected)
    assert len(join_row_counts) == 1 and join_row_counts[0] in shuffled


def test_report_matches_reference_implementation(spark, corpus):
    first_doc_id_by_key, expected = {}, []
    for doc_id, text in sorted(corpus.texts.items()):
        keyed_lines = [
            (ascii_lower(line.strip(" \t\n\x0b\x0c\r")), line)
            for line in text.split("\n")
        ]
        retained_lines = [
            line
            for key, line in keyed_lines
            if len(key) < 10 or first_doc_id_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(keyed_lines),
                len(keyed_lines) - len(retained_lines),
                digest("\n".join(retained_lines)),
            )
        )
    assert_rows_equal(repeated_line_report(spark, corpus.folder), expected)
