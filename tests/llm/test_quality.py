"""Tests that quality metrics match the reference and compression-ratio bands separate prose from low-quality text."""

from base64 import b64encode
from collections import Counter
from random import Random

import zstandard
from pyspark.sql import functions as F

from pricecrate.llm.quality import (
    PROSE_COMPRESSION_BANDS,
    fails_base_rules,
    evaluate_quality,
)
from pricecrate.llm.queries import quality_report
from tests.llm.corpora import create_documents_df, generate_text, split_on_whitespace
from tests.support.compare import assert_rows_equal, rows


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_reference(spark, corpus):
    report_df = quality_report(spark, corpus.folder)
    assert_rows_equal(
        report_df.select(report_df.columns[:7]),
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in corpus.texts.items()
        ],
    )
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_compression_bands_keep_all_documents_labelled_good(spark, given):
    good_doc_ids = {
        doc_id
        for doc_id, quality in given.rows("labels", "doc_id", "quality")
        if quality
    }
    rejected_rows = rows(
        quality_report(spark, given.folder)
        .filter("NOT base_failed AND NOT kept")
        .select("doc_id")
    )
    assert good_doc_ids and not good_doc_ids.intersection(
        doc_id for (doc_id,) in rejected_rows
    )


def test_compression_bands_reject_low_quality_text_missed_by_base_rules(spark):
    # Synthetic low-quality text: Base64-encoded random bytes, and log entries that differ only in a counter.
    noise = " ".join(
        b64encode(Random(seed).randbytes(57)).decode() for seed in range(60)
    )
    log = " ".join(f"{'-' * 60}entry-{index}" for index in range(70))
    cases = {
        generate_text(1, 25): None,
        generate_text(2, 30_000): None,
        f"{generate_text(3, 2000)} {noise}": None,
        log: "repetitive",
        noise: "incompressible",
        f"{log} {noise}": "odd_chunks",
        generate_text(4, 19): "too_short",
        f"{generate_text(5, 10)} " * 3: "repeated_words",
    }
    assert_rows_equal(
        evaluate_quality(create_documents_df(spark, cases)).select("text", "rejection"),
        cases.items(),
    )


def test_filter_decisions_match_reference_compression(spark, corpus):
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress

    def is_prose(content):
        bands = [
            band for band in PROSE_COMPRESSION_BANDS if band.from_bytes <= len(content)
        ]
        return (
            not bands
            or bands[-1].lowest
            <= len(compress(content)) / len(content)
            <= bands[-1].highest
        )

    def passes_compression_filter(content):
        starts = {
            min(start, len(content) - 1024)
            for start in range(0, len(content), 1024)
            if len(content) >= 1024
        }
        return is_prose(content) and 2 * sum(
            is_prose(content[start : start + 1024]) for start in starts
        ) >= len(starts)

    expected = [
        (
            doc_id,
            not reference_quality_metrics(text)[-1]
            and passes_compression_filter(text.encode()),
        )
        for doc_id, text in corpus.texts.items()
    ]
    assert_rows_equal(
        quality_report(spark, corpus.folder).select("doc_id", "kept"), expected
    )


def test_base_rules_expression_matches_reference(spark, corpus):
    boundary_cases = [
        f"{generate_text(1, 9)} {generate_text(2, filler_len)} {generate_text(1, 9)}"
        for filler_len in range(1, 50)
    ]
    texts = [
        *corpus.texts.values(),
        *boundary_cases,
        *(f"{'ha ' * 12}{generate_text(3, n)}" for n in range(40)),
        None,
    ]
    result_df = create_documents_df(spark, texts).select(
        "doc_id", fails_base_rules(F.col("text"))
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, reference_quality_metrics(text or "")[-1])
            for doc_id, text in enumerate(texts)
        ],
    )
