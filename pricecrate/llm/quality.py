"""Quality rules based on word statistics and compression ratio bands.

Repetitive text compresses much better than prose, and encoded or random data much worse. Short texts
compress poorly regardless of content, so the thresholds depend on length. Fixed-size chunks are checked too,
because a text that is half padding and half noise has a normal overall ratio.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.llm.columns import array_sum, evaluate_once, null_to_empty
from pricecrate.llm.shards import with_shard_results
from pricecrate.llm.words import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    Words,
    covered,
    segment_sums,
)

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_COMPRESSION_LEVEL = 3

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_bytes bigint, compression_ratio double, chunk_ratios array<double>
"""


class CompressionBand(NamedTuple):
    """Expected compression ratio range (compressed / original size) for prose of at least ``from_bytes`` bytes."""

    from_bytes: int
    lowest: float
    highest: float


# The lower bounds allow for scripts with two or three bytes per character. Base64 stays above 0.75.
PROSE_COMPRESSION_BANDS = (
    CompressionBand(64, 0.40, 1.25),
    CompressionBand(256, 0.28, 1.00),
    CompressionBand(512, 0.23, 0.90),
    CompressionBand(1024, 0.19, 0.75),
    CompressionBand(4096, 0.15, 0.68),
    CompressionBand(16384, 0.12, 0.62),
    CompressionBand(65536, 0.10, 0.58),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``. Texts shorter than the first band skip the compression checks."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: Sequence[CompressionBand] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 50


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics for each full text, its ``rejection`` reason (null if it passes) and a ``kept`` flag.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in windows that occur more than once), ``n_bytes``, ``compression_ratio`` and
    ``chunk_ratios``. ``base_failed`` flags texts with too few words or too many repeated words.

    A null or empty text has zero counts and a null ratio, and is rejected as ``too_short``. Rows are processed
    independently, without a shuffle, so duplicate rows get identical results and empty input produces empty output.
    A task needs up to 30 times the size of its longest text in memory.
    """
    metrics_df = with_shard_results(
        documents, [text], _METRICS_SCHEMA, partial(_compute_metrics, rules)
    )
    is_short = F.col("n_words") < rules.min_words
    exceeds_repeat_limit = 100 * F.col(
        "n_repeat_words"
    ) > rules.max_repeat_percent * F.col("n_words")

    band = _compression_bounds(rules.bands, F.col("n_bytes"))
    chunk_band = _compression_bounds(rules.bands, F.lit(rules.chunk_bytes))
    outlier_chunks = F.filter(
        "chunk_ratios",
        lambda ratio: ~ratio.between(chunk_band.lowest, chunk_band.highest),
    )
    rejection = (
        F.when(is_short, "too_short")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(F.col("compression_ratio") < band.lowest, "repetitive")
        .when(F.col("compression_ratio") > band.highest, "incompressible")
        .when(
            100 * F.size(outlier_chunks)
            > rules.max_odd_chunk_percent * F.size("chunk_ratios"),
            "odd_chunks",
        )
    )
    return metrics_df.withColumns(
        {
            "base_failed": is_short | exceeds_repeat_limit,
            "rejection": rejection,
            "kept": rejection.isNull(),
        }
    )


def fails_base_rules(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Compute ``base_failed`` as a native expression, for texts shortened by a job that runs no Python on executors."""
    window_size = rules.repeat_window

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(window_size)
                ),
            )
        )

    def count_repeated_words(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            )

        return evaluate_once(
            F.sort_array(F.filter(windows, is_duplicate)["start"]), count_covered_words
        )

    def fails_rules(word_hashes: Column) -> Column:
        def exceeds_repeat_limit(window_hashes: Column) -> Column:
            windows = F.sort_array(
                F.transform(
                    window_hashes,
                    lambda value, i: F.struct(value.alias("hash"), i.alias("start")),
                )
            )
            limit = rules.max_repeat_percent * F.size(word_hashes).cast("bigint")
            n_duplicates = F.size(window_hashes) - F.size(
                F.array_distinct(window_hashes)
            )
            # Check a cheap upper bound first: few texts have enough duplicate windows to need the exact count.
            return (200 * window_size * n_duplicates.cast("bigint") > limit) & (
                100 * evaluate_once(windows, count_repeated_words) > limit
            )

        placeholders = F.array_repeat(F.lit(0), F.size(word_hashes) - window_size + 1)
        window_hashes = F.transform(
            placeholders,
            lambda _, i: F.xxhash64(F.slice(word_hashes, i + 1, window_size)),
        )
        return (F.size(word_hashes) < rules.min_words) | evaluate_once(
            window_hashes, exceeds_repeat_limit
        )

    words = F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)
    return evaluate_once(F.transform(words, lambda word: F.xxhash64(word)), fails_rules)


def _compression_bounds(bands: Sequence[CompressionBand], n_bytes: Column) -> Column:
    """Return the ``lowest`` and ``highest`` ratio allowed for a text of ``n_bytes``, or null below the first band."""
    bounds = F.lit(None).cast("struct<lowest: double, highest: double>")
    for band in sorted(bands):
        band_bounds = F.struct(
            F.lit(float(band.lowest)).alias("lowest"),
            F.lit(float(band.highest)).alias("highest"),
        )
        bounds = F.when(n_bytes >= band.from_bytes, band_bounds).otherwise(bounds)
    return bounds


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> tuple:
    words = Words(texts, WHITE_SPACE)
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, write_content_size=False)

    def compression_ratio(content: bytes) -> float | None:
        return len(compressor.compress(content)) / len(content) if content else None

    return (
        words.counts,
        segment_sums(words.ends - words.starts, words.offsets)
        - words.count_bytes(_UTF8_CONTINUATIONS),
        words.count_bytes(_SYMBOLS),
        [_count_duplicate_lines(content) for content in contents],
        _count_repeated_words(words, rules.repeat_window),
        [len(content) for content in contents],
        [compression_ratio(content) for content in contents],
        [
            [
                compression_ratio(chunk)
                for chunk in _split_into_chunks(content, rules.chunk_bytes)
            ]
            for content in contents
        ],
    )


def _split_into_chunks(content: bytes, size: int) -> list[bytes]:
    """Split a text into chunks of exactly ``size`` bytes; the last may overlap. Shorter texts yield no chunks."""
    if len(content) < size:
        return []
    return [
        content[start : start + size] for start in range(0, len(content) - size, size)
    ] + [content[-size:]]


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= window_size)
    per_text_hashes = (
        words.window_hashes(window_size)
        + words.owners.astype(np.uint64) * GOLDEN_RATIO_64
    )
    window_ids = pc.dictionary_encode(per_text_hashes[starts]).indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return segment_sums(
        covered(repeated_starts, repeated_starts + window_size, len(words)),
        words.offsets,
    )
