"""Detect benchmark contamination in training texts.

Each task builds an FM-index for every shard it scans and searches it for all benchmark n-grams. The corpus is neither
shuffled nor copied. The benchmark is split into words once and written to the shared folder in size-bounded blocks,
which the tasks load one at a time to query each index.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.llm.columns import array_sum, evaluate_once, null_to_empty
from pricecrate.llm.fm_index import NO_SYMBOL, FMIndex
from pricecrate.llm.shards import SHARD_BYTES, split_into_shards, with_shard_results
from pricecrate.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    covered,
    counts_to_offsets,
    per_text,
    expand_ranges,
)
from pricecrate.session import new_scratch_folder
from pricecrate.sources.files import open_location
from pricecrate.sources.filesystem import Folder

_SPANS_SCHEMA = "array<struct<first_word: bigint, n_words: bigint, start_byte: bigint, end_byte: bigint>>"
_BLOCK_SCHEMA = "item_ids array<string>, word_counts array<bigint>, vocabulary array<binary>, word_ids binary"
_WORD_ID_DTYPE = np.dtype("<i4")
_TEXT_END, _FIRST_WORD = 1, 2


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    text_col: str = "text",
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag every word that is part of an n-gram of ``window`` words shared with a benchmark item.

    ``benchmark_df`` has ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII characters, with
    A to Z lowercased. An item shorter than ``window`` is a single n-gram; an item with no words matches nothing.

    Adds ``n_words``, the merged ``spans`` of flagged words (``first_word``, ``n_words``, ``start_byte``,
    ``end_byte``), their total word count ``n_hit``, the distinct matching ``item_ids`` (sorted strings, ``''`` for a
    null id), and ``contaminated``, which is true if at least one word and ``min_hit_percent`` of all words are flagged.

    A null or empty text has no words and is never contaminated, nor is any text if the benchmark is empty. Duplicate
    rows get identical results. A task's memory use is up to 30 times the size of its longest text or of
    ``block_bytes``, the benchmark block size, which does not affect the results.
    """
    mark_spans = partial(
        _mark_contaminated_spans,
        _write_benchmark_blocks(benchmark_df, block_bytes),
        window,
    )
    scanned_df = with_shard_results(
        documents_df,
        [text_col],
        f"spans {_SPANS_SCHEMA}, n_words bigint, item_ids array<string>",
        mark_spans,
    )
    scanned_df = scanned_df.withColumn(
        "item_ids", F.sort_array(F.array_distinct("item_ids"))
    )

    hits = F.col("n_hit")
    return scanned_df.withColumn("n_hit", array_sum(F.col("spans.n_words"))).withColumn(
        "contaminated", (hits > 0) & (100 * hits >= min_hit_percent * F.col("n_words"))
    )


def remove_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Remove the spans reported by ``find_contamination`` from a text. Nulls are preserved."""
    starts = F.array_prepend(F.col(spans_col).end_byte, 0)
    ends = F.array_append(F.col(spans_col).start_byte, F.octet_length(text_col))

    def concat_clean_parts(content: Column) -> Column:
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.when(content.isNotNull(), F.array_join(parts, ""))

    return evaluate_once(F.col(text_col).cast("binary"), concat_clean_parts)


def _write_benchmark_blocks(benchmark_df: DataFrame, block_bytes: int) -> str:
    """Write one file per block of items to a new folder and return its path. Word ids are local to each block."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (
            batch[shard]
            for batch in batches
            for shard in split_into_shards(batch["text"], block_bytes)
        ):
            words = Words(items["text"], ASCII_NON_ALPHANUMERIC, lower=True)
            arrays = (
                items["item_id"],
                pa.array(words.counts),
                words.vocabulary.cast(pa.binary()),
            )
            columns = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
            ]
            word_ids = pa.array([words.ids.astype(_WORD_ID_DTYPE).tobytes()])
            yield pa.record_batch(
                [*columns, word_ids],
                ["item_ids", "word_counts", "vocabulary", "word_ids"],
            )

    items_df = benchmark_df.select(
        null_to_empty(F.col("item_id").cast("string")), "text"
    ).toDF("item_id", "text")
    folder = Folder(
        benchmark_df.sparkSession,
        new_scratch_folder(benchmark_df.sparkSession, "benchmark"),
    ).path
    items_df.hint("rebalance").mapInArrow(encode_blocks, _BLOCK_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(folder)
    return folder


def _read_blocks(folder: str) -> Iterator["_Items"]:
    filesystem, path = open_location(folder)
    for file in filesystem.get_file_info(FileSelector(path)):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=filesystem) as parquet_file:
                yield from map(_Items, parquet_file.iter_batches(1, use_threads=False))


def _mark_contaminated_spans(folder: str, window: int, texts: pa.Array) -> tuple:
    """Return the merged spans, word count and matching item ids for each text in a shard."""
    words = Words(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    # Append a sentinel to each text so that neither n-grams nor merged spans cross text boundaries.
    symbols = np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _TEXT_END)
    index = FMIndex(symbols)
    text_starts = counts_to_offsets(words.counts + 1)

    is_hit = np.zeros(len(symbols), bool)
    text_indices = [np.empty(0, np.int64)]
    item_ids = [pa.array([], pa.string())]
    for items in _read_blocks(folder):
        item_indices, (first_rows, end_rows, lengths) = items.search(
            index, words.vocabulary, window
        )
        # Identical n-grams map to the same index rows, so deduplicate them and locate each only once.
        _, unique_indices, inverse_indices = np.unique(
            first_rows << 32 | lengths, return_index=True, return_inverse=True
        )
        ngram_ids, rows = expand_ranges(
            first_rows[unique_indices], end_rows[unique_indices]
        )
        starts = index.locate(rows)
        is_hit |= covered(
            starts, starts + lengths[unique_indices][ngram_ids], len(symbols)
        )

        ngram_ids, matched_texts = _distinct_pairs(
            ngram_ids, np.searchsorted(text_starts, starts, "right") - 1
        )
        item_ngram_ids, item_indices = _distinct_pairs(inverse_indices, item_indices)
        text_rows, item_rows = expand_ranges(
            np.searchsorted(item_ngram_ids, ngram_ids),
            np.searchsorted(item_ngram_ids, ngram_ids, "right"),
        )
        matched_texts, matched_items = _distinct_pairs(
            matched_texts[text_rows], item_indices[item_rows]
        )
        text_indices.append(matched_texts)
        item_ids.append(items.item_ids.take(matched_items))

    order = np.argsort(text_indices := np.concatenate(text_indices))
    item_ids_by_text = per_text(
        pa.concat_arrays(item_ids).take(order), text_indices[order], len(texts)
    )
    return _hits_to_spans(words, is_hit, text_starts), words.counts, item_ids_by_text


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 2**32)


class _Items:
    """A stored block of benchmark items."""

    def __init__(self, block: pa.RecordBatch):
        self.item_ids, counts, self._vocabulary = (
            block.column(i).flatten() for i in range(3)
        )
        self._offsets = counts_to_offsets(counts.to_numpy())
        self._word_ids = np.frombuffer(block["word_ids"][0].as_buffer(), _WORD_ID_DTYPE)

    def search(
        self, index: FMIndex, vocabulary: pa.Array, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and the (first row, end row, length) of each n-gram found in an indexed shard."""
        block_word_ids = (
            pc.index_in(vocabulary, self._vocabulary.cast(vocabulary.type))
            .fill_null(-1)
            .to_numpy()
        )
        word_id_to_symbol = np.zeros(len(self._vocabulary) + 1, np.int32)
        word_id_to_symbol[block_word_ids] = np.arange(len(block_word_ids)) + _FIRST_WORD
        symbols = word_id_to_symbol[self._word_ids]

        item_starts = self._offsets[:-1]
        item_ends = self._offsets[1:]
        ngram_sizes = np.minimum(item_ends - item_starts, window)
        item_indices, starts = expand_ranges(
            item_starts, item_ends - ngram_sizes + (ngram_sizes > 0)
        )
        unknown_prefix_sums = counts_to_offsets(symbols == 0)
        is_candidate = (
            unknown_prefix_sums[starts]
            == unknown_prefix_sums[starts + ngram_sizes[item_indices]]
        )
        item_indices = item_indices[is_candidate]
        starts = starts[is_candidate]

        word_offsets = np.arange(window)
        lengths = ngram_sizes[item_indices]
        ngrams = np.where(
            word_offsets < lengths[:, None],
            symbols.take(starts[:, None] + word_offsets, mode="clip"),
            NO_SYMBOL,
        )
        ranges = np.stack([*index.search(ngrams), lengths])
        has_match = ranges[0] < ranges[1]
        return item_indices[has_match], ranges[:, has_match]


def _hits_to_spans(
    words: Words, is_hit: np.ndarray, text_starts: np.ndarray
) -> pa.ListArray:
    """Convert runs of flagged symbols to per-text spans with word and byte offsets."""
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [
            starts - text_starts[text_indices],
            ends - starts,
            words.starts[starts - text_indices] - words.text_offsets[text_indices],
            words.ends[ends - 1 - text_indices] - words.text_offsets[text_indices],
        ],
        ["first_word", "n_words", "start_byte", "end_byte"],
    )
    return per_text(spans, text_indices, len(words.counts))
