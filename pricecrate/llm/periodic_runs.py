"""Detect periodic runs (consecutively repeated word sequences), typical of looping generators and broken scrapers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecrate.llm.shards import with_shard_results
from pricecrate.llm.tandems import find_maximal_runs
from pricecrate.llm.words import (
    WHITE_SPACE,
    Words,
    covered,
    counts_to_offsets,
    per_text,
    segment_sums,
)

_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,"
    " n_dropped bigint, collapsed binary"
)
# Small shards keep the suffix arrays in the CPU cache.
_SHARD_BYTES = 2**19


def find_periodic_runs(
    documents: DataFrame, min_words: int = 12, text: str = "text"
) -> DataFrame:
    """Add each text's ``n_words``, its ``runs``, and the ``collapsed`` text with ``n_dropped`` repeated words removed.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least
    ``min_words`` words that is at least twice as long as its smallest ``period``. Runs may overlap or be nested;
    they are sorted by ``start`` (a zero-based word index) and period, and include their ``length``. A word is
    dropped, along with its preceding whitespace, if it falls after the first period of any run.

    Null, empty and blank texts have no words or runs and are left unchanged. Periods of any length are detected,
    which costs a task about 200 bytes per word of its longest text. Rows are processed independently, without a
    shuffle, so duplicate rows get identical results and empty input produces empty output.
    """
    runs_df = with_shard_results(
        documents,
        [text],
        _SCHEMA,
        lambda texts: _analyze_runs(texts, min_words),
        _SHARD_BYTES,
    )
    return runs_df.withColumn(
        "collapsed", F.coalesce(F.col("collapsed").cast("string"), F.col(text))
    )


def _analyze_runs(texts: pa.Array, min_words: int) -> tuple:
    words = Words(texts, WHITE_SPACE)
    # Give each text its own alphabet and sentinel, so that duplicate texts have no common prefix.
    word_symbols = (
        pa.array(words.owners * len(words.vocabulary) + words.ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    symbols = np.insert(
        word_symbols + len(texts), words.offsets[1:], np.arange(len(texts))[::-1]
    )
    runs = find_maximal_runs(symbols)
    positions, lengths, periods = runs[:, runs[1] >= min_words]

    text_indices = (
        np.searchsorted(counts_to_offsets(words.counts + 1), positions, "right") - 1
    )
    starts = positions - text_indices
    is_dropped = covered(starts + periods, starts + lengths, len(words))
    relative_starts = starts - words.offsets[text_indices]
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    collapsed = [None] * len(texts)
    for text_index in np.unique(text_indices):
        collapsed[text_index] = _remove_dropped_words(words, text_index, is_dropped)
    return (
        words.counts,
        per_text(run_structs, text_indices, len(texts)),
        segment_sums(is_dropped, words.offsets),
        collapsed,
    )


def _remove_dropped_words(
    words: Words, text_index: int, is_dropped: np.ndarray
) -> bytes:
    """Return one text of the shard with its dropped words removed. The first word of a text is never dropped."""
    first_word, end_word = words.offsets[text_index : text_index + 2]
    transitions = first_word + np.flatnonzero(
        np.diff(is_dropped[first_word:end_word], append=False)
    )
    boundaries = [
        words.text_offsets[text_index],
        *words.ends[transitions].tolist(),
        words.text_offsets[text_index + 1] - 1,
    ]
    return b"".join(
        words.data[start:stop]
        for start, stop in zip(boundaries[0::2], boundaries[1::2], strict=True)
    )
