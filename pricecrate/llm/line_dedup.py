"""Deduplicate lines across documents using only DataFrame operations.

Only line hashes are sorted. The result is one small keep bitmap per document, which can be
persisted and applied to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecrate.llm.columns import array_sum, ascii_lower, null_to_empty, unused_name
from pricecrate.operators.joins import lookup, split_by_bloom_filter
from pricecrate.session import get_shuffle_partitions, staged

# At eight documents per word, this limit caps the Bloom filter at about two million words.
MAX_FILTERED_DOCUMENTS = 2**24

_DOCUMENTS_PER_WORD = 8
_WHITESPACE = " \t\n\x0b\x0c\r"
_WORD_BITS, _ALL_ONES = 64, -1


def build_keep_bitmaps(
    documents: DataFrame,
    min_chars: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a keep ``bitmap`` for each document that has lines to drop.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys of at least
    ``min_chars`` code points are kept only in the lowest-id document that contains them, including any repeats
    within that document. Rows with the same id count as one document, and null ids sort last.

    Bit ``i % 64`` of word ``i // 64`` is set if line ``i`` is kept. The bitmap is compressed by omitting
    all-ones words and is stored as a sorted array of ``(word, bits)``.
    """
    lines = documents.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text")
    ).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.split("text", "\n").alias("lines"),
    )
    key = F.col("key")
    line_hashes = staged(
        lines.select(
            "doc_id", "text_hash", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .filter(F.length(F.left("line", F.lit(min_chars))) == min_chars)
        .withColumn("key", ascii_lower(F.col("line")))
        .select(
            F.xxhash64(key).alias("high"),
            F.xxhash64(F.lit(1), key).alias("low"),
            "doc_id",
            "text_hash",
            "position",
        )
    )

    # Salt to avoid skew from very common lines. The first pass finds each line's first document per salt value
    # (one per shuffle partition), and the second pass compares only those candidates.
    salted = line_hashes.withColumn(
        "salt",
        F.pmod(
            F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(documents.sparkSession))
        ),
    )
    flagged_per_salt = staged(
        _with_first_occurrence_flags(salted, "high", "low", "salt").drop("salt")
    )
    flagged_globally = _with_first_occurrence_flags(
        flagged_per_salt.filter("is_first"), "high", "low"
    )
    duplicates = flagged_per_salt.unionByName(flagged_globally).filter(
        ~F.col("is_first")
    )

    position = F.col("position")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), position % _WORD_BITS
    )
    return (
        duplicates.groupBy(
            "doc_id", "text_hash", (position / _WORD_BITS).cast("int").alias("word")
        )
        .agg(F.bitwise_not(F.bit_or(bit_mask)).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("bitmap"))
    )


def apply_bitmaps(
    documents: DataFrame,
    bitmaps: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    max_filtered: int = MAX_FILTERED_DOCUMENTS,
) -> DataFrame:
    """Filter each text's lines by its keep bitmap, and add ``n_lines`` (before filtering) and ``n_dropped``.

    All rows are preserved, including duplicates. A null or empty text counts as one empty line and is unchanged;
    a text with all lines dropped becomes empty. A bitmap applies only to the exact text it was built from.

    ``bitmaps`` is a materialized result of ``build_keep_bitmaps``. With at most ``max_filtered`` bitmaps, a Bloom
    filter lets texts without a bitmap skip the shuffle, at the cost of a second scan. Above that limit, all
    documents are joined. The result is the same either way.
    """
    join_key_col, bitmap_col, lines_col = (
        unused_name(documents, name) for name in ("_version", "_bitmap", "_lines")
    )
    document_key = F.struct(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")
    )
    keyed_bitmaps = bitmaps.select(
        F.struct("doc_id", "text_hash").alias(join_key_col),
        F.col("bitmap").alias(bitmap_col),
    )

    def join_bitmaps(df: DataFrame) -> DataFrame:
        return lookup(
            df.withColumn(join_key_col, document_key),
            keyed_bitmaps,
            [join_key_col],
            "left",
        ).drop(join_key_col)

    if (bitmap_count := bitmaps.count()) <= max_filtered:
        id_hashes = bitmaps.select(
            F.xxhash64(
                F.col("doc_id").try_cast(documents.select(doc_id).schema[0].dataType)
            )
        )
        candidates, unmatched = split_by_bloom_filter(
            documents,
            F.xxhash64(doc_id),
            id_hashes,
            bitmap_count // _DOCUMENTS_PER_WORD + 1,
        )
        with_bitmaps = join_bitmaps(candidates).union(
            unmatched.withColumn(bitmap_col, F.lit(None))
        )
    else:
        with_bitmaps = join_bitmaps(documents)

    def is_line_kept(_: Column, line_index: Column) -> Column:
        bits = F.coalesce(
            F.get(bitmap_col, (line_index / _WORD_BITS).cast("int")), F.lit(_ALL_ONES)
        )
        return F.bit_get(bits, line_index % _WORD_BITS) == 1

    is_unchanged = F.col(bitmap_col).isNull()
    dropped_count = array_sum(
        F.transform(bitmap_col, lambda bits: _WORD_BITS - F.bit_count(bits))
    )
    return (
        with_bitmaps.withColumns(
            {
                lines_col: F.split(null_to_empty(text), "\n"),
                bitmap_col: _decompress_bitmap(F.col(bitmap_col)),
            }
        )
        .withColumns(
            {
                text: F.when(is_unchanged, F.col(text)).otherwise(
                    F.array_join(F.filter(lines_col, is_line_kept), "\n")
                ),
                "n_lines": F.size(lines_col).cast("bigint"),
                "n_dropped": F.when(is_unchanged, 0).otherwise(dropped_count),
            }
        )
        .drop(join_key_col, bitmap_col, lines_col)
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run ``build_keep_bitmaps`` and ``apply_bitmaps`` in one step. Empty input produces empty output."""
    return apply_bitmaps(
        documents,
        staged(build_keep_bitmaps(documents, min_chars, doc_id, text)),
        doc_id,
        text,
    )


def _with_first_occurrence_flags(line_hashes: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, sort by document and position, and flag the lines of each key's first document."""
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("doc_id"), "position")
    first_doc_id = F.first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return line_hashes.repartitionByRange(*keys).withColumn(
        "is_first", F.col("doc_id").eqNullSafe(first_doc_id)
    )


def _decompress_bitmap(bitmap: Column) -> Column:
    """Expand a sparse bitmap into a dense array, up to its last stored word, so bits can be indexed directly."""

    def fill_preceding_gap(entry: Column, index: Column) -> Column:
        gap_size = entry.word - F.coalesce(F.get(bitmap, index - 1).word + 1, F.lit(0))
        return F.array_append(
            F.array_repeat(F.lit(_ALL_ONES).cast("bigint"), gap_size), entry.bits
        )

    return F.flatten(F.transform(bitmap, fill_preceding_gap))
