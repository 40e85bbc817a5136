"""Pack examples into training sequences under simultaneous limits on tokens, segments and loss tokens.

Examples are tokenized in the scan task, hash-partitioned into pools of bounded size, and packed one pool at a time
with ``dot_product_packing``.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecrate.llm.bin_packing import SequenceLimits, Piece, dot_product_packing
from pricecrate.llm.columns import array_sum, null_to_empty, unused_name
from pricecrate.llm.shards import cache_per_worker, split_by_size
from pricecrate.llm.token_ids import Encoder
from pricecrate.llm.words import counts_to_offsets
from pricecrate.operators.joins import broadcast_if_small
from pricecrate.session import staged

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "start bigint, length bigint, loss_tokens bigint, loss_spans array<array<bigint>>"
)
_MEMBER_COLUMNS = ["offset", "doc_id", "start", "loss_spans", "ids"]
_POOL_BITS = 28
_SEQUENCES_PER_FILLED_POOL = 128
# Each shard is looked up against all cached words, so a larger shard size than the default amortizes that cost.
_SHARD_BYTES = 4 * 2**20


def example_part(text: Column | str, bears_loss: Column | bool) -> Column:
    """Build the struct for one text part of an example. Null text is treated as empty."""
    return F.struct(
        F.make_valid_utf8(null_to_empty(text)).alias("text"),
        F.lit(bears_loss).alias("bears_loss"),
    )


def tokenize_and_split(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    parts: Column | None = None,
) -> DataFrame:
    """Tokenize each example, splitting it into pieces only where it would exceed a limit on its own.

    An example consists of the token ids of ``prompt`` (excluded from the loss), followed by those of ``text`` and
    ``eos_id``. Pass an array of ``parts`` to use it instead of prompt and text; the EOS token then counts toward the
    loss if the last part does. Every row yields at least one piece, regardless of its id or text. A task needs up to
    30 times the size of its longest example in memory.

    Each piece has ``doc_id``, ``start`` (its token offset in the example), ``length``, ``loss_tokens``, ``loss_spans``
    (start/end pairs relative to the example), ``doc_tokens`` and ``ids`` (little-endian uint32 values).
    No shuffle is required.
    """
    get_encoder = cache_per_worker(
        examples.sparkSession, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    if parts is None:
        parts = (
            F.array(example_part(prompt, False), example_part(text, True))
            if prompt
            else F.array(example_part(text, True))
        )
    parts_df = examples.select(doc_id, F.coalesce(parts, F.array())).toDF(
        "doc_id", "parts"
    )
    sized_df = parts_df.withColumn(
        "n_bytes",
        array_sum(F.transform("parts", lambda part: F.octet_length(part.text))),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in split_by_size(batch["n_bytes"].to_numpy(), _SHARD_BYTES):
                yield _tokenize_batch(batch[shard], get_encoder(), eos_id, limits)

    added_fields = StructType.fromDDL(f"{_PIECE_SCHEMA}, doc_tokens bigint, ids binary")
    return sized_df.mapInArrow(
        tokenize_batches, StructType([parts_df.schema["doc_id"], *added_fields])
    )


def assign_to_sequences(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
    min_fill: float = 0.0,
) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Pieces are hash-partitioned on ``doc_id`` and ``start`` into pools of about ``pool_size``, which are packed
    independently; only the last sequence of a pool runs short of candidates. Each pool is sorted by ``doc_id`` and
    ``start``, so with unique ids the result is independent of the input partitioning. Duplicate rows are all assigned,
    and are spread across pools even if they share an id. Empty input produces empty output.

    By default pieces are not split further, which suits instruction data. With ``min_fill``, a piece is split whenever
    a sequence would otherwise fall below that fraction of its token limit. Each part becomes a separate piece and keeps
    any extra columns. Pools of short pieces then grow to about 100 sequences, so an underfilled last one matters little.
    """
    pooled_df, row_id_col, pool_col = _assign_pools(pieces, limits, pool_size, min_fill)
    schema = StructType(
        [
            *pooled_df.drop(row_id_col, pool_col).schema,
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    return pooled_df.groupBy(pool_col).applyInArrow(
        lambda table: _pack_pool(table, limits, min_fill, row_id_col, pool_col), schema
    )


def assemble_sequences(
    assigned_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``doc_ids`` and padded ``input_ids``, ``segment_ids`` and ``loss_mask``.

    Segment ids start at 1. Padding has segment id 0 and is excluded from the loss.
    """
    members = F.sort_array(F.collect_list(F.struct(*_MEMBER_COLUMNS)))
    return _pad_sequences(
        assigned_df.groupBy("sequence_id").agg(members.alias("members")), limits, pad_id
    )


def pack_sequences(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
    min_fill: float = 0.0,
    pad_id: int = 0,
) -> DataFrame:
    """Combine ``assign_to_sequences`` and ``assemble_sequences``, shuffling the token ids once instead of twice."""
    pooled_df, row_id_col, pool_col = _assign_pools(pieces, limits, pool_size, min_fill)

    def pack_and_group(table: pa.Table) -> pa.Table:
        packed = _pack_pool(table, limits, min_fill, row_id_col, pool_col)
        sequence_ids, first_indices = np.unique(
            packed["sequence_id"].to_numpy(), return_index=True
        )
        members = packed.select(_MEMBER_COLUMNS).to_struct_array().combine_chunks()
        offsets = np.append(first_indices, len(packed)).astype(np.int32)
        return pa.table(
            {
                "sequence_id": sequence_ids,
                "members": pa.ListArray.from_arrays(offsets, members),
            }
        )

    schema_df = pooled_df.withColumn("offset", F.col("start")).select(
        pool_col, F.array(F.struct(*_MEMBER_COLUMNS))
    )
    schema = schema_df.toDF("sequence_id", "members").schema.toNullable()
    return _pad_sequences(
        pooled_df.groupBy(pool_col).applyInArrow(pack_and_group, schema), limits, pad_id
    )


def _assign_pools(
    pieces: DataFrame, limits: SequenceLimits, pool_size: int, min_fill: float
) -> tuple[DataFrame, str, str]:
    """Add row id and pool columns to the pieces, and return the DataFrame along with the two column names."""
    row_id_col, key_col, count_col, pool_col = map(
        partial(unused_name, pieces), ("_serial", "_key", "_repeats", "_pool")
    )
    # Row ids distinguish duplicate rows. They are materialized so that a retried task assigns the same pools.
    id_columns = {
        row_id_col: F.monotonically_increasing_id(),
        key_col: F.xxhash64("doc_id", "start"),
    }
    staged_df = staged(pieces.drop("sequence_id", "offset").withColumns(id_columns))
    duplicate_keys_df = staged(
        staged_df.groupBy(key_col)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )

    n_pieces, n_tokens = staged_df.agg(
        F.count("*"), F.zeroifnull(F.sum("length"))
    ).first()
    n_pools = n_pieces // pool_size + 1
    if min_fill:
        n_pools = min(
            n_pools, n_tokens // (_SEQUENCES_PER_FILLED_POOL * limits.tokens) + 1
        )
    salted_hash = F.xxhash64(key_col, F.when(F.col(count_col) > 1, F.col(row_id_col)))
    joined_df = staged_df.join(broadcast_if_small(duplicate_keys_df), key_col, "left")
    return (
        joined_df.withColumn(pool_col, F.pmod(salted_hash, F.lit(n_pools))).drop(
            key_col, count_col
        ),
        row_id_col,
        pool_col,
    )


def _pad_sequences(
    grouped_df: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    sequences_df = grouped_df.select(
        "sequence_id", F.col("members.doc_id").alias("doc_ids"), "members"
    )

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in split_by_size(
                np.full(len(batch), limits.tokens * _TOKEN_ID_DTYPE.itemsize),
                _SHARD_BYTES,
            ):
                yield _build_padded_batch(batch[shard], limits.tokens, pad_id)

    added_fields = StructType.fromDDL(
        "input_ids array<int>, segment_ids array<int>, loss_mask array<boolean>"
    )
    return sequences_df.mapInArrow(
        pad_batches, StructType([*sequences_df.drop("members").schema, *added_fields])
    )


def _tokenize_batch(
    examples: pa.RecordBatch, encoder: Encoder, eos_id: int, limits: SequenceLimits
) -> pa.RecordBatch:
    parts = examples["parts"].flatten()
    encoded_parts = zip(
        encoder.encode(parts.field("text")) if len(parts) else (),
        parts.field("bears_loss").to_pylist(),
    )
    id_chunks = []
    pieces = []
    doc_tokens = []
    eos_ids = np.array([eos_id], _TOKEN_ID_DTYPE)
    for row, n_parts in enumerate(examples["parts"].value_lengths().to_pylist()):
        row_parts = [next(encoded_parts) for _ in range(n_parts)]
        spans = []
        n_tokens = 0
        for ids, bears_loss in [*row_parts, (eos_ids, row_parts and row_parts[-1][1])]:
            if bears_loss and len(ids):
                spans.append(
                    (
                        (
                            spans.pop()[0]
                            if spans and spans[-1][1] == n_tokens
                            else n_tokens
                        ),
                        n_tokens + len(ids),
                    )
                )
            id_chunks.append(ids)
            n_tokens += len(ids)
        remainder = Piece(row, 0, n_tokens, spans)
        while remainder.length:
            head, remainder = remainder.split(limits.tokens, limits.loss_tokens)
            pieces.append(head)
            doc_tokens.append(n_tokens)

    columns = _piece_columns(pieces)
    buffers = map(
        pa.py_buffer,
        (
            counts_to_offsets(columns["length"]) * _TOKEN_ID_DTYPE.itemsize,
            np.concatenate(id_chunks, dtype=_TOKEN_ID_DTYPE),
        ),
    )
    ids = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, *buffers]).cast(
        pa.binary()
    )
    doc_ids = examples["doc_id"].take([piece.row for piece in pieces])
    return pa.record_batch(
        {"doc_id": doc_ids, **columns, "doc_tokens": doc_tokens, "ids": ids}
    )


def _piece_columns(pieces: Sequence[Piece]) -> dict:
    return {
        "start": [piece.start for piece in pieces],
        "length": [piece.length for piece in pieces],
        "loss_tokens": [piece.loss_tokens for piece in pieces],
        "loss_spans": pa.array(
            [piece.loss_spans for piece in pieces], pa.list_(pa.list_(pa.int64()))
        ),
    }


def _pack_pool(
    table: pa.Table,
    limits: SequenceLimits,
    min_fill: float,
    row_id_col: str,
    pool_col: str,
) -> pa.Table:
    table = table.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", row_id_col)]
    )
    piece_fields = zip(
        *(table[name].to_pylist() for name in ("start", "length", "loss_spans")),
        strict=True,
    )
    input_pieces = [
        Piece(row, start, start + length, spans)
        for row, (start, length, spans) in enumerate(piece_fields)
    ]
    pieces, sequence_indices, offsets = zip(
        *dot_product_packing(input_pieces, limits, min_fill), strict=True
    )

    packed = table.take([piece.row for piece in pieces])
    columns = {
        name: packed[name]
        for name in packed.column_names
        if name not in (row_id_col, pool_col)
    }
    columns |= _piece_columns(pieces)
    if "ids" in columns and len(pieces) > len(input_pieces):
        columns["ids"] = [
            ids[
                (piece.start - input_pieces[piece.row].start)
                * _TOKEN_ID_DTYPE.itemsize :
            ][: piece.length * _TOKEN_ID_DTYPE.itemsize]
            for ids, piece in zip(packed["ids"].to_pylist(), pieces, strict=True)
        ]
    return pa.table(
        columns
        | {
            "sequence_id": packed[pool_col].to_numpy() << _POOL_BITS | sequence_indices,
            "offset": offsets,
        }
    )


def _build_padded_batch(
    sequences: pa.RecordBatch, sequence_length: int, pad_id: int
) -> pa.RecordBatch:
    input_ids = np.full((len(sequences), sequence_length), pad_id, np.int32)
    segment_ids = np.zeros_like(input_ids)
    loss_mask = np.zeros_like(input_ids, bool)
    for row, members in enumerate(sequences["members"].to_pylist()):
        for segment_id, piece in enumerate(members, 1):
            ids = np.frombuffer(piece["ids"], _TOKEN_ID_DTYPE)
            shift = piece["offset"] - piece["start"]
            target = row, slice(piece["offset"], piece["offset"] + len(ids))
            input_ids[target], segment_ids[target] = ids, segment_id
            for start, end in piece["loss_spans"]:
                loss_mask[row, start + shift : end + shift] = True

    padded = sequences.drop_columns("members")
    offsets = np.arange(len(sequences) + 1, dtype=np.int32) * sequence_length
    for name, values in (
        ("input_ids", input_ids),
        ("segment_ids", segment_ids),
        ("loss_mask", loss_mask),
    ):
        padded = padded.append_column(
            name, pa.ListArray.from_arrays(offsets, values.ravel())
        )
    return padded
