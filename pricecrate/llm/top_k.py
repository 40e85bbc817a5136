"""Exact top-k inner product search using a bit-sliced index.

The index is a table with one row per segment of a few thousand vectors; it can be persisted and reused. A search
distributes index segments and query blocks across a grid of tasks. Each task holds a bounded subset of the
queries in memory, streams its segments against them, and emits only ``k`` rows per query.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecrate.llm.bit_slices import Matches, Segment
from pricecrate.operators.columns import filter_not_null
from pricecrate.operators.joins import lookup
from pricecrate.session import get_shuffle_partitions, staged

SEGMENT_CELLS = 2**19
TASK_BYTES = 16 * 2**20

_QUERY_BLOCK_CELLS = 2**14
_SEGMENT_COLUMNS = ("ids", "minimums", "slices")
_QUERY_POSITION_COLUMNS = ("origin", "serial", "position")
_RESULT_COLUMNS = [*_QUERY_POSITION_COLUMNS, "query_id", "vec_id", "score"]
# If the squared norms of two vectors are below this limit, their inner product fits in 64 bits.
_MAX_SQUARED_NORM = 9e18


def quantise_vector(vector: Column | str, scale: float) -> Column:
    """Quantise each component ``x`` to the integer ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large (three billion
    after scaling) that a score could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm < _MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


def build_index(
    df: DataFrame,
    vector: Column | str,
    vec_id: str = "vec_id",
    segment_cells: int = SEGMENT_CELLS,
) -> DataFrame:
    """Index vectors produced by ``quantise_vector``, without a shuffle.

    A segment holds at most ``segment_cells`` components, or a single longer vector. Ids must be integers. Rows with
    a null id or vector are dropped, and duplicate rows are all indexed. Empty input gives an empty index.
    """
    vectors = df.select(F.col(vec_id).cast("bigint"), vector).toDF("vec_id", "vector")
    schema = (
        ", ".join(f"{name} binary" for name in _SEGMENT_COLUMNS)
        + ", n_bytes bigint, serial bigint"
    )
    segments = filter_not_null(vectors, "vec_id", "vector").mapInArrow(
        partial(_build_segments, segment_cells), schema
    )
    return segments.withColumn("origin", F.spark_partition_id())


def get_indexed_ids(index: DataFrame) -> DataFrame:
    """Return the ``vec_id`` of every indexed vector without reading the bit slices."""
    return index.select("ids").mapInArrow(_ids, "vec_id bigint")


def build_incremental_segments(
    index: DataFrame, df: DataFrame, vector: Column | str, vec_id: str = "vec_id"
) -> DataFrame:
    """Build the segments to append to a stored ``index`` for the new ids in ``df``. Existing ids are not updated.

    Round-robin task assignment continues after the stored segments, so many small appends don't skew one task.
    """
    vectors = df.select(F.col(vec_id).cast("bigint"), vector).toDF("vec_id", "vector")
    new_segments = build_index(
        lookup(vectors, get_indexed_ids(index).distinct(), ["vec_id"], "left_anti"),
        "vector",
    )
    return new_segments.withColumn("origin", F.col("origin") + index.count())


def search_index(
    index: DataFrame,
    queries: DataFrame,
    vector: Column | str,
    k: int,
    query_id: str = "vec_id",
    skip_own: bool = True,
    summed_slices: int = 6,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. A query with fewer than ``k`` candidates returns them all, so an empty
    index or query set gives no rows. Vectors of different lengths are zero-padded. Queries with a null id or vector
    are dropped. Duplicate queries are answered separately, and duplicate indexed vectors are ranked separately.

    Args:
        index: A materialised result of ``build_index``; it is read twice.
        vector: The vector column of ``queries``, as produced by ``quantise_vector``.
        skip_own: Whether to exclude candidates that have the same id as the query.
        summed_slices: Number of most significant bits per component used in the bitmap sums. Fewer bits make the
            sums cheaper but leave more boundary rows to score. Does not affect results.
        task_bytes: Approximate limit per task on index bytes and, separately, query bytes. Does not affect results.
    """
    if min(k, summed_slices) < 1:
        raise ValueError(
            f"k and summed_slices must be at least 1, not {k} and {summed_slices}"
        )
    # Queries often make up only a few rows of each file, so rebalance them to get full blocks.
    query_vectors = (
        queries.select(query_id, vector).toDF("vec_id", "vector").hint("rebalance")
    )
    query_blocks = staged(
        build_index(query_vectors, "vector", segment_cells=_QUERY_BLOCK_CELLS)
    )
    target_tasks = get_shuffle_partitions(index.sparkSession)
    grid_cols = _choose_partition_count(index, task_bytes, wanted=target_tasks)
    grid_rows = _choose_partition_count(
        query_blocks, task_bytes, wanted=target_tasks // grid_cols
    )

    slot = F.col("origin") + F.col("serial")
    index_tasks = F.sequence(
        slot % grid_cols, F.lit(grid_cols * grid_rows - 1), F.lit(grid_cols)
    )
    query_tasks = F.sequence(
        slot % grid_rows * grid_cols, slot % grid_rows * grid_cols + grid_cols - 1
    )
    replicated = query_blocks.select(
        "*", F.lit(True).alias("asks"), F.explode(query_tasks).alias("task")
    ).unionByName(
        index.select(
            *query_blocks.columns,
            F.lit(False).alias("asks"),
            F.explode(index_tasks).alias("task"),
        )
    )
    partitioned = replicated.repartitionById(
        grid_cols * grid_rows, F.col("task").cast("int")
    ).sortWithinPartitions(F.desc("asks"))
    schema = ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
    candidates = partitioned.mapInArrow(
        partial(_search_partition, k, skip_own, summed_slices), schema
    )

    rank = F.row_number().over(
        Window.partitionBy(*_QUERY_POSITION_COLUMNS).orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _choose_partition_count(segments: DataFrame, task_bytes: int, wanted: int) -> int:
    """Return enough partitions to keep each within ``task_bytes`` and the cluster busy, at most one per segment."""
    num_segments, total_bytes = segments.agg(
        F.count("*"), F.zeroifnull(F.sum("n_bytes"))
    ).first()
    return max(min(max(ceil(total_bytes / task_bytes), wanted), num_segments), 1)


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packed_ids in (packed_ids for batch in batches for packed_ids in batch["ids"]):
        yield pa.record_batch([np.frombuffer(packed_ids.as_py(), "<i8")], ["vec_id"])


def _build_segments(
    max_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for serial, batch in enumerate(_rebatch_by_cells(batches, max_cells)):
        lengths = batch["vector"].value_lengths().to_numpy()
        values = np.zeros((len(batch), max(lengths.max(), 1)), np.int64)
        values[np.arange(values.shape[1]) < lengths[:, None]] = (
            batch["vector"].flatten().to_numpy()
        )
        buffers = Segment.of_rows(batch["vec_id"].to_numpy(), values).to_bytes()
        yield pa.RecordBatch.from_pylist(
            [buffers | {"n_bytes": sum(map(len, buffers.values())), "serial": serial}]
        )


def _rebatch_by_cells(
    batches: Iterator[pa.RecordBatch], max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch, padded to its longest vector, has at most ``max_cells`` cells or one row."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        while len(rows):
            widths = np.maximum.accumulate(
                np.maximum(rows["vector"].value_lengths().to_numpy(), 1)
            )
            batch_size = max(
                np.count_nonzero(widths * np.arange(1, len(rows) + 1) <= max_cells), 1
            )
            if batch_size == len(rows):
                pending = [rows]
                break
            yield rows[:batch_size]
            rows = rows[batch_size:]
    yield from pending


def _search_partition(
    k: int, skip_own: bool, summed_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition's index segments for each of its query blocks. The query blocks must be sorted first."""
    query_blocks, top_matches = {}, {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        buffers = [row[name] for name in _SEGMENT_COLUMNS]
        if row["asks"]:
            query_blocks[row["origin"], row["serial"]] = buffers
            continue
        segment = Segment.from_bytes(*buffers)
        for key, block_buffers in query_blocks.items():
            block = Segment.from_bytes(*block_buffers)
            hits = segment.search(
                block.values, block.ids if skip_own else None, k, summed_slices
            )
            top_matches[key] = (
                Matches.joined([top_matches[key], hits]).best(k)
                if key in top_matches
                else hits
            )
    for key, matches in top_matches.items():
        query_ids = Segment.from_bytes(*query_blocks[key]).ids[matches.queries]
        columns = [
            *(np.full(len(query_ids), key_part) for key_part in key),
            matches.queries,
            query_ids,
            *matches[1:],
        ]
        yield pa.record_batch(columns, _RESULT_COLUMNS)
