"""Apply vectorized functions to a text column within the scan task, in shards of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricecrate.llm.columns import flatten_struct, unused_name

# Intermediate arrays take up to 30 times as much memory as the text.
SHARD_BYTES = 2 * 2**20


def split_into_shards(
    texts: pa.Array, shard_bytes: int = SHARD_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A slice can exceed ``shard_bytes`` only by less than its last text."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), shard_bytes)


def split_by_size(sizes: np.ndarray, shard_bytes: int) -> Iterator[slice]:
    """Split rows of any type into slices of about ``shard_bytes``, given their ``sizes``.

    Workers are reused, and their allocators would otherwise retain the peak memory of any shard. Unused Arrow memory
    is therefore released after each shard, and that of NumPy and other libraries after the batch.
    """
    shard_ids = (np.cumsum(sizes) - sizes) // shard_bytes
    boundaries = [0, *np.flatnonzero(np.diff(shard_ids)) + 1, len(sizes)]
    for start, end in pairwise(boundaries):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_shard_results(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    schema: str,
    func: Callable[..., Sequence],
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func``, which returns one array per column, to each shard.

    The first of ``input_cols`` must be the text column. No shuffle is required, and only ``input_cols`` leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_shard(*columns: pa.Array) -> pa.StructArray:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(func(*columns), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(result_type)
    def shard_results(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_shard(*batch[shard].flatten())
                for shard in split_into_shards(batch.field(0), shard_bytes)
            ]
        )

    # Mark the UDF as nondeterministic, or Spark would re-evaluate it for each filter on its results.
    nondeterministic_udf = shard_results.asNondeterministic()
    result_col = unused_name(df, "_results")
    return flatten_struct(
        df.withColumn(result_col, nondeterministic_udf(F.struct(*input_cols))),
        result_col,
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for ``factory(*args)`` that builds the object lazily, once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. A worker retains a broadcast
    value across tasks, so the object is cached inside that value.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
