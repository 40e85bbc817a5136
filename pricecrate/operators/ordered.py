"""Order-dependent operations per key that avoid shuffling all rows of a key into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecrate.session import staged

Order = Sequence[Column | str]

_POSITIONS_PER_BLOCK_BITS = 12


def position_block(position: str) -> Column:
    """Return a block id for ``with_running_aggregate`` that groups 4,096 consecutive positions."""
    return F.shiftright(position, _POSITIONS_PER_BLOCK_BITS)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each key. Partial aggregation deduplicates within each task before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Order,
    agg_func: Callable[[str], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running sum, minimum or maximum of ``value`` within each key, excluding the current row.

    ``block`` splits a key's rows into contiguous ranges and must be non-decreasing along ``order_by``. Each block
    is pre-aggregated to one value, and only these values are combined in a single task. The aggregate of all
    earlier blocks is then prepended to each block as a seed row, and a per-block window computes the result.
    """
    with_blocks = df.withColumns({"_block": block, "_value": value})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        with_blocks.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(preceding_blocks), "_seed": F.lit(True)}
        )
        .filter(F.col("_value").isNotNull())
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.desc("_seed"), *order_by
    )
    return (
        with_blocks.unionByName(seeds, allowMissingColumns=True)
        .withColumn(
            name,
            agg_func("_value").over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(F.col("_seed").isNull())
        .drop("_block", "_value", "_seed")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], block: Column, order_by: Order, name: str
) -> DataFrame:
    """Add a zero-based row number within each key. See ``with_running_aggregate`` for ``block``."""
    counted = with_running_aggregate(
        df, keys, block, order_by, F.sum, F.lit(1).cast("bigint"), name
    )
    return counted.withColumn(name, F.coalesce(name, F.lit(0)))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order_by`` and ``values``; null for a key's first row."""
    return with_running_aggregate(
        df, keys, block, order_by, F.max, F.struct(*order_by, *values), "previous"
    )


def with_row_number_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within a few very large keys, when ``order_by`` has no natural blocks.

    Range partitioning distributes the rows evenly. The result is staged because its boundaries are sampled and
    would change on recomputation. Offsets are then accumulated from one count per key and partition. They are
    staged too, so that Spark knows how small they are and joins them without shuffling the rows again.
    """
    partitioned = staged(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_part")
    join_key = F.struct(*keys, "_part").alias("_span")
    offsets = staged(
        partitioned.groupBy(*keys, "_part")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            join_key,
            (F.sum("_rows").over(cumulative_window) - 1 - F.col("_last")).alias(
                "_shift"
            ),
        )
    )
    with_offsets = partitioned.select("*", join_key).join(offsets, "_span", "left")
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def with_part_number(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    size: int,
    name: str,
    bundle: Column | None = None,
) -> DataFrame:
    """Split each key's rows into parts of ``size`` rows and add the zero-based part number.

    ``order_by`` must be unique within a key; see ``with_running_aggregate`` for ``block``. Per-block counts determine
    the part of most rows. Only blocks that cross a part boundary are sorted, using just their ``order_by`` columns.
    This yields a small lookup table of ranges for all rows beyond the first part, which is joined back to the rows.

    When blocks are small, ``bundle`` keeps that table compact. Each of its values must cover a bounded number of whole
    blocks; blocks in the same bundle and part are merged into one range.
    """
    grouping_exprs = {"_block": block, "_bundle": block if bundle is None else bundle}
    with_blocks = df.withColumns(
        {
            col_name: F.struct(*keys, expr.alias("_within"))
            for col_name, expr in grouping_exprs.items()
        }
    )
    with_blocks = with_blocks.withColumn("_place", F.struct(*order_by))
    start = F.col("_end") - F.col("count")
    end = F.col("_end")
    sort_key = F.col("_place")
    cumulative_window = Window.partitionBy(
        *(F.col("_block")[key] for key in keys)
    ).orderBy("_block")
    counts = (
        with_blocks.groupBy("_bundle", "_block")
        .count()
        .withColumn("_end", F.sum("count").over(cumulative_window))
    )
    blocks = staged(counts.filter(end > size))

    def get_part_number(position: Column) -> Column:
        return F.call_function("div", position, F.lit(size)).cast("int").alias(name)

    crosses_boundary = get_part_number(start) != get_part_number(end - 1)
    # Stage the boundary blocks separately, so Spark knows how few they are and can join without shuffling all rows.
    boundary_blocks = staged(blocks.filter(crosses_boundary))
    position = (
        start + F.row_number().over(Window.partitionBy("_block").orderBy(sort_key)) - 1
    )
    boundary_rows = (
        with_blocks.drop("_bundle")
        .join(boundary_blocks, "_block")
        .select("_bundle", "_block", sort_key, get_part_number(position))
    )
    row_ranges = boundary_rows.groupBy("_bundle", "_block", name).agg(
        F.min(sort_key).alias("_from"), F.max(sort_key).alias("_to")
    )
    row_ranges = row_ranges.withColumn("_last", F.col("_block")).withColumnRenamed(
        "_block", "_first"
    )
    unsplit_blocks = blocks.filter(~crosses_boundary).groupBy(
        "_bundle", get_part_number(start)
    )
    block_ranges = unsplit_blocks.agg(
        F.min("_block").alias("_first"), F.max("_block").alias("_last")
    )
    ranges = staged(
        row_ranges.unionByName(
            block_ranges, allowMissingColumns=True
        ).withColumnRenamed("_bundle", "_of")
    )

    in_block_range = (F.col("_bundle") == F.col("_of")) & F.col("_block").between(
        F.col("_first"), F.col("_last")
    )
    join_condition = in_block_range & (
        F.col("_from").isNull() | sort_key.between(F.col("_from"), F.col("_to"))
    )
    return with_blocks.join(ranges, join_condition, "left").select(
        *df.columns, F.zeroifnull(name).alias(name)
    )
