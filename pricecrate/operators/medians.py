"""Exact medians from value counts. Only a group's distinct values are brought into one task, never all its rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecrate.functions.times import add_duration, time_slot
from pricecrate.operators.joins import lookup
from pricecrate.operators.ordered import with_running_aggregate
from pricecrate.session import staged


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's ``median`` and ``row_count``. Suits low-cardinality values, such as a product's prices."""
    return _average_median_rows(
        _select_median_rows(df.groupBy(*keys, value).count(), keys, value), keys, value
    )


def median_from_counts(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's ``median`` and ``row_count`` from values with a ``count``. Negative counts are retractions.

    Each value is expected in only a few rows, so counts are summed in the ranking window to avoid an extra shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    total = F.sum("count").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_first = F.row_number().over(window) == F.rank().over(window)
    summed = counts.select(*keys, value, total.alias("count"), is_first.alias("_first"))
    net_counts = summed.filter(F.col("_first") & (F.col("count") > 0)).drop("_first")
    return _average_median_rows(
        _select_median_rows(net_counts, keys, value), keys, value
    )


def trailing_value_counts(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    lookback: timedelta,
) -> DataFrame:
    """For each row of ``queries``, count each value among its key's events in the trailing ``lookback`` window.

    The window includes its start and excludes the query time. ``events`` must have a positive ``count``, which is added
    to the value's running total at the event time and subtracted ``lookback`` later. Queries read that total, so each
    is joined only to the distinct values in its window, regardless of how many events the window contains.
    """
    series_keys = [*keys, value]
    timestamp = F.col(time_col)
    delta = F.col("_change")
    increment = (timestamp, F.col("count"))
    decrement = (add_duration(timestamp, lookback), -F.col("count"))
    delta_structs = (
        F.struct(change_time.alias(time_col), count.alias("_change"))
        for change_time, count in (increment, decrement)
    )
    deltas = events.select(*series_keys, F.inline(F.array(*delta_structs)))

    # Slots are one lookback long: an event added in a slot is active to its end, and one expiring in it from its start.
    slot = time_slot(timestamp, lookback)
    active_bounds = deltas.groupBy(*series_keys, slot.alias("_slot")).agg(
        F.min(F.when(delta > 0, timestamp)).alias("_enters"),
        F.max(F.when(delta < 0, timestamp)).alias("_leaves"),
    )
    joined = lookup(queries.withColumn("_slot", slot), active_bounds, [*keys, "_slot"])
    probes = joined.filter(
        (timestamp > F.col("_enters")) | (timestamp <= F.col("_leaves"))
    ).select(*queries.columns, value)
    timeline = staged(probes.unionByName(deltas, allowMissingColumns=True))
    totals = with_running_aggregate(
        timeline,
        series_keys,
        slot,
        [timestamp, delta.isNotNull()],
        F.sum,
        delta,
        "count",
    )
    return totals.filter(delta.isNull() & (F.col("count") > 0)).drop("_change")


def banded_median(
    counts: DataFrame, keys: Sequence[str], value: str, band: Column
) -> DataFrame:
    """Compute each group's ``median`` and ``row_count`` from high-cardinality values, each with its ``count``.

    ``band`` bins the values into ranges and must be non-decreasing in ``value``. The counts per band
    identify the one or two bands that contain the median, and only their values are sorted.
    """
    banded = counts.withColumn("_band", band)
    median_bands = _select_median_rows(
        banded.groupBy(*keys, "_band").agg(F.sum("count").alias("count")), keys, "_band"
    )
    candidates = lookup(banded, median_bands.drop("count"), [*keys, "_band"])
    median_rows = _select_median_rows(
        candidates,
        [*keys, "_band"],
        value,
        below=F.col("_below"),
        total=F.col("row_count"),
    )
    return _average_median_rows(median_rows, keys, value)


def _select_median_rows(
    counts: DataFrame,
    keys: Sequence[str],
    order_by: str,
    below: Column | int = 0,
    total: Column | None = None,
) -> DataFrame:
    """Select the one or two rows per group whose cumulative counts cover the middle ranks."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    group_total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative_count = below + F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = counts.withColumns(
        {
            "_below": cumulative_count - F.col("count"),
            "row_count": group_total if total is None else total,
        }
    )
    return ranked.filter(
        F.col("row_count").between(
            2 * F.col("_below"), 2 * (F.col("_below") + F.col("count"))
        )
    )


def _average_median_rows(
    median_rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    return median_rows.groupBy(*keys).agg(
        F.avg(value).alias("median"), F.max("row_count").alias("row_count")
    )
