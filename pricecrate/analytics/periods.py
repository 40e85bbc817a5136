"""A compact price history (SCD Type 2): one row per period in which a product's price stayed the same.

Time is split into four-week blocks. Observations are logged by block, and each stored period records its per-block
segments. A batch therefore reads only the observations in the blocks it affects and rewrites only the adjacent
periods, regardless of their length or the age of the product.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecrate.analytics.listings import PRODUCT_KEY
from pricecrate.functions.times import WEEK, to_micros, time_slot
from pricecrate.operators.incremental import MAX_BATCHES, FactLog
from pricecrate.operators.joins import lookup
from pricecrate.operators.ordered import first_per_key
from pricecrate.session import staged
from pricecrate.sources.table import Table

TIME_BLOCK_SIZE = 4 * WEEK
BUCKETS_PER_BLOCK = 2

_PERIOD_COLUMNS = (*PRODUCT_KEY, "valid_from", "valid_to", "price", "observations")


class PriceHistory:
    """Incrementally maintained price periods. Observations may arrive out of order, and merges are idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = BUCKETS_PER_BLOCK
    ):
        self._periods = Table(spark, path)
        self._log = FactLog(
            spark,
            f"{path}_facts",
            ["block", *PRODUCT_KEY],
            PRODUCT_KEY,
            buckets,
            by_leading=True,
        )

    def merge(self, observations: DataFrame) -> None:
        """Merge observations of a product's ``price`` at ``scraped_at``. Timestamp ties keep the lowest price."""
        batch = self._log.append(
            observations.withColumn("block", _time_block_id("scraped_at"))
        )
        affected_keys, facts, _ = self._log.around_last_batch()
        intervals = facts.select(
            *PRODUCT_KEY, "scraped_at", F.lit(None).cast("timestamp"), "price", F.lit(1)
        )
        intervals = intervals.toDF(*_PERIOD_COLUMNS)
        if not self._periods.exists():
            self._periods.append(periods(intervals))
            return

        if self._periods.batch_count() >= MAX_BATCHES:
            self._periods.compact_recent()
        adjacent = self._next_to(batch)
        unaffected = lookup(
            _split_stored_periods(adjacent),
            affected_keys,
            affected_keys.columns,
            "left_anti",
        )
        self._periods.replace(
            periods(intervals.union(unaffected.drop("block"))),
            adjacent.select(*PRODUCT_KEY, "valid_from"),
        )

    def read(self) -> DataFrame:
        """Return all stored periods."""
        return self._periods.read().select(*_PERIOD_COLUMNS)

    def _next_to(self, batch: DataFrame) -> DataFrame:
        """Return the stored periods that overlap each product's block range in ``batch``, plus the next period."""
        start_micros = batch.agg(F.zeroifnull(F.min("block"))).first()[0] * to_micros(
            TIME_BLOCK_SIZE
        )
        is_open = F.col("valid_to").isNull()
        recent = self._periods.read().filter(
            is_open | (F.col("valid_to") >= F.timestamp_micros(F.lit(start_micros)))
        )
        block_ranges = batch.groupBy(*PRODUCT_KEY).agg(
            F.min("block").alias("first"), F.max("block").alias("last")
        )
        candidates = lookup(recent, block_ranges, PRODUCT_KEY).filter(
            is_open | (_time_block_id("valid_to") >= F.col("first"))
        )
        flagged = staged(
            candidates.select(
                *recent.columns,
                (_time_block_id("valid_from") > F.col("last")).alias("follows"),
            )
        )
        # Shuffle only the periods after the range, to pick the first. Overlapping periods are all kept.
        overlaps_range = F.col("follows").eqNullSafe(False)
        next_periods = staged(
            first_per_key(flagged.filter(~overlaps_range), PRODUCT_KEY, ["valid_from"])
        )
        return flagged.filter(overlaps_range).unionByName(next_periods)


def periods(intervals: DataFrame) -> DataFrame:
    """Merge each product's consecutive same-price intervals into periods, with per-block segments in ``pieces``.

    Intervals with the same start are deduplicated to the lowest price. Only a block's first and last interval can
    extend beyond it, so only those are shuffled to a single task per product.
    """
    deduplicated = _deduplicate_intervals(
        intervals.withColumn("part", _time_block_id("valid_from"))
    )
    segments = _merge_adjacent_intervals(deduplicated, part=F.col("part")).drop(
        "pieces"
    )
    is_interior = (F.col("stretch") > 1) & F.col("valid_to").isNotNull()
    return _merge_adjacent_intervals(
        segments, part=F.when(is_interior, F.col("part"))
    ).select(*_PERIOD_COLUMNS, "pieces")


def _time_block_id(timestamp_col: str) -> Column:
    return time_slot(F.col(timestamp_col), TIME_BLOCK_SIZE)


def _split_stored_periods(stored_periods: DataFrame) -> DataFrame:
    """Explode stored periods into their per-block segments.

    ``valid_to`` is kept only for the last segment of the period that ``follows`` the new observations, because
    any other end may change.
    """
    has_final_end = F.col("follows") & (F.col("piece") == F.array_max("pieces"))
    return stored_periods.withColumn("piece", F.explode("pieces")).select(
        *PRODUCT_KEY,
        "piece.valid_from",
        F.when(has_final_end, F.col("valid_to")).alias("valid_to"),
        "price",
        "piece.observations",
        _time_block_id("piece.valid_from").alias("block"),
    )


def _deduplicate_intervals(intervals: DataFrame) -> DataFrame:
    """Keep the lowest-priced interval per product and start time.

    Unlike a ``groupBy``, the window shares its shuffle and sort with the merge that follows.
    """
    window = Window.partitionBy(*PRODUCT_KEY, "part").orderBy(
        "valid_from", F.asc_nulls_last("price")
    )
    is_duplicate = F.lag("valid_from").over(window).eqNullSafe(F.col("valid_from"))
    return (
        intervals.withColumn("repeat", is_duplicate)
        .filter(~F.col("repeat"))
        .drop("repeat")
    )


def _merge_adjacent_intervals(intervals: DataFrame, part: Column) -> DataFrame:
    """Within each product and ``part``, merge each open-ended interval with the next if it has the same price.

    Every merged interval except the last then ends where the next one starts.
    """
    window = Window.partitionBy(*PRODUCT_KEY, "part").orderBy("valid_from")
    continues_previous = (F.col("price") == F.lag("price").over(window)) & F.lag(
        "valid_to"
    ).over(window).isNull()
    ends_at = F.coalesce("valid_to", F.lead("valid_from").over(window))
    return (
        intervals.withColumn("part", part)
        .withColumns(
            {"starts": ~continues_previous.eqNullSafe(True), "valid_to": ends_at}
        )
        .withColumn("stretch", F.count_if("starts").over(window))
        .groupBy(*PRODUCT_KEY, "part", "stretch", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("observations").alias("observations"),
            F.collect_list(F.struct("valid_from", "observations")).alias("pieces"),
        )
    )
