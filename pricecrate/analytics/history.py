"""Track each product's price history. A product is identified by site, title and pack."""

from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import PRODUCT_KEY, get_priced_listings, read_archive
from pricecrate.analytics.periods import BUCKETS_PER_BLOCK, PriceHistory
from pricecrate.functions.times import DAY, time_slot
from pricecrate.operators.ordered import with_previous_row
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sources.table import Table

# A product has at most one observation per run, so three months of its observations fit in one task.
_TIME_BLOCK_SIZE = 91 * DAY


def get_price_observations(priced_listings: DataFrame) -> DataFrame:
    """Return the lowest price for each product and scrape time."""
    return priced_listings.groupBy(*PRODUCT_KEY, "scraped_at").agg(
        F.min("price").alias("price")
    )


def _split_runs_into_batches(
    archive: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split the archive into ``num_batches`` batches by hash of ``run_id``. The batches interleave in time."""
    return (
        archive.filter(F.pmod(F.xxhash64("run_id"), num_batches) == index)
        for index in range(num_batches)
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price change between consecutive observations of a product."""
    old_price = F.col("previous.price")
    new_price = F.col("price")
    observations = get_price_observations(
        get_priced_listings(read_archive(spark, data_dir))
    )
    lagged = with_previous_row(
        observations,
        PRODUCT_KEY,
        time_slot(F.col("scraped_at"), _TIME_BLOCK_SIZE),
        ["scraped_at"],
        ["price"],
    )
    return lagged.filter(new_price != old_price).select(
        *PRODUCT_KEY,
        F.col("scraped_at").alias("changed_at"),
        F.col("previous.scraped_at").alias("previous_at"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        (
            ((new_price - old_price) * 100).cast("double") / old_price.cast("double")
        ).alias("change_pct"),
    )


def _latest_prices(df: DataFrame) -> DataFrame:
    # Order by latest timestamp, then lowest price. Prices are below 10^10, so one decimal can encode
    # both, which avoids the sort that a struct key would need.
    ordering_key = F.col("price") - F.unix_micros("last_seen").cast(
        "decimal(19,0)"
    ) * Decimal(10**10)
    return df.groupBy(*PRODUCT_KEY).agg(
        F.min_by("price", ordering_key).alias("price"),
        F.min("lowest_price").alias("lowest_price"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def merge_current_prices(table: Table, archive_rows: DataFrame) -> None:
    """Upsert archive rows into the current prices table, writing only the affected products.

    Existing and new rows are combined using only min and max, so the merge is idempotent and order-independent.
    """
    scraped_at = F.col("scraped_at")
    observations = get_priced_listings(archive_rows).withColumns(
        {
            "lowest_price": F.col("price"),
            "first_seen": scraped_at,
            "last_seen": scraped_at,
        }
    )
    if not table.exists():
        table.append(_latest_prices(observations))
        return
    batch = staged(_latest_prices(observations))
    existing = table.read().join(batch, list(PRODUCT_KEY), "left_semi")
    table.replace(
        _latest_prices(batch.unionByName(existing)), batch.select(*PRODUCT_KEY)
    )


def upsert_current_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the archive in batches into ``current_prices``, which holds each product's latest and lowest price."""
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/current_prices")
    for batch in _split_runs_into_batches(read_archive(spark, data_dir), batches):
        merge_current_prices(table, batch)
    return table.read()


def price_periods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 2,
    buckets: int = BUCKETS_PER_BLOCK,
) -> DataFrame:
    """Load the archive in batches into the compact history table ``price_periods``.

    A late-arriving run may split an existing period, so the observations are stored alongside the table.
    """
    history = PriceHistory(
        spark, f"{resolve_output_folder(spark, out_dir)}/price_periods", buckets
    )
    for batch in _split_runs_into_batches(read_archive(spark, data_dir), batches):
        history.merge(get_price_observations(get_priced_listings(batch)))
    return history.read()
