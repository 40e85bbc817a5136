"""Month-over-month metrics per retailer: price index and assortment changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecrate.analytics.listings import (
    PRODUCT_KEY,
    get_listings,
    get_priced_listings,
    read_archive,
)
from pricecrate.functions.times import utc_month
from pricecrate.operators.medians import exact_median


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", utc_month(F.col("scraped_at")))


def _lag_by_product(column: str) -> Column:
    return F.lag(column).over(Window.partitionBy(*PRODUCT_KEY).orderBy("month_start"))


def _aggregate_cohorts(product_months: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count products per site, month and cohort, where the cohort is the month they were ``last_seen`` before.

    ``continued`` flags the cohort from the site's previous month. A product has one row per month
    and a site one per pair of months, so the number of months bounds every window partition.
    """
    preceding = (
        Window.partitionBy("site")
        .orderBy(F.unix_date("month_start"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        product_months.withColumn("last_seen", _lag_by_product("month_start"))
        .groupBy("site", "month_start", "last_seen")
        .agg(F.count("*").alias("products"), *extra_aggs)
        .withColumn(
            "continued", F.col("last_seen") == F.max("month_start").over(preceding)
        )
    )


def _count_products_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("products")).otherwise(0))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per retailer, starting at 100.

    Each link is the geometric mean of the ratios of monthly median prices. Only products priced in
    both months are included, so assortment changes don't affect the index.
    """
    listings = _with_month(get_priced_listings(read_archive(spark, data_dir)))
    medians = exact_median(listings, [*PRODUCT_KEY, "month_start"], "price").withColumn(
        "log_price", F.log("median")
    )
    log_changes = medians.withColumn(
        "step", F.col("log_price") - _lag_by_product("log_price")
    )
    is_continued = F.col("continued")
    monthly_changes = (
        _aggregate_cohorts(log_changes, F.avg("step").alias("step"))
        .groupBy("site", "month_start")
        .agg(
            _count_products_if(is_continued).alias("matched"),
            F.zeroifnull(F.max(F.when(is_continued, F.col("step")))).alias("step"),
        )
    )
    log_index = F.sum("step").over(Window.partitionBy("site").orderBy("month_start"))
    return monthly_changes.withColumns(
        {"link": F.exp("step"), "price_index": 100 * F.exp(log_index)}
    ).drop("step")


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products added, retained, relisted after a gap, or removed, per retailer and month."""
    product_months = (
        _with_month(get_listings(read_archive(spark, data_dir)))
        .select(*PRODUCT_KEY, "month_start")
        .distinct()
    )
    monthly_counts = (
        _aggregate_cohorts(product_months)
        .groupBy("site", "month_start")
        .agg(
            F.sum("products").alias("products"),
            _count_products_if(F.col("last_seen").isNull()).alias("added"),
            _count_products_if(F.col("continued")).alias("kept"),
            _count_products_if(~F.col("continued")).alias("returned"),
        )
    )
    previous_count = F.lag("products", default=0).over(
        Window.partitionBy("site").orderBy("month_start")
    )
    return monthly_counts.withColumn("gone", previous_count - F.col("kept"))
