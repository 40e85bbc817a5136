"""Data quality audits for listings: incorrect discounts, off-topic search results and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import (
    PRODUCT_KEY,
    get_listings,
    get_priced_listings,
    read_archive,
)
from pricecrate.functions.amounts import amount
from pricecrate.functions.text import distinct_words
from pricecrate.functions.times import utc_day
from pricecrate.operators.columns import compute_once, filter_not_null
from pricecrate.operators.joins import lookup
from pricecrate.operators.medians import exact_median
from pricecrate.session import staged
from pricecrate.sites import is_site_in, get_retailers_with_column


def discount_audit(spark: SparkSession, data_dir: str, tolerance: int = 1) -> DataFrame:
    """Check each advertised discount against list price minus price, in percent or rupees as advertised."""
    archive = read_archive(spark, data_dir).filter(
        is_site_in(get_retailers_with_column("list_price"))
    )
    listings = get_listings(archive, "list_price", "offer").withColumn(
        "list_price", amount(F.col("list_price_text"))
    )
    stated = F.col("stated")
    actual = F.col("actual")
    saving = F.col("list_price") - F.col("price")
    offer_kind = (
        F.when(stated.isNull(), "none")
        .when(F.col("offer_text").contains("%"), "percent")
        .otherwise("rupees")
    )
    actual_discount = F.when(
        F.col("offer_kind") == "percent", saving * 100 / F.col("list_price")
    ).otherwise(saving)
    verdict = (
        F.when(stated.isNull(), "unstated")
        .when(stated - actual > tolerance, "overstated")
        .when(actual - stated > tolerance, "understated")
        .otherwise("ok")
    )
    return (
        filter_not_null(listings, "price", "list_price")
        .withColumn("stated", amount(F.col("offer_text")))
        .withColumn("offer_kind", offer_kind)
        .withColumn("actual", actual_discount.cast("decimal(18,2)"))
        .select(
            "run_id",
            "row_pos",
            "site",
            "title",
            "offer_kind",
            "stated",
            "actual",
            verdict.alias("verdict"),
        )
    )


def off_topic_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count off-topic listings per retailer and search term, and report the most frequent off-topic title.

    A listing is off-topic if its title is missing a word of the search term.
    """
    title_counts = (
        get_listings(read_archive(spark, data_dir))
        .groupBy("site", "term", "title")
        .count()
    )
    is_missing_word = (
        F.size(
            F.array_except(
                distinct_words(F.col("term")), distinct_words(F.col("title"))
            )
        )
        > 0
    )
    is_off_topic = F.col("is_off")
    count = F.col("count")
    off_topic_count = F.sum(F.when(is_off_topic, count).otherwise(0))
    return (
        compute_once(title_counts, {"is_off": is_missing_word})
        .groupBy("site", "term")
        .agg(
            F.sum(count).alias("listings"),
            off_topic_count.alias("off_topic"),
            (off_topic_count / F.sum(count)).alias("off_topic_share"),
            F.min(F.when(is_off_topic, F.struct(-count, "title")))["title"].alias(
                "top_off_topic_title"
            ),
        )
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 3, min_listings: int = 3
) -> DataFrame:
    """Find prices more than ``factor`` times above or below their product's quarterly median."""
    quarter = F.trunc(utc_day(F.col("scraped_at")), "quarter").alias("quarter")
    keys = [*PRODUCT_KEY, "quarter"]
    priced_listings = get_priced_listings(read_archive(spark, data_dir))
    prices = staged(
        priced_listings.select("run_id", "row_pos", *PRODUCT_KEY, "price", quarter)
    )
    medians = exact_median(prices, keys, "price").filter(
        F.col("row_count") >= min_listings
    )
    price, median = F.col("price"), F.col("median")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    with_medians = lookup(prices, medians, keys, "left").withColumn(
        "median_price", median.cast("double")
    )
    outliers = filter_not_null(
        with_medians.withColumn("direction", direction), "direction"
    )
    return outliers.drop("quarter", "median", "row_count")
