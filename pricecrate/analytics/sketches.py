"""Approximate aggregations using fixed-size sketches, which each task builds on its partition in a single pass."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import (
    get_unit_priced_listings,
    get_listings,
    read_archive,
)
from pricecrate.functions.times import utc_day
from pricecrate.session import resolve_output_folder
from pricecrate.sources.table import save

# 2^14 hashes per sketch: exact up to that many products, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def approx_distinct_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each retailer's distinct product count, per month and overall.

    Writes one theta sketch per site and month to ``range_sketches``. The overall counts come from the
    union of the stored sketches, and any other set of months can be rolled up the same way.
    """
    month = F.substring_index(utc_day(F.col("scraped_at")).cast("string"), "-", 2)
    monthly_df = save(
        get_listings(read_archive(spark, data_dir))
        .groupBy("site", month.alias("period"))
        .agg(
            F.count("*").alias("listings"),
            F.theta_sketch_agg(F.concat_ws("\n", "title", "pack"), _SKETCH_BITS).alias(
                "sketch"
            ),
        ),
        f"{resolve_output_folder(spark, out_dir)}/range_sketches",
    )
    overall_df = monthly_df.groupBy("site", F.lit("all").alias("period")).agg(
        F.sum("listings").alias("listings"),
        F.theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"),
    )
    return (
        monthly_df.unionByName(overall_df)
        .withColumn("products", F.theta_sketch_estimate("sketch"))
        .drop("sketch")
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p10, p50 and p90 price per kilogram for each term and retailer."""
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "price_per_kg", list(percentiles.values()), math.ceil(1 / rank_error)
    )
    return (
        get_unit_priced_listings(read_archive(spark, data_dir))
        .groupBy("term", "site")
        .agg(
            F.count("*").alias("listings"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def frequent_titles(df: DataFrame, share: float) -> DataFrame:
    """Return the titles that appear in at least ``share`` of a site's rows.

    The result is approximate, but never includes a title with a frequency below ``share / 2``. The count error
    of Spark's frequent-items sketch is at most ``3.5 * row_count / max_items_tracked``, and the sketch is sized
    to keep that within a tenth of ``share``.
    """
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(35 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("title"), F.lit(k), F.lit(max_items_tracked)
    )
    per_site_df = df.groupBy("site").agg(
        top_k.alias("top"), F.count("*").alias("site_listings")
    )
    title_counts_df = per_site_df.select(
        "site", F.inline("top").alias("title", "listings"), "site_listings"
    )
    return title_counts_df.filter(
        F.col("listings") >= F.col("site_listings") * 0.75 * share
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the titles that make up at least ``share`` of a retailer's results, such as sponsored products."""
    return frequent_titles(get_listings(read_archive(spark, data_dir)), share)
