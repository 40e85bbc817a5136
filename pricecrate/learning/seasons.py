"""Cluster products by their seasonal price patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import PRODUCT_KEY, get_priced_listings, read_archive
from pricecrate.functions.times import utc_day
from pricecrate.operators.medians import exact_median
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sources.table import save

QUARTERS = ("q1", "q2", "q3", "q4")


def seasonal_profiles(priced_df: DataFrame) -> DataFrame:
    """Compute the median price per quarter, pooled across years, for each product priced in all four quarters.

    ``profile`` holds the mean-centred log medians, which makes it independent of the price level.
    """
    with_quarter_df = priced_df.withColumn(
        "quarter", F.quarter(utc_day(F.col("scraped_at")))
    )
    quarter_cols = (
        F.max(
            F.when(F.col("quarter") == quarter, F.col("median").cast("double"))
        ).alias(name)
        for quarter, name in enumerate(QUARTERS, 1)
    )
    products_df = (
        exact_median(with_quarter_df, [*PRODUCT_KEY, "quarter"], "price")
        .groupBy(*PRODUCT_KEY)
        .agg(*quarter_cols)
        .dropna()
    )
    mean_log_price = sum(F.log(name) for name in QUARTERS) / len(QUARTERS)
    return products_df.withColumn(
        "profile", F.array(*(F.log(name) - mean_log_price for name in QUARTERS))
    )


def with_clusters(profiles_df: DataFrame, clusters: int, seed: int = 0) -> DataFrame:
    """Add a k-means ``cluster`` column. K-means needs two distinct profiles; with fewer, all rows get cluster 0."""
    # Round off floating-point noise so that the same profile at different price levels isn't split across clusters.
    rounded_profile = F.transform("profile", lambda value: F.round(value, 10))
    if len(profiles_df.select(rounded_profile).distinct().take(2)) < 2:
        return profiles_df.withColumn("cluster", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector(rounded_profile))
    model = KMeans(
        k=clusters, predictionCol="cluster", seed=seed, maxIter=100, tol=1e-4
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def cluster_price_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster products whose prices rise at the same time of year. Writes the centroids to ``season_centres``."""
    clustered_df = with_clusters(
        staged(seasonal_profiles(get_priced_listings(read_archive(spark, data_dir)))),
        clusters,
    )
    quarter_means = (
        F.avg(F.col("profile")[i]).alias(name) for i, name in enumerate(QUARTERS)
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("products"), *quarter_means
    )
    save(centroids_df, f"{resolve_output_folder(spark, out_dir)}/season_centres")
    return clustered_df.drop("profile")
