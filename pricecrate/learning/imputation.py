"""Impute missing listing prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import PRODUCT_KEY, get_listings, read_archive
from pricecrate.functions.times import utc_day, utc_month
from pricecrate.operators.joins import lookup
from pricecrate.operators.medians import banded_median, exact_median
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sites import value_by_site, get_retailers
from pricecrate.sources.table import save

_SEASON_KEY = ("term", "month_start")
_SUNDAY = 1
_BANDS_PER_LOG_UNIT = 1024


def _low_cardinality_medians(
    df: DataFrame, keys: Sequence[str], log_value: Column, output_col: str
) -> DataFrame:
    """Compute exact medians for groups within a single product, which have few distinct values."""
    return exact_median(df.withColumn(output_col, log_value), keys, output_col).select(
        *keys, F.col("median").alias(output_col)
    )


def _high_cardinality_medians(
    df: DataFrame, keys: Sequence[str], log_value: Column, output_col: str
) -> DataFrame:
    """Compute exact medians for groups that may span any number of products."""
    counts_df = staged(df.groupBy(*keys, log_value.alias(output_col)).count())
    medians_df = banded_median(
        counts_df, keys, output_col, F.floor(F.col(output_col) * _BANDS_PER_LOG_UNIT)
    )
    return staged(medians_df.select(*keys, F.col("median").alias(output_col)))


def estimate_prices(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add an ``estimate`` column to ``target_df`` using a model fitted on the priced listings in ``train_df``.

    The model is: log price = product level + seasonal effect of the term and month. Both are fitted by
    median polish, since some prices are off by a factor of a hundred. An unseen product falls back to the
    level of its site and term, then of its site, then of all sites.
    """
    month = utc_month(F.col("scraped_at"))
    log_price = F.col("log_price")
    seasonal_effect = F.zeroifnull("season")
    with_month_df = train_df.withColumn("month_start", month)
    monthly_df = staged(
        _low_cardinality_medians(
            with_month_df, [*PRODUCT_KEY, *_SEASON_KEY], F.log("price"), "log_price"
        )
    )

    with_level_df = lookup(
        monthly_df,
        _low_cardinality_medians(monthly_df, PRODUCT_KEY, log_price, "level"),
        PRODUCT_KEY,
    )
    seasons_df = _high_cardinality_medians(
        with_level_df, _SEASON_KEY, log_price - F.col("level"), "season"
    )
    levels_df = _low_cardinality_medians(
        lookup(monthly_df, seasons_df, _SEASON_KEY),
        PRODUCT_KEY,
        log_price - seasonal_effect,
        "level",
    )
    # Emulate a rollup: each monthly median contributes to its (site, term) group, its site and the global group.
    rollup_df = monthly_df.withColumn("depth", F.explode(F.lit([2, 1, 0]))).withColumns(
        {
            name: F.when(F.col("depth") > i, F.col(name))
            for i, name in enumerate(["site", "term"])
        }
    )
    term_levels_df = _high_cardinality_medians(
        rollup_df, ["site", "term"], log_price, "term_level"
    )
    site_levels = dict(
        term_levels_df.filter(F.col("term").isNull()).drop("term").collect()
    )

    joined_df = target_df.withColumn("month_start", month)
    for lookup_df, join_keys in (
        (levels_df, PRODUCT_KEY),
        (seasons_df, _SEASON_KEY),
        (term_levels_df, ["site", "term"]),
    ):
        joined_df = lookup(joined_df, lookup_df, join_keys, "left")
    site_level = value_by_site(
        get_retailers(), lambda site: site_levels.get(site.name, site_levels.get(None))
    )
    log_estimate = F.coalesce("level", "term_level", site_level) + seasonal_effect
    return joined_df.select(*target_df.columns, F.exp(log_estimate).alias("estimate"))


def estimate_missing_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the price of every listing that has none.

    Sunday listings are held out of training and also estimated; ``estimate_quality`` reports their median error.
    """
    listings_df = staged(get_listings(read_archive(spark, data_dir)))
    out_dir = resolve_output_folder(spark, out_dir)
    is_sunday = F.dayofweek(utc_day(F.col("scraped_at"))) == _SUNDAY
    price = F.col("price")
    estimates_df = estimate_prices(
        listings_df.filter(~is_sunday & price.isNotNull()),
        listings_df.filter(is_sunday | price.isNull()),
    )
    saved_df = save(
        estimates_df.select("run_id", "row_pos", "site", "title", "price", "estimate"),
        f"{out_dir}/estimates",
    )
    median_error = F.percentile_approx(F.abs(F.col("estimate") - price) / price, 0.5)
    save(
        saved_df.agg(
            F.count(price).alias("tested"), median_error.alias("median_error")
        ),
        f"{out_dir}/estimate_quality",
    )
    return saved_df
