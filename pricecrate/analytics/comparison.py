"""Compare the retailers' prices per kilogram."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecrate.analytics.listings import get_unit_priced_listings, read_archive
from pricecrate.functions.times import utc_day, utc_month
from pricecrate.learning.titles import (
    RELEVANCE_THRESHOLD,
    TEST_START_TIME,
    load_model,
    score_relevance,
    split_labels,
    train_relevance,
)
from pricecrate.operators.joins import lookup
from pricecrate.operators.medians import banded_median
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sites import Site, is_site_in, get_retailers
from pricecrate.sources.table import save

# Each band in the median search covers a price range of about 3%.
_BANDS_PER_LOG_UNIT = 32
_ITEM_KEY = ("term", "site", "title")


def _at(site: Site, value: Column) -> Column:
    return F.when(is_site_in([site]), value)


def _daily_prices(archive: DataFrame) -> DataFrame:
    """Return the lowest price per kilogram by day, term, site and title. Unlike an argmin, this needs no sort."""
    grouped = get_unit_priced_listings(archive).groupBy(
        utc_day(F.col("scraped_at")).alias("price_date"), *_ITEM_KEY
    )
    return grouped.agg(F.min("price_per_kg").alias("price_per_kg"))


def _compare_retailer_prices(
    prices: DataFrame, is_eligible: Column, **extra_aggs: Column
) -> DataFrame:
    """Pivot the lowest prices by retailer and pick the cheapest listing per day and term, among eligible rows."""
    per_kg = F.when(is_eligible, F.col("price_per_kg"))
    site_min_prices = {
        f"{site.name.lower()}_per_kg": F.min(_at(site, per_kg))
        for site in get_retailers()
    }
    daily_prices = prices.groupBy("price_date", "term").agg(
        *(
            agg_expr.alias(name)
            for name, agg_expr in (site_min_prices | extra_aggs).items()
        ),
        F.min(F.when(is_eligible, F.struct("price_per_kg", "site", "title"))).alias(
            "best"
        ),
    )
    return daily_prices.select(
        "price_date",
        "term",
        *site_min_prices,
        sum(F.col(name).isNotNull().cast("int") for name in site_min_prices).alias(
            "site_count"
        ),
        F.col("best.site").alias("best_site"),
        F.col("best.title").alias("best_title"),
        F.col("best.price_per_kg").alias("best_per_kg"),
        *extra_aggs,
    )


def cheapest_site_per_term(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each retailer's lowest price per kilogram by term and day, along with the cheapest listing."""
    report = _compare_retailer_prices(
        _daily_prices(read_archive(spark, data_dir)), F.lit(True)
    )
    return save(report, f"{resolve_output_folder(spark, out_dir)}/cheapest_sites")


def relevant_cheapest_site_per_term(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: str | None = None,
    labels_before: datetime = TEST_START_TIME,
) -> DataFrame:
    """Build the comparison report from relevant produce only, excluding results such as pickles or tools.

    ``rejected`` lists the excluded titles. ``models`` is a folder with a saved ``relevance_model``; if omitted,
    a model is trained on the labels created before ``labels_before``.
    """
    if models:
        model = load_model(spark, f"{models}/relevance_model")
    else:
        model = train_relevance(
            split_labels(spark, data_dir, "relevant", labels_before)[0]
        )
    prices = staged(_daily_prices(read_archive(spark, data_dir)))
    items = (
        prices.select(*_ITEM_KEY).distinct().withColumn("search_term", F.col("term"))
    )
    relevance = score_relevance(model, items).select(
        *_ITEM_KEY, (F.col("score") >= RELEVANCE_THRESHOLD).alias("kept")
    )

    rejected_titles = F.sort_array(
        F.collect_list(F.when(~F.col("kept"), F.concat_ws(": ", "site", "title")))
    )
    report = _compare_retailer_prices(
        lookup(prices, relevance, _ITEM_KEY), F.col("kept"), rejected=rejected_titles
    )
    return save(
        report, f"{resolve_output_folder(spark, out_dir)}/relevant_cheapest_sites"
    )


def basket_cost_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's retailers by basket cost: one kilogram of every term that all of them have a price for.

    Terms are aggregated by the combination of sites that price them, which reduces a run of any size to at
    most 15 rows. The basket is the combination that includes all of the run's sites.
    """
    site_names = [site.name for site in get_retailers()]
    term_prices = (
        get_unit_priced_listings(read_archive(spark, data_dir))
        .groupBy("run_id", "term")
        .agg(
            *(
                F.min(_at(site, F.col("price_per_kg"))).alias(site.name)
                for site in get_retailers()
            )
        )
    )
    site_bitmask = sum(
        F.col(name).isNotNull().cast("int") * 2**bit
        for bit, name in enumerate(site_names)
    )
    combinations = (
        term_prices.groupBy("run_id", site_bitmask.alias("site_bits"))
        .agg(
            F.count("*").alias("terms"),
            *(F.sum(name).alias(name) for name in site_names),
        )
        .unpivot(["run_id", "site_bits", "terms"], site_names, "site", "cost")
        .dropna(subset="cost")
    )
    window = Window.partitionBy("run_id")
    in_basket = F.col("in_basket")
    costs = (
        combinations.withColumn(
            "in_basket", F.col("site_bits") == F.bit_or("site_bits").over(window)
        )
        .groupBy("run_id", "site")
        .agg(
            F.sum("terms").alias("priced_terms"),
            F.sum(F.when(in_basket, F.col("terms")).otherwise(0)).alias("basket_terms"),
            F.max(F.when(in_basket, F.col("cost"))).alias("basket_cost"),
        )
    )
    return costs.withColumn(
        "cost_rank",
        F.when(F.col("basket_terms") > 0, F.rank().over(window.orderBy("basket_cost"))),
    )


def monthly_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prices per kilogram by month, term and site, with subtotals, a grand total and exact medians."""
    dimensions = ["month_start", "term", "site"]
    per_kg = F.col("price_per_kg")
    base_counts = (
        get_unit_priced_listings(read_archive(spark, data_dir))
        .groupBy(
            utc_month(F.col("scraped_at")).alias("month_start"),
            "term",
            "site",
            "price_per_kg",
        )
        .count()
    )
    keys = ["depth", *dimensions]
    rollup_counts = staged(
        base_counts.withColumn(
            "depth", F.explode(F.lit(list(range(len(dimensions) + 1))))
        )
        .withColumns(
            {
                name: F.when(F.col("depth") > index, F.col(name))
                for index, name in enumerate(dimensions)
            }
        )
        .groupBy(*keys, "price_per_kg")
        .agg(F.sum("count").alias("count"))
    )
    stats = rollup_counts.groupBy(*keys).agg(
        F.sum("count").alias("listings"),
        F.min(per_kg).alias("min_per_kg"),
        F.max(per_kg).alias("max_per_kg"),
        (F.sum(per_kg * F.col("count")).cast("double") / F.sum("count")).alias(
            "mean_per_kg"
        ),
    )
    medians = banded_median(
        rollup_counts,
        keys,
        "price_per_kg",
        F.floor(F.log1p(per_kg) * _BANDS_PER_LOG_UNIT),
    )
    return lookup(
        stats,
        medians.select(*keys, F.col("median").cast("double").alias("median_per_kg")),
        keys,
    )


def site_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each retailer's price level, controlling for term and month; 1.10 means 10% more expensive.

    Fits a fixed-effects model by least squares: log price = term-month effect + site effect.
    Centring each term-month cell eliminates its effect, so Spark only has to sum the log prices per
    combination of sites. That leaves one normal equation per retailer, and the system is solved exactly.
    """
    sites = get_retailers()
    names = [site.name for site in sites]
    cell_means = (
        get_unit_priced_listings(read_archive(spark, data_dir))
        .groupBy("term", utc_month(F.col("scraped_at")))
        .agg(
            *(
                F.avg(_at(site, F.log("price_per_kg"))).alias(site.name)
                for site in sites
            )
        )
    )
    combinations = cell_means.groupBy(
        F.array(*(F.col(name).isNotNull() for name in names)).alias("present")
    ).agg(F.count("*"), F.array(*(F.zeroifnull(F.sum(name)) for name in names)))

    normal_matrix = np.zeros((len(names),) * 2)
    rhs = np.zeros(len(names))
    cell_counts = np.zeros(len(names), int)
    for site_flags, cell_count, log_sums in combinations.collect():
        site_mask = np.array(site_flags, int)
        if site_mask.sum() >= 2:
            centring_matrix = (
                np.diag(site_mask) - np.outer(site_mask, site_mask) / site_mask.sum()
            )
            normal_matrix += cell_count * centring_matrix
            rhs += centring_matrix @ log_sums
            cell_counts += cell_count * site_mask
    # The pseudoinverse gives the minimum-norm solution, whose effects sum to zero among connected sites.
    price_levels = np.exp(
        np.linalg.pinv(normal_matrix, rtol=1e-13, hermitian=True) @ rhs
    )
    estimates = spark.createDataFrame(
        pa.table(
            {"site": names, "cell_count": cell_counts, "price_level": price_levels}
        )
    )
    return estimates.filter(F.col("cell_count") > 0)
