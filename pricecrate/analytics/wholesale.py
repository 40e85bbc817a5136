"""Wholesale quotes, daily price trends and retail markups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import get_unit_priced_listings, read_archive
from pricecrate.functions.amounts import amount, exact_mean
from pricecrate.functions.text import clean_text
from pricecrate.functions.times import DAY, WEEK, utc_day
from pricecrate.layout import column_names
from pricecrate.operators.columns import compute_once
from pricecrate.operators.joins import as_of_join
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import AGMARKNET, is_site_in
from pricecrate.sources.inputs import read_table
from pricecrate.sources.table import save

# Wholesale prices are quoted in rupees per quintal.
KILOGRAMS_PER_QUOTE = 100

_PRICE_COLUMNS = ("max_price", "min_price", "modal_price")
_QUOTE_COLUMNS = (
    "run_id",
    "row_pos",
    "scraped_at",
    "commodity",
    "variety",
    *_PRICE_COLUMNS,
    "status",
)


def get_wholesale_quotes(archive_df: DataFrame) -> DataFrame:
    """Return wholesale rows that have a commodity, with parsed prices, a validation ``status`` and the raw columns."""
    raw_cols = {
        name: F.col(AGMARKNET.column_of(name)) for name in AGMARKNET.columns.values()
    }
    parsed_cols = {
        "commodity": F.lower(clean_text(raw_cols["commodity"])),
        **{name: amount(raw_cols[name]) for name in _PRICE_COLUMNS},
    }
    max_price, min_price, modal_price = map(F.col, _PRICE_COLUMNS)
    status = (
        F.when(
            max_price.isNull() | min_price.isNull() | modal_price.isNull(), "incomplete"
        )
        .when(modal_price.between(min_price, max_price), "ok")
        .otherwise("inconsistent")
    )
    return (
        compute_once(archive_df.filter(is_site_in([AGMARKNET])), parsed_cols)
        .filter(F.col("commodity").isNotNull())
        .withColumns({"variety": clean_text(raw_cols["variety"]), "status": status})
        .select(*_QUOTE_COLUMNS, *column_names(AGMARKNET.columns))
    )


def read_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived quotes whose modal price is between their minimum and maximum price."""
    return (
        get_wholesale_quotes(read_table(spark, data_dir, "master_archive"))
        .filter(F.col("status") == "ok")
        .select(*_QUOTE_COLUMNS)
    )


def market_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and validate the wholesale quotes.

    Writes valid quotes to ``market_quotes`` and quarantines invalid ones, with their raw columns, in
    ``doubtful_quotes``. Returns the union of both.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    invalid_df = get_wholesale_quotes(
        read_table(spark, data_dir, "master_archive")
    ).filter(F.col("status") != "ok")
    valid_df, quarantined_df = run_in_parallel(
        spark,
        lambda: save(read_valid_quotes(spark, data_dir), f"{out_dir}/market_quotes"),
        lambda: save(invalid_df, f"{out_dir}/doubtful_quotes"),
    )
    return valid_df.unionByName(quarantined_df.select(*_QUOTE_COLUMNS))


def market_daily_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute each commodity's daily price, forward-filling short gaps, and its moving average over ``days`` days.

    Each daily price is exploded to every date whose window includes it, so one aggregation does both the
    forward fill and the average.
    """
    daily_prices_df = (
        read_valid_quotes(spark, data_dir)
        .groupBy("commodity", utc_day(F.col("scraped_at")).alias("quoted_on"))
        .agg(
            F.count("*").alias("quotes"),
            exact_mean(F.col("modal_price")).alias("price"),
        )
    )
    return (
        daily_prices_df.withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy("commodity", F.date_add("quoted_on", "age").alias("price_date"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("quotes")).otherwise(0)).alias(
                "quotes"
            ),
            F.min_by("price", "age").alias("modal_price"),
            F.avg("price").alias("week_mean"),
        )
    )


def retail_markup_over_market(
    spark: SparkSession, data_dir: str, max_age: timedelta = WEEK
) -> DataFrame:
    """Compute the markup of each retail price per kilogram over the term's latest wholesale price as of scrape time."""
    wholesale_df = (
        read_valid_quotes(spark, data_dir)
        .groupBy(F.col("commodity").alias("term"), "scraped_at")
        .agg((exact_mean(F.col("modal_price")) / KILOGRAMS_PER_QUOTE).alias("per_kg"))
    )
    retail_df = staged(
        get_unit_priced_listings(read_archive(spark, data_dir)).drop(
            "title", "pack", "price", "grams"
        )
    )
    return as_of_join(
        retail_df, wholesale_df, ["term"], "scraped_at", within=max_age, block=DAY
    ).select(
        "run_id",
        "row_pos",
        "site",
        "term",
        "price_per_kg",
        F.col("latest.scraped_at").alias("quoted_at"),
        F.col("latest.per_kg").alias("market_per_kg"),
        (F.col("price_per_kg").cast("double") / F.col("latest.per_kg")).alias("markup"),
    )
