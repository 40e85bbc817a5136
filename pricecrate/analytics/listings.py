"""Parse the sparse master archive's display text into listings with numeric prices, weights and options."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.amounts import WEIGHT_PARSING_STEPS, amount, per_kilogram
from pricecrate.functions.cards import (
    LABEL_SEPARATOR,
    OFFER_SEPARATOR,
    OPTION_SEPARATOR,
)
from pricecrate.functions.text import clean_text, is_blank
from pricecrate.layout import column_names
from pricecrate.operators.columns import filter_not_null
from pricecrate.session import run_in_parallel, resolve_output_folder
from pricecrate.sites import (
    HYPERPURE,
    is_site_in,
    value_by_site,
    get_retailers,
    get_retailers_with_column,
)
from pricecrate.sources.inputs import read_table
from pricecrate.sources.table import save

PRODUCT_KEY = ("site", "title", "pack")

_PRICE_TIER_PATTERN = r"(?s)\A([^/]*)/(.*?) for (.*)\z"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master archive."""
    return read_table(spark, data_dir, "master_archive")


def _own_text(field: str) -> Column:
    """Return the raw text of ``field`` from each row's site-specific column."""
    return value_by_site(
        get_retailers_with_column(field), lambda site: F.col(site.column_of(field))
    )


def get_listings(archive: DataFrame, *extra_fields: str) -> DataFrame:
    """Return the cleaned retailer rows that have a term and a title, with a numeric price where available.

    Each field in ``extra_fields``, such as ``offer``, is passed through unchanged as ``<field>_text``.
    """
    listings = archive.filter(is_site_in(get_retailers())).select(
        "run_id",
        "row_pos",
        "scraped_at",
        "site",
        F.lower(clean_text(F.col("search_term"))).alias("term"),
        clean_text(_own_text("title")).alias("title"),
        F.coalesce(clean_text(_own_text("pack")), F.lit("")).alias("pack"),
        amount(_own_text("price")).alias("price"),
        *(_own_text(field).alias(f"{field}_text") for field in extra_fields),
    )
    return filter_not_null(listings, "term", "title")


def get_priced_listings(archive: DataFrame) -> DataFrame:
    """Return the listings that have a price."""
    return filter_not_null(get_listings(archive), "price")


def with_weights(df: DataFrame, text: Column) -> DataFrame:
    """Add ``grams``, parsed from ``text``, and ``price_per_kg``, derived from ``price``."""
    for step in WEIGHT_PARSING_STEPS:
        df = df.withColumn("grams", step(text))
        text = F.col("grams")
    return df.withColumn("price_per_kg", per_kilogram(F.col("price"), F.col("grams")))


def with_unit_prices(listings: DataFrame) -> DataFrame:
    """Add ``grams`` and ``price_per_kg`` to listings. For sites without a pack column, parse the title instead."""
    has_pack_column = is_site_in(get_retailers_with_column("pack"))
    return with_weights(
        listings, F.when(has_pack_column, F.col("pack")).otherwise(F.col("title"))
    )


def get_unit_priced_listings(archive: DataFrame) -> DataFrame:
    """Return the listings that have a price per kilogram."""
    return filter_not_null(with_unit_prices(get_listings(archive)), "price_per_kg")


def price_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the retailer rows to the long-format table ``listings``, with numeric price and list price.

    Rows missing a term, a title or a parseable price are quarantined unchanged in ``unreadable_listings``.
    Rows missing only the price also appear in ``listings``.
    """
    archive, out_dir = read_archive(spark, data_dir), resolve_output_folder(
        spark, out_dir
    )
    listings = get_listings(archive, "list_price").withColumn(
        "list_price", amount(F.col("list_price_text"))
    )

    reason = (
        F.when(is_blank(F.col("search_term")), "no_term")
        .when(is_blank(_own_text("title")), "no_title")
        .when(amount(_own_text("price")).isNull(), "no_price")
    )
    raw_columns = [
        name for site in get_retailers() for name in column_names(site.columns)
    ]
    flagged = archive.filter(is_site_in(get_retailers())).select(
        "run_id",
        "row_pos",
        "scraped_at",
        "site",
        "search_term",
        *raw_columns,
        reason.alias("reason"),
    )
    saved_listings, _ = run_in_parallel(
        spark,
        lambda: save(listings.drop("list_price_text"), f"{out_dir}/listings"),
        lambda: save(
            flagged.filter(F.col("reason").isNotNull()),
            f"{out_dir}/unreadable_listings",
        ),
    )
    return saved_listings


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with its weight and price per kilogram, so that pack sizes can be compared."""
    return with_unit_prices(get_listings(read_archive(spark, data_dir)))


def pack_option_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the pack menus into one row per option, and flag each listing's cheapest option per kilogram.

    Options are priced and compared while they are still an array, which avoids a shuffle. The array is
    exploded with an outer generator, because a non-outer one makes Spark evaluate it again in a filter.
    """

    def parse_option(option_text: Column, position: Column) -> Column:
        price_text = F.substring_index(option_text, LABEL_SEPARATOR, -1)
        label = F.left(
            option_text,
            F.length(option_text) - F.length(price_text) - len(LABEL_SEPARATOR),
        )
        option = F.struct(
            position.alias("option_pos"),
            label.alias("label"),
            amount(price_text).alias("price"),
        )
        return F.when(option_text.contains(LABEL_SEPARATOR), option)

    def add_unit_price(option: Column, grams: Column) -> Column:
        per_kg = per_kilogram(option["price"], grams)
        return F.struct(
            per_kg.alias("price_per_kg"), option.alias("option"), grams.alias("grams")
        )

    with_menus = read_archive(spark, data_dir).filter(
        is_site_in(get_retailers_with_column("menu"))
    )
    option_texts = F.split(clean_text(F.col("menu_text")), OPTION_SEPARATOR)
    weights = reduce(F.transform, WEIGHT_PARSING_STEPS, F.col("options.label"))
    cheapest = F.array_min(
        F.filter("options", lambda option: option["price_per_kg"].isNotNull())
    )
    return (
        get_listings(with_menus, "menu")
        .withColumn("options", F.array_compact(F.transform(option_texts, parse_option)))
        .withColumn("options", F.zip_with("options", weights, add_unit_price))
        .withColumn("best", cheapest["option"]["option_pos"])
        .select("run_id", "row_pos", "site", "best", F.inline_outer("options"))
        .filter(F.col("option").isNotNull())
        .select(
            "*",
            "option.*",
            F.col("option.option_pos").eqNullSafe(F.col("best")).alias("best_value"),
        )
        .select(
            "run_id",
            "row_pos",
            "option_pos",
            "site",
            "label",
            "price",
            "grams",
            "price_per_kg",
            "best_value",
        )
    )


def bulk_offer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode Hyperpure's bulk offers into tiers. A ``price_ratio`` below 1 is a saving on the listed price."""
    df = with_unit_prices(
        get_listings(
            read_archive(spark, data_dir).filter(is_site_in([HYPERPURE])), "bulk_offers"
        )
    )
    offer_texts = F.split(
        clean_text(F.col("bulk_offers_text")), rf"\Q{OFFER_SEPARATOR}\E"
    )
    offers = df.select(
        "run_id",
        "row_pos",
        "price_per_kg",
        F.posexplode(offer_texts).alias("offer_pos", "offer_text"),
    )
    price, unit, quantity = (
        F.regexp_extract("offer_text", _PRICE_TIER_PATTERN, group)
        for group in (1, 2, 3)
    )
    tiers = offers.withColumns(
        {
            "tier_price": amount(price),
            "unit": F.when(
                F.col("offer_text").rlike(_PRICE_TIER_PATTERN), F.lower(unit)
            ),
            "min_quantity": amount(quantity),
        }
    )
    ratio = F.try_divide(
        F.col("tier_price").cast("double"), F.col("price_per_kg").cast("double")
    )
    return tiers.withColumn("price_ratio", F.when(F.col("unit") == "kg", ratio)).drop(
        "price_per_kg"
    )
