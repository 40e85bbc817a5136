"""Extract raw records from pages, before the site tables limit, filter or aggregate them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.markup import DetailSpec, Field, RecordSpec, Selector
from pricecrate.operators.extraction import extract_records
from pricecrate.plans.pages import (
    RESULTS,
    SEARCH_KEY,
    all_cards_layouts,
    menu_layouts,
    parse_pages,
)
from pricecrate.plans.retail import explode_cards, with_menu_options
from pricecrate.sites import AGMARKNET, SITES, Site, value_by_site, get_retailers
from pricecrate.sources.inputs import read_table

# Maps each column of the normalized card schema to the site field that populates it.
CARD_VALUES = {
    "title": "title",
    "price_text": "price",
    "list_price_text": "list_price",
    "offer_text": "offer",
}

ALL_SECTIONS = AGMARKNET.results._replace(section=Selector("table", attribute="title"))

LINK_ITEMS = RecordSpec(
    Selector("li"),
    {
        "item_text": Field(),
        "first_href": Field(Selector("a"), attribute="href"),
        "link_texts": Field(Selector("a"), take="all"),
        "has_link": Field(Selector("a"), take="flag"),
    },
)


def card_value(card: Column, field_name: str, sites: Sequence[Site]) -> Column:
    """Return a card's value for ``field_name``, using the rules of the site it came from."""
    return value_by_site(sites, lambda site: site.value(card, field_name))


def extract_normalized_cards(
    captures: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Extract all retailer cards into a common schema. Cards from redelivered captures are not deduplicated."""
    sites = get_retailers(sites)
    cards = explode_cards(
        parse_pages(captures, all_cards_layouts(sites)),
        "capture_id",
        *SEARCH_KEY,
        "captured_at"
    )
    value_columns = (
        card_value(F.col("card"), name, sites).alias(column)
        for column, name in CARD_VALUES.items()
    )
    return cards.select(
        "capture_id", "card_pos", *SEARCH_KEY, *value_columns, "captured_at"
    )


def product_cards(
    spark: SparkSession, data_dir: str, sites: Sequence[Site] = SITES
) -> DataFrame:
    """List every product card with its title, price, list price and offer; missing fields are null.

    Pass custom ``sites`` to override selectors or add a retailer.
    """
    return (
        extract_normalized_cards(read_table(spark, data_dir, "captures"), sites)
        .drop("captured_at")
        .distinct()
    )


def menu_items(
    spark: SparkSession, data_dir: str, sites: Sequence[Site] = SITES
) -> DataFrame:
    """List every item in the captured pack-size menus, flagging those that the site table would use."""
    pages = with_menu_options(
        parse_pages(read_table(spark, data_dir, "captures"), menu_layouts(sites)), sites
    )
    items = pages.select(
        "*", F.posexplode(F.arrays_zip("records", "options")).alias("item_pos", "item")
    )
    return items.select(
        "capture_id",
        "item_pos",
        "site",
        "card_pos",
        "pack_pos",
        "item.records.label",
        F.col("item.records.price").alias("price_text"),
        F.col("item.options").alias("option_text"),
        (F.col("item_pos") < F.col("usable")).alias("used"),
    ).distinct()


def market_detail_tables(
    spark: SparkSession, data_dir: str, spec: DetailSpec = ALL_SECTIONS
) -> DataFrame:
    """List the commodity rows from all sections of the market pages, each with its detail cells."""
    pages = parse_pages(
        read_table(spark, data_dir, "captures"), {(AGMARKNET.name, RESULTS): spec}
    )
    rows = pages.select("capture_id", F.posexplode("records").alias("row_pos", "row"))
    commodity = F.col("row.label").alias("commodity")
    return rows.select(
        "capture_id", "row_pos", "row.section", commodity, "row.cells"
    ).distinct()


def page_link_records(
    spark: SparkSession, data_dir: str, spec: RecordSpec = LINK_ITEMS
) -> DataFrame:
    """Extract records from the pages of any site; the default ``spec`` extracts list items and their links."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return extract_records(pages, spec, position="item_pos").drop("hidden")
