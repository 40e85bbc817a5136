"""Transform parsed retailer pages into price rows for each search.

All retailers share one query plan. Site-specific logic is supplied by each ``Site`` as column expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.functions.cards import (
    concat_options,
    format_option_label,
    count_usable_options,
)
from pricecrate.operators.ordered import first_per_key
from pricecrate.plans.pages import (
    OPTIONS,
    LINEAGE_COLUMNS,
    SEARCH_KEY,
    is_allowed_attempt,
    is_ready,
)
from pricecrate.sites import Site, is_site_in, value_by_site

MENU_KEY = (*SEARCH_KEY, "attempt", "card_pos", "item_pos")


def select_first_ready_pages(pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Select the ready page with the lowest allowed attempt per search, breaking ties by lowest ``capture_id``."""
    ready_pages = pages.filter(
        is_ready() & is_allowed_attempt(sites) & F.col("search_term").isNotNull()
    )
    return first_per_key(
        ready_pages.select(*SEARCH_KEY, "attempt", *LINEAGE_COLUMNS, "records"),
        SEARCH_KEY,
        ["attempt", "capture_id"],
    )


def explode_cards(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode pages into one row per card, with ``page_columns``, ``card_pos`` and the ``card`` struct."""
    return pages.select(
        *page_columns, F.posexplode("records").alias("card_pos", "card")
    )


def card_drop_reasons(card: Column, sites: Sequence[Site]) -> Column:
    """Return a card's drop reasons: missing required fields, then ``hidden``. Empty for a valid card."""

    def reasons_for_site(site: Site) -> Column:
        missing_fields = [
            F.when(site.value(card, name).isNull(), name) for name in site.required
        ]
        return F.array_compact(
            F.array(
                *missing_fields, F.when(card["hidden"] & site.drop_hidden, "hidden")
            )
        )

    return value_by_site(sites, reasons_for_site)


def site_specific_columns(
    site: Site, card: Column, overrides: Mapping[str, Column] | None = None
) -> list[Column]:
    """Build the site's output columns for a card, filling nulls with the site's defaults."""
    values = {name: site.value(card, name) for name in site.columns.values()} | dict(
        overrides or {}
    )
    return [
        F.coalesce(values[name], F.lit(site.defaults.get(name, ""))).alias(
            header.lower()
        )
        for header, name in site.columns.items()
    ]


def expand_packs(cards: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Explode each card into one row per ``pack`` label. Cards without labels keep a single row."""
    labels = value_by_site(
        [site for site in sites if "packs" in site.results.fields],
        lambda _: F.col("card.packs"),
    )
    packs = cards.select(
        "*", F.posexplode_outer(labels.cast("array<string>")).alias("item_pos", "pack")
    )
    return packs.fillna({"item_pos": 0})


def with_menu_options(pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Filter to fetched menu pages and add their formatted ``options`` and the ``usable`` option count."""
    menu_sites = [site for site in sites if site.menu]
    return (
        pages.filter(
            (F.col("kind") == OPTIONS) & F.col("fetched") & is_site_in(menu_sites)
        )
        .withColumn(
            "options",
            F.transform(
                "records",
                lambda item: format_option_label(item["label"], item["price"]),
            ),
        )
        .withColumn(
            "usable",
            value_by_site(
                menu_sites,
                lambda site: count_usable_options(
                    F.col("options"), site.menu.on_broken
                ),
            ),
        )
    )


def join_menus(packs: DataFrame, pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Left join each pack to its concatenated ``menu`` options; null if no menu was captured."""
    if not any(site.menu for site in sites):
        return packs.withColumn("menu", F.lit(None).cast("string"))
    menus = with_menu_options(pages, sites).withColumns(
        {
            "item_pos": F.col("pack_pos"),
            "menu": concat_options(F.col("options"), F.col("usable")),
        }
    )
    deduped_menus = first_per_key(
        menus.select(*MENU_KEY, "capture_id", "menu"), MENU_KEY, ["capture_id"]
    )
    return packs.join(deduped_menus.drop("capture_id"), list(MENU_KEY), "left")


def retail_rows(pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return one row per search, valid card and pack label. ``cells`` holds the site-specific column values."""
    card = F.col("card")
    cards = explode_cards(
        select_first_ready_pages(pages, sites), *SEARCH_KEY, "attempt", *LINEAGE_COLUMNS
    )
    valid_cards = cards.filter(value_by_site(sites, lambda site: site.keeps(card)))

    def build_cells(site: Site) -> Column:
        menu = F.when(site.value(card, "has_menu").cast("boolean"), F.col("menu"))
        return F.array(
            *site_specific_columns(site, card, {"pack": F.col("pack"), "menu": menu})
        )

    with_menus = join_menus(expand_packs(valid_cards, sites), pages, sites)
    return with_menus.select(
        *SEARCH_KEY,
        "card_pos",
        "item_pos",
        value_by_site(sites, build_cells).alias("cells"),
        *LINEAGE_COLUMNS
    )
