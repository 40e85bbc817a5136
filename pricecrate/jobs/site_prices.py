"""Build per-site price tables, covering every run with captured pages for the site."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.text import NOT_AVAILABLE
from pricecrate.jobs.run_checks import check_delivery_locations, location_layout
from pricecrate.plans.master import build_price_rows, build_search_rows, site_table
from pricecrate.plans.pages import (
    Layouts,
    failed_pages,
    limited_cards_layouts,
    menu_layouts,
    parse_pages,
    stage_pages,
)
from pricecrate.plans.requests import NO_TERM_POS
from pricecrate.session import run_in_parallel, resolve_output_folder
from pricecrate.sites import (
    AGMARKNET,
    BIGBASKET,
    DELIVERY_PINCODE,
    DMART,
    HYPERPURE,
    JIOMART,
    Site,
)
from pricecrate.sources.inputs import read_table
from pricecrate.sources.table import Table

UNDISCOUNTED_REQUIRED = ("brand", "name", "price")
UNDISCOUNTED_DEFAULTS = {"original_price": NOT_AVAILABLE, "discount": NOT_AVAILABLE}


def site_prices(pages: DataFrame, terms: DataFrame | None, site: Site) -> DataFrame:
    """Build a site's price table from its parsed pages. Retailer rows are restricted to the given ``terms``."""
    if not site.is_retailer:
        return site_table(
            build_search_rows(pages, [site]).withColumn(
                "term_pos", F.lit(NO_TERM_POS).cast("bigint")
            ),
            site,
        )
    requests = terms.filter(F.col("search_term").isNotNull()).withColumn(
        "site", F.lit(site.name)
    )
    return site_table(build_price_rows(pages, requests, [site]), site)


def _read_site_pages(
    spark: SparkSession, data_dir: str, site: Site, more: Layouts | None = None
) -> DataFrame:
    layouts = limited_cards_layouts([site]) | menu_layouts([site]) | (more or {})
    return stage_pages(
        parse_pages(read_table(spark, data_dir, "captures"), layouts).drop(
            "url", "delivered_at"
        )
    )


def _overwrite_site_prices(
    pages: DataFrame, data_dir: str, path: str, site: Site
) -> DataFrame:
    """Overwrite the rows of every run in ``pages``, including runs that no longer produce any rows."""
    spark = pages.sparkSession
    terms = read_table(spark, data_dir, "run_terms") if site.is_retailer else None
    return (
        Table(spark, path)
        .replace(site_prices(pages, terms, site), pages.select("run_id").distinct())
        .read()
    )


def build_site_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, site: Site
) -> DataFrame:
    """Build, save and return the price table for a built-in, customized or user-defined site."""
    path = f"{resolve_output_folder(spark, out_dir)}/{site.name.lower()}"
    return _overwrite_site_prices(
        _read_site_pages(spark, data_dir, site), data_dir, path, site
    )


def agmarknet_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the wholesale price table: one row per run, vegetable and variety, regardless of search terms."""
    return build_site_table(spark, data_dir, out_dir, AGMARKNET).drop("term_pos")


def bigbasket_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the BigBasket table: the first four products per term, one row per pack size with its menu prices.

    Pages from failed searches are written to ``bigbasket_failed_pages``.
    """
    out_dir, pages = resolve_output_folder(spark, out_dir), _read_site_pages(
        spark, data_dir, BIGBASKET
    )
    quarantine = Table(spark, f"{out_dir}/bigbasket_failed_pages")
    table, _ = run_in_parallel(
        spark,
        lambda: _overwrite_site_prices(
            pages, data_dir, f"{out_dir}/bigbasket", BIGBASKET
        ),
        lambda: quarantine.replace(
            failed_pages(pages), pages.select("run_id").distinct()
        ),
    )
    return table


def dmart_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the DMart table: the first product per term with its pack options, from the first successful attempt."""
    return build_site_table(spark, data_dir, out_dir, DMART).drop(
        "card_pos", "item_pos"
    )


def hyperpure_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the Hyperpure table: all products per term, with category and bulk offers."""
    return build_site_table(spark, data_dir, out_dir, HYPERPURE).drop("item_pos")


def jiomart_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pincode: str = DELIVERY_PINCODE,
) -> DataFrame:
    """Build the JioMart table: the first product per term, if its card is complete and visible.

    Runs with no location page, or with one that does not contain ``pincode``, are written to
    ``jiomart_unconfirmed_runs``. Their price rows are still included.
    """
    out_dir, pages = resolve_output_folder(spark, out_dir), _read_site_pages(
        spark, data_dir, JIOMART, location_layout()
    )
    location_checks = check_delivery_locations(pages, pincode).unionByName(
        pages.select("run_id"), allowMissingColumns=True
    )
    counts_by_run = location_checks.groupBy("run_id").agg(
        F.count("pincode_ok").alias("location_pages"),
        F.count_if(~F.col("pincode_ok")).alias("without_pincode"),
    )
    unconfirmed_runs = counts_by_run.filter(
        (F.col("location_pages") == 0) | (F.col("without_pincode") > 0)
    )
    table, _ = run_in_parallel(
        spark,
        lambda: _overwrite_site_prices(pages, data_dir, f"{out_dir}/jiomart", JIOMART),
        lambda: Table(spark, f"{out_dir}/jiomart_unconfirmed_runs").replace(
            unconfirmed_runs, counts_by_run.select("run_id")
        ),
    )
    return table.drop("card_pos", "item_pos")


def bigbasket_prices_with_undiscounted(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = UNDISCOUNTED_REQUIRED,
    defaults: Mapping[str, str] = UNDISCOUNTED_DEFAULTS,
) -> DataFrame:
    """Build the BigBasket table including full-price products, which the default rules drop.

    Only a missing ``required`` field drops a card; other missing fields are filled from ``defaults``.
    ``recovered`` flags the rows that the default table excludes.
    """
    lenient_site = replace(
        BIGBASKET,
        required=required,
        defaults={**BIGBASKET.defaults, **defaults},
        columns={**BIGBASKET.columns, "Recovered": "recovered"},
        derived={
            **BIGBASKET.derived,
            "recovered": lambda card: (~BIGBASKET.keeps(card)).cast("string"),
        },
    )
    table = site_prices(
        _read_site_pages(spark, data_dir, lenient_site),
        read_table(spark, data_dir, "run_terms"),
        lenient_site,
    )
    return table.select(
        *table.drop("recovered").columns, F.col("recovered").cast("boolean")
    )
