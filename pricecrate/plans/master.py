"""Union the price rows of all sites and project them into per-site tables and the master table.

Until the final projection, each row holds only its own site's values in the ``cells`` array, so the
26 sparse columns are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.functions.text import NOT_AVAILABLE
from pricecrate.layout import POSITION_COLUMNS, column_names, master_headers
from pricecrate.operators.columns import union_all
from pricecrate.operators.joins import lookup
from pricecrate.plans.market import market_rows
from pricecrate.plans.pages import SEARCH_KEY, parse_price_pages, stage_pages
from pricecrate.plans.requests import with_visit_order, plan_requests
from pricecrate.plans.retail import retail_rows
from pricecrate.sites import SITES, Site, get_markets, is_site_in, get_retailers


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs that were not stopped; also works on price rows. Only these runs have a master table."""
    return runs.filter(F.col("stopped_at").isNull())


def stopped(runs: DataFrame) -> DataFrame:
    """Keep the runs that were stopped by a user."""
    return runs.filter(F.col("stopped_at").isNotNull())


def build_search_rows(pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Build the price rows for every search in the parsed ``pages``, whether or not it was requested."""
    builders = ((retail_rows, get_retailers(sites)), (market_rows, get_markets(sites)))
    return union_all(
        build_rows(pages, site_group)
        for build_rows, site_group in builders
        if site_group
    )


def build_price_rows(
    pages: DataFrame, requests: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Join each request to its price rows. A search that was requested twice yields its rows twice."""
    return lookup(requests, build_search_rows(pages, sites), SEARCH_KEY)


def sheet_term() -> Column:
    """Return the search term as shown in sheets, with a placeholder for market rows, which have none."""
    return F.coalesce("search_term", F.lit(NOT_AVAILABLE)).alias("search_term")


def sheet_source() -> Column:
    """Return the ``site`` column aliased to ``source``, its name in sheets."""
    return F.col("site").alias("source")


def master_columns(sites: Sequence[Site] = SITES) -> list[Column]:
    """Return the master sheet's column expressions for a price row. Other sites' columns are empty strings."""
    exprs_by_name = {"search_term": sheet_term(), "source": sheet_source()}
    cells, empty = F.col("cells"), F.lit("")
    for site in sites:
        matches_site = F.col("site") == site.name
        for index, name in enumerate(column_names(site.columns)):
            exprs_by_name[name] = F.when(matches_site, cells[index]).otherwise(empty)
    return [
        exprs_by_name.get(name, empty).alias(name)
        for name in column_names(master_headers(sites))
    ]


def site_table(price_rows: DataFrame, site: Site) -> DataFrame:
    """Return one site's price rows with only that site's columns."""
    site_columns = (
        F.get("cells", index).alias(name)
        for index, name in enumerate(column_names(site.columns))
    )
    return price_rows.filter(is_site_in([site])).select(
        "run_id", *POSITION_COLUMNS, sheet_term(), *site_columns, sheet_source()
    )


def build_master_table(
    price_rows: DataFrame, sites: Sequence[Site] = SITES, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Project all sites' price rows to the master schema, passing through ``extra_cols``. Rows are not merged."""
    return price_rows.select(
        "run_id", *POSITION_COLUMNS, *master_columns(sites), *extra_cols
    )


def build_archive_table(
    price_rows: DataFrame, sites: Sequence[Site] = SITES, first_pos: Column | int = 0
) -> DataFrame:
    """Project price rows to the archive schema, numbered in sheet order and timestamped with their run's start."""
    numbered = with_visit_order(price_rows, "row_pos", sites).withColumn(
        "row_pos", F.col("row_pos") + first_pos
    )
    timestamped = numbered.select(
        "run_id",
        "row_pos",
        F.col("started_at").alias("scraped_at"),
        *master_columns(sites)
    )
    return timestamped.withColumnRenamed("source", "site")


def build_finished_price_rows(
    captures: DataFrame,
    terms: DataFrame,
    runs: DataFrame,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Build the price rows of finished runs. Pages are parsed once, eagerly, into a staged table."""
    return build_price_rows(
        stage_pages(parse_price_pages(captures, sites)),
        plan_requests(filter_finished_runs(runs), terms, sites),
        sites,
    )


def build_master_from_captures(
    captures: DataFrame,
    terms: DataFrame,
    runs: DataFrame,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Build the master table for all finished runs from their captured pages and search term lists."""
    return build_master_table(
        build_finished_price_rows(captures, terms, runs, sites), sites
    )
