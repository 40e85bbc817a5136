"""Quarantine failed pages and dropped cards, export failed pages for inspection, and reprocess them."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.plans.pages import (
    NO_CARDS,
    RESULTS,
    SEARCH_KEY,
    all_cards_layouts,
    card_marker_layouts,
    failed_pages,
    limited_cards_layouts,
    parse_pages,
    stage_pages,
)
from pricecrate.plans.retail import (
    card_drop_reasons,
    explode_cards,
    site_specific_columns,
    select_first_ready_pages,
)
from pricecrate.session import run_in_parallel, resolve_output_folder
from pricecrate.sites import (
    HYPERPURE,
    HYPERPURE_REDESIGN,
    SITES,
    Site,
    value_by_site,
    get_retailers,
)
from pricecrate.sources.files import VersionedFileSet, write_files
from pricecrate.sources.inputs import read_sites, read_table
from pricecrate.sources.table import save

_SAFE_ID_PATTERN = r"\A[a-z0-9-]{1,100}\z"
_PAGE_FILE_PATTERN = r"\A([^/]+)/(?:-?[0-9]+)/(-?[0-9]+)_(.*)\.html\z"
_RUNS_PER_FOLDER_BITS = 10


def _read_failed_pages(
    spark: SparkSession, data_dir: str, sites: Sequence[Site]
) -> DataFrame:
    return failed_pages(
        parse_pages(read_table(spark, data_dir, "captures"), card_marker_layouts(sites))
    )


def quarantine_failed_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Save every results page that failed to load or has no products, with its HTML and failure reason."""
    return save(
        _read_failed_pages(spark, data_dir, sites),
        f"{resolve_output_folder(spark, out_dir)}/failed_pages",
    )


def dropped_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the cards that are silently filtered out of the site tables, with their missing fields."""
    sites = get_retailers(read_sites(spark, data_dir))
    pages = select_first_ready_pages(
        parse_pages(
            read_table(spark, data_dir, "captures"), limited_cards_layouts(sites)
        ),
        sites,
    )
    cards = explode_cards(pages, "capture_id", *SEARCH_KEY).filter(
        ~value_by_site(sites, lambda site: site.keeps(F.col("card")))
    )
    drop_reasons = cards.select(
        "capture_id",
        "card_pos",
        *SEARCH_KEY,
        card_drop_reasons(F.col("card"), sites).alias("faults"),
    )
    return save(drop_reasons, f"{resolve_output_folder(spark, out_dir)}/dropped_cards")


def _page_file_name() -> Column:
    """Build a page's relative file path: ``<site>/<run bucket>/<run id>_<capture id>.html``.

    An ID that is not a portable file name is hex-encoded, prefixed with ``~``, and split into
    subfolders if it is long. The encoding prevents both name collisions and path traversal.
    """
    capture_id = F.col("capture_id")
    encoded_id = F.concat(
        F.lit("~"), F.regexp_replace(F.hex(capture_id), "(.{200})(?=.)", "$1/")
    )
    safe_id = F.when(capture_id.rlike(_SAFE_ID_PATTERN), capture_id).otherwise(
        encoded_id
    )
    return F.format_string(
        "%s/%d/%d_%s.html",
        "site",
        F.shiftright("run_id", _RUNS_PER_FOLDER_BITS),
        "run_id",
        safe_id,
    )


def save_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write each page with non-empty HTML to its own UTF-8 file and return the file manifest."""
    files = pages.filter(F.col("html") != "").select(
        _page_file_name().alias("name"), F.col("html").cast("binary").alias("content")
    )
    return VersionedFileSet(pages.sparkSession, path).publish(
        partial(write_files, files)
    )


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``save_pages`` into a DataFrame, parsing the keys from the file names."""
    site, run_id, safe_id = (
        F.regexp_extract("name", _PAGE_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    decoded_id = F.unhex(F.translate(safe_id, "~/", "")).cast("string")
    files = (
        VersionedFileSet(spark, path)
        .read_latest()
        .filter(F.col("name").rlike(_PAGE_FILE_PATTERN))
    )
    return files.select(
        F.when(safe_id.startswith("~"), decoded_id)
        .otherwise(safe_id)
        .alias("capture_id"),
        run_id.cast("bigint").alias("run_id"),
        site.alias("site"),
        F.octet_length("content").cast("bigint").alias("byte_count"),
        F.col("content").cast("string").alias("html"),
    )


def reload_saved_error_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the failed pages as individual HTML files for viewing in a browser, then read them back."""
    path = f"{resolve_output_folder(spark, out_dir)}/error_pages"
    save_pages(_read_failed_pages(spark, data_dir, SITES), path)
    return read_saved_pages(spark, path)


def recover_pages(
    quarantined_pages: DataFrame, site: Site
) -> tuple[DataFrame, DataFrame]:
    """Reparse a site's quarantined pages with its updated selectors; return recovered cards and still-failing pages."""
    retry_pages = quarantined_pages.filter(F.col("reason") == NO_CARDS).withColumn(
        "kind", F.lit(RESULTS)
    )
    pages = stage_pages(parse_pages(retry_pages, all_cards_layouts([site])))
    cards = explode_cards(pages, "capture_id", "run_id", "search_term").filter(
        site.keeps(F.col("card"))
    )
    recovered = cards.select(
        "capture_id",
        "card_pos",
        "run_id",
        "search_term",
        *site_specific_columns(site, F.col("card")),
    )
    return recovered, failed_pages(pages)


def reprocess_renamed_markup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = HYPERPURE,
    classes: Mapping[str, str] = HYPERPURE_REDESIGN,
) -> DataFrame:
    """Recover prices from pages that yielded no cards because the site renamed its CSS ``classes``.

    Writes ``recovered_cards``, and ``unrecovered_pages`` for the pages that still yield no cards.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    recovered, unrecovered = recover_pages(
        _read_failed_pages(spark, data_dir, [site]), site.renamed(classes)
    )
    table, _ = run_in_parallel(
        spark,
        lambda: save(recovered, f"{out_dir}/recovered_cards"),
        lambda: save(unrecovered, f"{out_dir}/unrecovered_pages"),
    )
    return table
