"""Quote uploaded search terms immediately, using archived prices from earlier runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import (
    get_priced_listings,
    read_archive,
    with_unit_prices,
)
from pricecrate.functions.text import clean_text
from pricecrate.functions.times import WEEK, exceeds_duration
from pricecrate.jobs.uploads import (
    decode_uploads,
    extract_search_terms,
    rejected_uploads,
)
from pricecrate.operators.joins import as_of_join
from pricecrate.operators.ordered import first_per_key
from pricecrate.plans.requests import selected_site_names
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import get_retailers
from pricecrate.sources.inputs import read_table
from pricecrate.sources.table import save

_QUOTE_COLUMNS = ("title", "pack", "price", "price_per_kg")


def quote_terms(
    requests: DataFrame, archive: DataFrame, max_age: timedelta
) -> DataFrame:
    """Return the cheapest listing per ``site`` and ``search_term`` from the latest scrape as of ``uploaded_at``.

    Listings are ranked by price per kilogram where available. ``needs_search`` is true if a request has no quote,
    or its quote was older than ``max_age`` at upload time.
    """
    normalized_term = F.lower(clean_text(F.col("search_term")))
    keyed_requests = requests.withColumns(
        {"term": normalized_term, "scraped_at": F.col("uploaded_at")}
    )
    listings = get_priced_listings(archive).join(
        keyed_requests.select("site", "term").distinct(), ["site", "term"], "left_semi"
    )
    candidates = with_unit_prices(listings).withColumn(
        "unweighed", F.col("price_per_kg").isNull()
    )
    sort_columns = ["unweighed", "price_per_kg", "price", "run_id", "row_pos"]
    cheapest_listings = first_per_key(
        candidates, ["site", "term", "scraped_at"], sort_columns
    )
    offers = staged(
        cheapest_listings.select("site", "term", "scraped_at", *_QUOTE_COLUMNS)
    )

    quoted_at = F.col("latest.scraped_at")
    return as_of_join(
        keyed_requests, offers, ["site", "term"], "scraped_at", within=None, block=WEEK
    ).select(
        *requests.columns,
        quoted_at.alias("quoted_at"),
        *(F.col("latest")[name].alias(name) for name in _QUOTE_COLUMNS),
        F.coalesce(
            exceeds_duration(max_age, quoted_at, F.col("uploaded_at")), F.lit(True)
        ).alias("needs_search"),
    )


def quote_uploads_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_age: timedelta = WEEK,
) -> DataFrame:
    """Quote the last known price of every uploaded term at each selected retailer, without a new scrape.

    Writes ``quotes``, ``searches_needed`` for terms with no quote within ``max_age``, and
    ``unquoted_uploads`` for unreadable uploads.
    """
    out_dir, archive = resolve_output_folder(spark, out_dir), read_archive(
        spark, data_dir
    )
    sheets = staged(decode_uploads(read_table(spark, data_dir, "term_workbooks")))
    requests = extract_search_terms(sheets, "uploaded_at", "selected_sites").select(
        "workbook_id",
        "term_pos",
        F.explode(selected_site_names(get_retailers())).alias("site"),
        "search_term",
        "uploaded_at",
    )
    quotes = save(
        quote_terms(requests, archive, max_age).drop("uploaded_at"), f"{out_dir}/quotes"
    )
    searches_needed = quotes.filter("needs_search").select(
        "workbook_id", "term_pos", "site", "search_term"
    )
    run_in_parallel(
        spark,
        lambda: save(searches_needed, f"{out_dir}/searches_needed"),
        lambda: save(rejected_uploads(sheets), f"{out_dir}/unquoted_uploads"),
    )
    return quotes
