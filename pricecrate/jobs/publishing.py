"""Validate new prices against the request plan and recent price history before publishing them."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.analytics.listings import PRODUCT_KEY, get_priced_listings, read_archive
from pricecrate.functions.times import DAY, add_duration, time_bounds
from pricecrate.operators.joins import bloom_filter_by_runs, lookup
from pricecrate.operators.medians import median_from_counts, trailing_value_counts
from pricecrate.plans.master import (
    filter_finished_runs,
    master_columns,
    build_master_table,
    build_price_rows,
)
from pricecrate.plans.pages import parse_price_pages, stage_pages
from pricecrate.plans.requests import plan_requests
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import SITES, Site
from pricecrate.sources.inputs import read_scrape_inputs, read_sites
from pricecrate.sources.table import Table

PUBLISHED = "published"
INCOMPLETE = "incomplete"
IMPLAUSIBLE = "implausible"

_RUN_SITE_KEY = ["run_id", "site"]


def usual_prices(
    new_listings: DataFrame, archive: DataFrame, history: timedelta
) -> DataFrame:
    """Compute the exact ``median`` price from other runs for each run and product in the staged ``new_listings``.

    The lookback window is the ``history`` before each run's start. The overall time range of the runs is pushed
    down to the ``archive`` scan.
    """
    min_time, max_time = time_bounds(new_listings, "scraped_at", "scraped_at")
    recent_listings = get_priced_listings(
        archive.filter(
            F.col("scraped_at").between(add_duration(min_time, -history), max_time)
        )
    )
    price_counts = staged(
        recent_listings.groupBy("run_id", *PRODUCT_KEY, "scraped_at", "price").count()
    )

    # Listings of the same run and site share a timestamp, so the run's own archived counts are subtracted per site.
    # Products missing from the new listings end up with only negative counts, which produce no median.
    run_starts = staged(new_listings.select(*_RUN_SITE_KEY, "scraped_at").distinct())
    same_run_counts = lookup(
        price_counts.withColumnRenamed("scraped_at", "seen_at"),
        run_starts,
        _RUN_SITE_KEY,
    )
    seen_at = F.col("seen_at")
    started_at = F.col("scraped_at")
    excluded_counts = same_run_counts.filter(
        (seen_at >= add_duration(started_at, -history)) & (seen_at < started_at)
    )

    lookup_keys = new_listings.select("run_id", *PRODUCT_KEY, "scraped_at").distinct()
    window_counts = trailing_value_counts(
        lookup_keys, price_counts, PRODUCT_KEY, "scraped_at", "price", history
    )
    other_run_counts = window_counts.unionByName(
        excluded_counts.drop("seen_at").withColumn("count", -F.col("count"))
    )
    return median_from_counts(other_run_counts, ["run_id", *PRODUCT_KEY], "price").drop(
        "row_count"
    )


def check_price_outliers(
    price_rows: DataFrame,
    archive: DataFrame,
    sites: Sequence[Site],
    history: timedelta,
    factor: Fraction,
) -> DataFrame:
    """Count the prices ``compared`` with a historical median, and the ``implausible`` ones, per run and site.

    A price is implausible if it differs from the median by more than ``factor`` in either direction.
    """
    archive_rows = price_rows.select(
        "run_id", F.lit(0).alias("row_pos"), "started_at", *master_columns(sites)
    )
    listings = get_priced_listings(
        archive_rows.withColumnsRenamed({"started_at": "scraped_at", "source": "site"})
    )
    new_listings = staged(
        listings.select("run_id", *PRODUCT_KEY, "scraped_at", "price")
    )
    price, median = F.col("price"), F.col("median")
    is_outlier = _exceeds_ratio(price, factor, median) | _exceeds_ratio(
        median, factor, price
    )
    with_medians = lookup(
        new_listings,
        usual_prices(new_listings, archive, history),
        ["run_id", *PRODUCT_KEY],
    )
    return with_medians.groupBy(_RUN_SITE_KEY).agg(
        F.count("*").alias("compared"), F.count_if(is_outlier).alias("implausible")
    )


def check_request_coverage(requests: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Count the total ``requests`` and the ``missed`` ones (no matching price row) per run and site."""
    request_key = [*_RUN_SITE_KEY, "term_pos"]
    request_row_counts = lookup(
        requests, price_rows.groupBy(request_key).count(), request_key, "left"
    )
    missed_count = F.count_if(F.col("count").isNull())
    return request_row_counts.groupBy(_RUN_SITE_KEY).agg(
        F.count("*").alias("requests"), missed_count.alias("missed")
    )


class CheckedPrices:
    """Stores master rows that passed validation in ``published``, and failed rows with their status in ``held``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.published = Table(spark, f"{folder}/published_master")
        self.held = Table(spark, f"{folder}/held_master")

    def replace(self, master: DataFrame, checks: DataFrame, run_ids: DataFrame) -> None:
        """Overwrite ``run_ids`` in both tables, routing each row by the ``status`` of its run and site.

        The published table is updated first and atomically, so it has no failed rows even if the job is interrupted.
        """
        statuses = checks.select("run_id", F.col("site").alias("source"), "status")
        master_with_status = lookup(master, statuses, ["run_id", "source"])
        is_published = F.col("status") == PUBLISHED
        self.published.replace(
            master_with_status.filter(is_published).drop("status"), run_ids
        )
        self.held.replace(master_with_status.filter(~is_published), run_ids)

    def row_counts(self) -> DataFrame:
        """Count the persisted ``published_rows`` and ``held_rows`` for each run and site."""
        all_rows = self.published.read().unionByName(
            self.held.read(), allowMissingColumns=True
        )
        return all_rows.groupBy("run_id", F.col("source").alias("site")).agg(
            F.count_if(F.col("status").isNull()).alias("published_rows"),
            F.count("status").alias("held_rows"),
        )


def publish_checked_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_missed: Fraction = Fraction(1, 2),
    max_implausible: Fraction = Fraction(1, 10),
    factor: Fraction = Fraction(3),
    history: timedelta = 30 * DAY,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Process finished runs, publish the site tables that pass validation, hold back the rest, and return a report.

    A site table is ``incomplete`` if more than ``max_missed`` of its requests produced no rows. It is ``implausible``
    if more than ``max_implausible`` of its comparable prices differ by more than ``factor`` from the product's archive
    median over the trailing ``history``. Writes ``published_master``, ``held_master`` and ``publishing_report``. A
    rerun, even with different thresholds, overwrites its runs in all three tables and leaves other runs unchanged.
    """
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    sites, runs, out_dir = (
        read_sites(spark, data_dir, sites),
        filter_finished_runs(runs),
        resolve_output_folder(spark, out_dir),
    )
    requests = plan_requests(runs, terms, sites)
    run_ids = runs.select("run_id")
    price_rows = staged(
        build_price_rows(
            stage_pages(parse_price_pages(bloom_filter_by_runs(captures, runs), sites)),
            requests,
            sites,
        )
    )

    coverage_checks, outlier_checks = run_in_parallel(
        spark,
        lambda: staged(check_request_coverage(requests, price_rows)),
        lambda: check_price_outliers(
            price_rows, read_archive(spark, data_dir), sites, history, factor
        ),
    )
    status = (
        F.when(
            _exceeds_ratio(F.col("missed"), max_missed, F.col("requests")), INCOMPLETE
        )
        .when(
            _exceeds_ratio(F.col("implausible"), max_implausible, F.col("compared")),
            IMPLAUSIBLE,
        )
        .otherwise(PUBLISHED)
    )
    checks = staged(
        coverage_checks.join(outlier_checks, _RUN_SITE_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
    )

    checked_prices = CheckedPrices(spark, out_dir)
    checked_prices.replace(build_master_table(price_rows, sites), checks, run_ids)
    report = checks.join(checked_prices.row_counts(), _RUN_SITE_KEY, "left").fillna(0)
    return Table(spark, f"{out_dir}/publishing_report").replace(report, run_ids).read()


def _exceeds_ratio(value: Column, ratio: Fraction, baseline: Column) -> Column:
    return value * ratio.denominator > baseline * ratio.numerator
