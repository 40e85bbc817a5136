"""Audit scrape runs by reconciling planned requests with captured pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.times import seconds_between
from pricecrate.operators.joins import bloom_filter_by_runs, lookup
from pricecrate.plans.master import filter_finished_runs, build_price_rows, stopped
from pricecrate.plans.pages import (
    LOCATION,
    RESULTS,
    Layouts,
    card_marker_layouts,
    limited_cards_layouts,
    is_allowed_attempt,
    is_ready,
    parse_pages,
    stage_pages,
)
from pricecrate.plans.requests import with_visit_order, plan_requests, with_outcomes
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sites import (
    DELIVERY_PINCODE,
    DMART,
    JIOMART,
    JIOMART_LOCATION,
    SITES,
    Site,
    is_site_in,
    value_by_site,
    get_retailers,
)
from pricecrate.sources.inputs import read_scrape_inputs, read_sites, read_table
from pricecrate.sources.table import save

_REQUEST_KEY = ("run_id", "site", "term_pos", "search_term")


def _get_request_outcomes(
    captures: DataFrame, terms: DataFrame, runs: DataFrame, sites: list[Site]
) -> DataFrame:
    return with_outcomes(
        plan_requests(runs, terms, sites),
        parse_pages(captures, limited_cards_layouts(sites)),
        sites,
    )


def request_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each run's search requests in the order a collector executes them."""
    sites = read_sites(spark, data_dir)
    runs = read_table(spark, data_dir, "scrape_runs")
    terms = read_table(spark, data_dir, "run_terms")
    requests = plan_requests(runs, terms, sites).select(*_REQUEST_KEY)
    return save(
        with_visit_order(requests, "request_pos", sites),
        f"{resolve_output_folder(spark, out_dir)}/requests",
    )


def missing_requests(
    spark: SparkSession, data_dir: str, sites: Sequence[Site] = SITES
) -> DataFrame:
    """List the planned searches that produced no price rows, with the step at which each failed."""
    outcomes = _get_request_outcomes(
        *read_scrape_inputs(spark, data_dir), read_sites(spark, data_dir, sites)
    )
    return outcomes.filter(F.col("reason").isNotNull()).select(*_REQUEST_KEY, "reason")


def resume_stopped_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue the searches of stopped runs that have no ready page and still have attempts remaining."""
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    sites = read_sites(spark, data_dir)
    outcomes = _get_request_outcomes(
        bloom_filter_by_runs(captures, stopped(runs)), terms, stopped(runs), sites
    )
    next_attempt = F.coalesce("last_attempt", F.lit(0)) + 1
    is_pending = ~F.col("ready").eqNullSafe(True) & (
        next_attempt <= value_by_site(sites, lambda site: site.max_attempts)
    )
    queue = staged(
        outcomes.filter(is_pending).select(
            *_REQUEST_KEY, next_attempt.alias("next_attempt")
        )
    )
    return save(
        with_visit_order(queue, "queue_pos", sites),
        f"{resolve_output_folder(spark, out_dir)}/open_requests",
    )


def term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's hit rate per retailer over finished runs; ``barren`` flags terms that never return rows."""
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    sites = get_retailers(read_sites(spark, data_dir))
    has_results = F.col("reason").isNull()
    hit_rates = (
        F.avg(F.when(is_site_in([site]), has_results.cast("int"))).alias(
            f"{site.name.lower()}_share"
        )
        for site in sites
    )
    return (
        _get_request_outcomes(captures, terms, filter_finished_runs(runs), sites)
        .groupBy("search_term")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(has_results).alias("answered"),
            *hit_rates,
        )
        .withColumn("barren", F.col("answered") == 0)
    )


def unrequested_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results pages that no run requested, with the first matching reason. Does not read the HTML."""
    sites = read_sites(spark, data_dir)
    results = read_table(spark, data_dir, "captures").filter(F.col("kind") == RESULTS)
    term_counts = (
        read_table(spark, data_dir, "run_terms")
        .dropna()
        .groupBy("run_id", "search_term")
        .count()
    )
    results_with_run = results.join(
        read_table(spark, data_dir, "scrape_runs"), "run_id", "left"
    )
    reason = (
        F.when(F.col("started_at").isNull(), "unknown_run")
        .when(~is_site_in(sites), "unknown_site")
        .when(
            ~F.array_contains("selected_sites", F.col("site")).eqNullSafe(True),
            "site_not_selected",
        )
        .when(
            is_site_in(get_retailers(sites)) & F.col("count").isNull(),
            "term_not_listed",
        )
        .when(~is_allowed_attempt(sites), "extra_attempt")
        .when(F.col("captured_at") > F.col("stopped_at"), "after_stop")
    )
    return (
        lookup(results_with_run, term_counts, ["run_id", "search_term"], "left")
        .select("capture_id", "run_id", "site", "search_term", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def retry_outcomes(spark: SparkSession, data_dir: str, site: Site = DMART) -> DataFrame:
    """Report each search's first successful attempt, prior failures and time lost to retries (DMart by default)."""
    captures = read_table(spark, data_dir, "captures")
    attempts = captures.filter(
        is_allowed_attempt([site]) & F.col("search_term").isNotNull()
    )
    searches = (
        parse_pages(attempts, card_marker_layouts([site]))
        .groupBy("run_id", "search_term")
        .agg(
            F.min(
                F.when(is_ready(), F.struct("attempt", "capture_id", "captured_at"))
            ).alias("winner"),
            F.min("captured_at").alias("first_at"),
            F.collect_set("attempt").alias("attempts"),
        )
    )
    first_success = F.col("winner")
    failed_attempts = F.filter(
        "attempts",
        lambda attempt: first_success.isNull() | (attempt < first_success["attempt"]),
    )
    return searches.select(
        "run_id",
        "search_term",
        first_success["attempt"].alias("winning_attempt"),
        first_success["capture_id"].alias("capture_id"),
        F.size(failed_attempts).alias("failed_attempts"),
        seconds_between(F.col("first_at"), first_success["captured_at"]).alias(
            "seconds_lost"
        ),
    )


def get_run_durations(captures: DataFrame) -> DataFrame:
    """Return each run's capture count and the elapsed time between its first and last capture."""
    return (
        captures.select("run_id", "capture_id", "captured_at")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("capture_count"),
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
        )
        .withColumn("seconds", seconds_between(F.col("first_at"), F.col("last_at")))
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each run took, from its first capture to its last."""
    return get_run_durations(read_table(spark, data_dir, "captures"))


def location_layout() -> Layouts:
    """Return the layout for parsing JioMart's delivery location page."""
    return {(JIOMART.name, LOCATION): JIOMART_LOCATION}


def check_delivery_locations(pages: DataFrame, pincode: str) -> DataFrame:
    """Return the delivery location on each parsed location page, and whether it contains ``pincode``."""
    delivery_text = F.get("records", 0)["location"]
    has_pincode = F.coalesce(delivery_text.contains(pincode), F.lit(False))
    return (
        pages.filter(F.col("kind") == LOCATION)
        .select(
            "capture_id",
            "run_id",
            "captured_at",
            delivery_text.alias("delivery_text"),
            has_pincode.alias("pincode_ok"),
        )
        .distinct()
    )


def jiomart_location_check(
    spark: SparkSession, data_dir: str, pincode: str = DELIVERY_PINCODE
) -> DataFrame:
    """Check that JioMart showed prices for the expected delivery pincode. Mismatches are flagged, not filtered out."""
    pages = parse_pages(read_table(spark, data_dir, "captures"), location_layout())
    return check_delivery_locations(pages, pincode).drop("captured_at")


def run_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pincode: str = DELIVERY_PINCODE,
) -> DataFrame:
    """Summarize each run in one row: total and missing requests, failed pages, master rows, location and duration."""
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    sites = read_sites(spark, data_dir)
    pages = stage_pages(
        parse_pages(captures, limited_cards_layouts(sites) | location_layout()).drop(
            "html", "url", "error"
        )
    )
    requests = plan_requests(runs, terms, sites)
    newest_first = F.struct(-F.unix_micros("captured_at"), "capture_id")

    metric_dfs = [
        with_outcomes(requests, pages, sites)
        .groupBy("run_id")
        .agg(F.count("*").alias("requests"), F.count("reason").alias("missing")),
        pages.dropna(subset="reason")
        .groupBy("run_id")
        .agg(F.count_distinct("capture_id").alias("quarantined")),
        build_price_rows(pages, filter_finished_runs(requests), sites)
        .groupBy("run_id")
        .agg(F.count("*").alias("master_rows")),
        check_delivery_locations(pages, pincode)
        .groupBy("run_id")
        .agg(F.min_by("pincode_ok", newest_first).alias("pincode_ok")),
        run_durations(spark, data_dir),
    ]
    report = runs.select("run_id", F.col("stopped_at").isNotNull().alias("stopped"))
    for metric_df in metric_dfs:
        report = report.join(metric_df, "run_id", "left")
    count_columns = ["requests", "missing", "quarantined", "master_rows"]
    report = report.fillna(0, count_columns).select(
        "run_id", "stopped", *count_columns, "pincode_ok", "seconds"
    )
    return save(report, f"{resolve_output_folder(spark, out_dir)}/run_report")
