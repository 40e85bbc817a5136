"""Streaming jobs that monitor the collectors for failing sites and orphaned menus."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.times import HOUR, MINUTE, to_micros, time_slot
from pricecrate.operators.extraction import small_batches
from pricecrate.operators.incremental import DerivedTable
from pricecrate.operators.joins import as_of_join
from pricecrate.operators.ordered import first_per_key
from pricecrate.plans.pages import (
    FETCH_ERROR,
    NO_CARDS,
    OPTIONS,
    RESULTS,
    SEARCH_KEY,
    card_marker_layouts,
    is_fetched,
    is_late,
    parse_pages,
)
from pricecrate.session import resolve_output_folder
from pricecrate.sites import SITES, Site, is_site_in, get_retailers_with_column
from pricecrate.streaming.feed import Feed, run_streaming_job

_ATTEMPT_KEY = (*SEARCH_KEY, "attempt")


def hourly_failures(pages: DataFrame, min_pages: int, alert_share: float) -> DataFrame:
    """Count failed, empty and late pages per site and hour, after deduplicating captures."""
    hourly_counts = (
        pages.distinct()
        .groupBy("site", "hour_start")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(F.col("reason") == FETCH_ERROR).alias("fetch_errors"),
            F.count_if(F.col("reason") == NO_CARDS).alias("no_cards"),
            F.count_if("late").alias("late_pages"),
        )
    )
    page_count = F.col("page_count")
    failure_count = F.col("fetch_errors") + F.col("no_cards")
    return hourly_counts.withColumn(
        "alert", (page_count >= min_pages) & (failure_count >= page_count * alert_share)
    )


def stream_site_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = Feed(),
    min_pages: int = 5,
    alert_share: float = 0.5,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Maintain hourly failure counts per site in ``site_failures``, and flag hours that look like an outage."""
    aggregate_fn = partial(
        hourly_failures, min_pages=min_pages, alert_share=alert_share
    )
    path = f"{resolve_output_folder(spark, out_dir)}/site_failures"
    failures_table = DerivedTable(
        spark, path, ["hour_start", "site"], aggregate_fn, buckets=feed.buckets
    )
    hour_start = F.timestamp_micros(
        time_slot(F.col("captured_at"), HOUR) * to_micros(HOUR)
    )

    def merge_batch(captures: DataFrame) -> None:
        pages = parse_pages(captures, card_marker_layouts(sites)).withColumns(
            {"hour_start": hour_start, "late": is_late()}
        )
        with small_batches(captures.sparkSession):
            failures_table.merge(
                pages.select("capture_id", "site", "hour_start", "reason", "late")
            )

    run_streaming_job(
        spark, data_dir, "captures", feed, failures_table.path, merge_batch
    )
    return failures_table.read()


def menu_pairs(captures: DataFrame, within: timedelta) -> DataFrame:
    """As-of join each menu to the latest results page of the same search and attempt, at most ``within`` earlier."""
    dedup_key = [*_ATTEMPT_KEY, "captured_at"]
    pages = first_per_key(
        captures.filter(F.col("kind") == RESULTS).drop("kind"),
        dedup_key,
        ["capture_id"],
    )
    menus = captures.filter(F.col("kind") == OPTIONS).distinct()
    return as_of_join(
        menus, pages, _ATTEMPT_KEY, "captured_at", within, block=MINUTE
    ).select(
        F.col("capture_id").alias("menu_capture_id"),
        *_ATTEMPT_KEY,
        F.col("latest.capture_id").alias("page_capture_id"),
        (F.col("delivered_at") < F.col("latest.delivered_at")).alias("menu_first"),
    )


def stream_menu_pairing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = Feed(),
    within: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Maintain ``menu_pairs``, which maps each pack menu to the page it was opened on, regardless of arrival order.

    A menu stays unmatched until its page arrives.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/menu_pairs"
    pairs_table = DerivedTable(
        spark,
        path,
        _ATTEMPT_KEY,
        partial(menu_pairs, within=within),
        buckets=feed.buckets,
    )
    is_results_page = (
        (F.col("kind") == RESULTS) & is_fetched() & F.col("search_term").isNotNull()
    )
    is_relevant = is_site_in(get_retailers_with_column("menu")) & (
        is_results_page | (F.col("kind") == OPTIONS)
    )

    def merge_batch(captures: DataFrame) -> None:
        pairs_table.merge(
            captures.filter(is_relevant).select(
                *_ATTEMPT_KEY, "kind", "capture_id", "captured_at", "delivered_at"
            )
        )

    run_streaming_job(spark, data_dir, "captures", feed, pairs_table.path, merge_batch)
    return pairs_table.read().drop("search_term", "attempt")
