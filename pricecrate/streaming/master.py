"""Incrementally update the master table and the search queue as captures and uploads arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.text import NOT_AVAILABLE
from pricecrate.jobs.archive import IncrementalMaster
from pricecrate.jobs.uploads import (
    accepted_uploads,
    decode_uploads,
    extract_search_terms,
    rejected_uploads,
)
from pricecrate.operators.incremental import DerivedTable
from pricecrate.plans.pages import SEARCH_KEY
from pricecrate.plans.requests import selected_site_names
from pricecrate.plans.versions import is_within_intervals
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import (
    SITES,
    SITES_WITH_REDESIGNS,
    Site,
    get_markets,
    get_retailers,
)
from pricecrate.sources.inputs import read_sites
from pricecrate.sources.table import Table
from pricecrate.streaming.feed import Feed, read_feed_snapshot, run_streaming_job
from pricecrate.streaming.readings import SiteConfigVersion


def stream_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = Feed(),
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Maintain ``live_master`` as the master table of all captures received so far.

    A menu, retry or market snapshot may arrive long before or after the pages it belongs to.
    Runs and their terms must be in the data folder before their captures arrive.

    Markup versions may be added, changed or removed between restarts. The job then first reparses the pages of the
    affected sites and periods, and counts them in ``live_master_rereads``. Pages without cards are retained for this
    purpose, so they can be recovered even after their files have been removed from the feed.

    Retailers may also be added or removed, and their rules changed. A new retailer gets its columns and is backfilled
    from its pages still in the feed. Changed required fields or defaults are applied to stored pages without reparsing.
    """
    return _stream_master_table(
        spark,
        data_dir,
        f"{resolve_output_folder(spark, out_dir)}/live_master",
        feed,
        sites,
        traced=False,
    )


def stream_master_across_redesigns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = Feed(),
    sites: Sequence[Site] = SITES_WITH_REDESIGNS,
) -> DataFrame:
    """Keep ``traced_master`` in sync with ``master_across_redesigns``, even if a redesign is configured retroactively.

    Works like ``stream_master``, but each row also has the ``capture_id`` and ``markup_version`` of its source page.
    """
    return _stream_master_table(
        spark,
        data_dir,
        f"{resolve_output_folder(spark, out_dir)}/traced_master",
        feed,
        sites,
        traced=True,
    )


def _stream_master_table(
    spark: SparkSession,
    data_dir: str,
    path: str,
    feed: Feed,
    sites: Sequence[Site],
    traced: bool,
) -> DataFrame:
    config_version = SiteConfigVersion(spark, f"{path}_readings", sites)
    master = IncrementalMaster(
        spark, data_dir, path, feed.buckets, sites, config_version.number, traced
    )
    if outdated_intervals := config_version.outdated():
        master.reread(
            read_feed_snapshot(spark, data_dir, "captures", feed),
            is_within_intervals(outdated_intervals),
        )
    if changed_sites := config_version.sites_with_other_rules():
        master.rebuild(changed_sites)
    config_version.complete()
    run_streaming_job(spark, data_dir, "captures", feed, path, master.merge)
    return master.read()


def _aggregate_search_requests(requests: DataFrame) -> DataFrame:
    return requests.groupBy(*SEARCH_KEY).agg(
        F.count_distinct("workbook_id").alias("uploads"),
        F.min("uploaded_at").alias("first_requested_at"),
    )


def stream_upload_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Stream uploaded term workbooks into ``search_queue``, deduplicating searches within each run.

    Invalid workbooks are quarantined in ``rejected_arrivals``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    sites = read_sites(spark, data_dir)
    queue = DerivedTable(
        spark,
        f"{out_dir}/search_queue",
        SEARCH_KEY,
        _aggregate_search_requests,
        buckets=feed.buckets,
    )
    quarantine = Table(spark, f"{out_dir}/rejected_arrivals")

    def merge_batch(uploads: DataFrame) -> None:
        sheets = staged(decode_uploads(uploads))
        terms = extract_search_terms(sheets, "run_id", "uploaded_at", "selected_sites")
        retailer_requests = terms.withColumn(
            "site", F.explode(selected_site_names(get_retailers(sites)))
        )
        market_requests = accepted_uploads(sheets).withColumns(
            {
                "search_term": F.lit(NOT_AVAILABLE),
                "site": F.explode(selected_site_names(get_markets(sites))),
            }
        )
        columns = [*SEARCH_KEY, "workbook_id", "uploaded_at"]
        rejected = rejected_uploads(sheets)
        run_in_parallel(
            spark,
            lambda: queue.merge(
                retailer_requests.select(*columns).union(
                    market_requests.select(*columns)
                )
            ),
            lambda: quarantine.replace(rejected, rejected.select("workbook_id")),
        )

    run_streaming_job(spark, data_dir, "term_workbooks", feed, queue.path, merge_batch)
    return queue.read()
