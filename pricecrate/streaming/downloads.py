"""Incrementally update each run's downloadable workbooks as its captures arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.jobs.downloads import (
    read_delivered_rows,
    run_file_name,
    expected_run_outputs,
    write_price_sheets,
)
from pricecrate.jobs.outputs import filter_captures_before_stop
from pricecrate.layout import MASTER, POSITION_COLUMNS, master_headers, site_headers
from pricecrate.operators.columns import checksum
from pricecrate.operators.extraction import small_batches
from pricecrate.operators.incremental import NUM_BUCKETS, MAX_BATCHES, FactLog
from pricecrate.operators.joins import lookup
from pricecrate.plans.master import build_price_rows
from pricecrate.plans.pages import select_latest_parse, parse_visited_pages
from pricecrate.plans.requests import plan_requests
from pricecrate.plans.versions import is_within_intervals
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sites import SITES, Site, value_by_site
from pricecrate.sources.files import VersionedFileSet
from pricecrate.sources.inputs import read_sites, read_table
from pricecrate.sources.table import Table
from pricecrate.sources.workbooks import MAX_DATA_ROWS
from pricecrate.streaming.feed import Feed, read_feed_snapshot, run_streaming_job
from pricecrate.streaming.readings import SiteConfigVersion

_SHEET_KEY = ["run_id", "output"]
_ROW_COLUMNS = ["run_id", "site", *POSITION_COLUMNS, "search_term", "cells"]


def compute_sheet_digests(
    price_rows: DataFrame,
    outputs: DataFrame,
    sites: Sequence[Site],
    rows_per_workbook: int,
) -> DataFrame:
    """Compute a ``digest`` per run output over everything that determines its files: ``price_rows`` and layout."""
    rank = value_by_site(sites, lambda site: site.rank)
    site_checksums = price_rows.groupBy("run_id", "site").agg(
        checksum(rank, *POSITION_COLUMNS, "search_term", "cells").alias("content")
    )
    exploded = site_checksums.withColumn(
        "output", F.explode(F.array("site", F.lit(MASTER)))
    )
    sheet_checksums = exploded.groupBy(_SHEET_KEY).agg(
        checksum("site", "content").alias("content")
    )
    headers_by_site = value_by_site(
        sites, lambda site: F.lit(site_headers(site)), "output"
    )
    digest = F.xxhash64(
        F.coalesce(headers_by_site, F.lit(master_headers(sites))),
        F.lit(rows_per_workbook),
        "content",
    )
    return outputs.join(sheet_checksums, _SHEET_KEY, "left").select(
        *_SHEET_KEY, digest.alias("digest")
    )


class LiveDownloads:
    """Maintains the workbooks of all runs from captures that may arrive out of order.

    Each capture is parsed once into a narrow fact log of pages. A batch rebuilds the affected runs from that log and
    writes only the sheets whose digest differs from the one in the listing. A replayed batch, or one with only
    duplicates and failed pages, therefore leaves the downloads unchanged.

    Attributes:
        files: The workbooks and their listing. The sheets of a batch replace their previous versions atomically.
        runs: For each run, a digest of the ``plan`` that its workbooks were last built from.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        path: str,
        sites: Sequence[Site] = SITES,
        rows_per_workbook: int = MAX_DATA_ROWS,
        buckets: int = NUM_BUCKETS,
        config_version: int = 1,
    ):
        self._read = partial(read_table, spark, data_dir)
        self._sites = sites
        self._rows_per_workbook = rows_per_workbook
        self._reading = config_version
        self._log = FactLog(spark, f"{path}_facts", ["run_id"], buckets=buckets)
        self.files = VersionedFileSet(spark, path)
        self.runs = Table(spark, f"{path}_runs")

    def merge(self, captures: DataFrame) -> None:
        """Merge a batch of captures."""
        pages = parse_visited_pages(captures, self._sites).withColumn(
            "reading", F.lit(self._reading)
        )
        with small_batches(captures.sparkSession):
            appended = self._log.append(pages)
        self._deliver(appended)

    def catch_up(self) -> None:
        """Rebuild runs that changed without a new capture: those added, stopped, removed or given different terms."""
        if not self.runs.exists():
            return
        plans = self._plans(self._read("scrape_runs"), self._read("run_terms"))
        stale_runs = staged(
            _get_changed_keys(plans, self.runs.read(), ["run_id"]).select("run_id")
        )
        if not stale_runs.isEmpty():
            # No checkpoint replays this step, so mark the runs stale until it completes, even if their change is reverted.
            self.runs.replace(
                stale_runs.withColumn("plan", F.lit(None).cast("bigint")), stale_runs
            )
            self._deliver(self._log.bucketed(stale_runs))
        self.files.list_superseded()

    def _plans(self, runs: DataFrame, terms: DataFrame) -> DataFrame:
        term_checksums = terms.groupBy("run_id").agg(
            checksum("term_pos", "search_term").alias("terms")
        )
        settings = F.lit(
            [
                self._reading,
                self._rows_per_workbook,
                *(site.rank for site in self._sites),
            ]
        )
        plan_digest = F.xxhash64(
            settings, "selected_sites", "stopped_at", "terms"
        ).alias("plan")
        return runs.join(term_checksums, "run_id", "left").select("run_id", plan_digest)

    def _deliver(self, changes: DataFrame) -> None:
        affected_keys, logged_pages, in_range = self._log.around(changes)
        run_ids = staged(affected_keys)
        sites = self._sites

        def filter_to_affected_runs(df: DataFrame) -> DataFrame:
            return lookup(df.filter(in_range), run_ids, ["run_id"], "left_semi")

        runs, terms = (
            staged(filter_to_affected_runs(self._read(name)))
            for name in ("scrape_runs", "run_terms")
        )
        # Not staged: these pages are already persisted in the log, and each consumer reads a different subset.
        pages = filter_captures_before_stop(
            select_latest_parse(logged_pages, self._reading), runs
        )
        price_rows = staged(
            build_price_rows(pages, plan_requests(runs, terms, sites), sites).select(
                _ROW_COLUMNS
            )
        )
        expected = compute_sheet_digests(
            price_rows,
            expected_run_outputs(pages, runs, sites),
            sites,
            self._rows_per_workbook,
        )
        published = (
            filter_to_affected_runs(self.files.listing.read())
            if self.files.listing.exists()
            else expected.limit(0)
        )
        changed_sheets = staged(
            _get_changed_keys(
                expected, published.select(expected.columns).distinct(), _SHEET_KEY
            )
        )
        if not (changed_sheets.isEmpty() and self.files.listing.exists()):
            write_fn = partial(self._write, price_rows, changed_sheets.dropna())
            self.files.publish(
                write_fn, changed_sheets.select(_SHEET_KEY), list_superseded=False
            )
        self.runs.replace(self._plans(runs, terms), run_ids)
        if self.runs.batch_count() >= MAX_BATCHES:
            self.files.listing.compact_recent()
            self.files.list_superseded()
            self.runs.compact_recent()

    def _write(
        self, price_rows: DataFrame, sheets: DataFrame, folder: str
    ) -> DataFrame:
        rows_to_write = lookup(
            price_rows,
            sheets.groupBy("run_id").agg(F.collect_set("output").alias("due")),
            ["run_id"],
        )
        output_flags = {
            "has_master": F.array_contains("due", MASTER),
            "has_own": F.array_contains("due", F.col("site")),
        }
        layout_args = run_file_name(), self._rows_per_workbook, folder, self._sites
        return staged(
            write_price_sheets(
                rows_to_write, sheets.select(_SHEET_KEY), *layout_args, **output_flags
            )
        ).join(sheets, _SHEET_KEY)


def _get_changed_keys(
    expected: DataFrame, stored: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the keys whose last column differs between the two sides, with the ``expected`` value (null if absent)."""
    expected_value = F.col(expected.columns[-1])
    joined = expected.join(stored.toDF(*key_cols, "stored"), key_cols, "full")
    return joined.filter(~(expected_value == F.col("stored")).eqNullSafe(True)).drop(
        "stored"
    )


def stream_run_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = Feed(),
    rows_per_workbook: int = MAX_DATA_ROWS,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Maintain in ``live_downloads`` the workbooks that ``deliver_run_workbooks`` would write for the captures so far.

    A run can be downloaded while it is still being collected, and a late page rewrites only its site's workbook and
    the master. Runs that were stopped, added, removed or given different terms are detected with their next capture,
    or else when the job starts or ends. Changes to ``sites`` are also detected, and their pages are reparsed if still
    in the feed. Returns the rows read back from the current files, with the header at ``row_pos`` -1.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/live_downloads"
    sites = read_sites(spark, data_dir, sites)
    config_version = SiteConfigVersion(spark, f"{path}_readings", sites)
    downloads = LiveDownloads(
        spark,
        data_dir,
        path,
        sites,
        rows_per_workbook,
        feed.buckets,
        config_version.number,
    )
    if outdated_intervals := config_version.outdated():
        downloads.merge(
            read_feed_snapshot(spark, data_dir, "captures", feed).filter(
                is_within_intervals(outdated_intervals)
            )
        )
    config_version.complete()
    if feed.every:
        downloads.catch_up()
    run_streaming_job(
        spark, data_dir, "captures", feed, downloads.runs.path, downloads.merge
    )
    downloads.catch_up()
    return read_delivered_rows(downloads.files.listing.read(), rows_per_workbook)
