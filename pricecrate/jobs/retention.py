"""Retention for the capture store: archive the prices of old runs, then delete their pages."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.operators.joins import bloom_filter_by_runs, lookup, semi_join_runs
from pricecrate.plans.master import build_master_table, build_price_rows
from pricecrate.plans.pages import (
    PRICE_PAGE_COLUMNS,
    limited_cards_layouts,
    menu_layouts,
    parse_pages,
    stage_pages,
)
from pricecrate.plans.requests import plan_requests
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import SITES, Site
from pricecrate.sources.inputs import read_scrape_inputs
from pricecrate.sources.ranges import RUNS_PER_RANGE, RunRangeStore
from pricecrate.sources.schemas import SCHEMAS
from pricecrate.sources.table import Table, save

RETENTION_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)
EXPIRED = "expired"

_LISTING_COLUMNS = ("delivered_at", "html_bytes")


def get_retention_statuses(
    captures: DataFrame, runs: DataFrame, keep_from: datetime
) -> DataFrame:
    """Return each run's distinct capture count and status: ``expired``, or the reason its pages are retained."""
    capture_stats = captures.groupBy("run_id").agg(
        F.count_distinct("capture_id").alias("captures_before"),
        F.max("delivered_at").alias("last_delivery"),
    )
    status = (
        F.when(F.col("started_at").isNull(), "unknown")
        .when(F.col("stopped_at").isNotNull(), "stopped")
        .when(F.col("last_delivery") >= F.lit(keep_from), "recent")
        .otherwise(EXPIRED)
    )
    return capture_stats.join(runs, "run_id", "left").select(
        "run_id", status.alias("status"), "captures_before"
    )


class CaptureStore:
    """Manages stored ``pages``, the price ``archive`` of expired runs, and per-capture expiry records (``verdicts``).

    Prices are archived first, then expiry records are written, and only then are pages deleted. Each step derives
    its remaining work from narrow tables, so a pass can be safely rerun after an interruption at any point, and
    reads only the page partitions that it modifies.

    An expiry record retains the few fields parsed from its page, which supports late-arriving captures: once an
    expired run passes the cutoff again, its prices are archived as if the late capture had arrived on time.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, runs_per_range: int = RUNS_PER_RANGE
    ):
        schema = f"{SCHEMAS['captures']}, html_bytes int"
        self.pages = RunRangeStore(
            spark,
            f"{base_dir}/retained_captures",
            schema,
            "capture_id",
            _LISTING_COLUMNS,
            runs_per_range,
        )
        self.archive = Table(spark, f"{base_dir}/expired_master")
        self.verdicts = Table(spark, f"{base_dir}/expired_captures")

    def known(self) -> DataFrame:
        """Return the ID, run and delivery time of every stored or expired capture. May contain duplicates."""
        columns = ["capture_id", "run_id", "delivered_at"]
        stored_captures = self.pages.index.read().select(columns)
        return (
            stored_captures.union(self.verdicts.read().select(columns))
            if self.verdicts.exists()
            else stored_captures
        )

    def add(self, captures: DataFrame) -> None:
        """Deduplicate and append the captures that are not already stored or expired."""
        if self.pages.index.exists():
            new_keys = staged(
                captures.select("capture_id", "run_id").join(
                    self.known(), "capture_id", "left_anti"
                )
            )
            if new_keys.isEmpty():
                return
            captures = bloom_filter_by_runs(captures, new_keys).join(
                new_keys, "capture_id", "left_semi"
            )
        self.pages.append(
            captures.withColumn("html_bytes", F.zeroifnull(F.octet_length("html")))
        )

    def archive_runs(
        self, runs: DataFrame, terms: DataFrame, sites: Sequence[Site] = SITES
    ) -> None:
        """Archive the master rows of ``runs`` with new pages, and mark those pages for deletion unless they failed."""
        pending = lookup(
            self.pages.index.read(), runs.select("run_id"), ["run_id"], "left_semi"
        )
        existing_records = self.verdicts.read() if self.verdicts.exists() else None
        pending = staged(
            pending.join(existing_records, "capture_id", "left_anti")
            if existing_records
            else pending
        )
        if existing_records and pending.isEmpty():
            return

        pending_runs = staged(
            runs.join(pending.select("run_id").distinct(), "run_id", "left_semi")
        )
        parsed = parse_pages(
            bloom_filter_by_runs(self.pages.read(pending), pending_runs),
            limited_cards_layouts(sites) | menu_layouts(sites),
        )
        pending_pages = pending.drop("part").join(
            parsed.select(*PRICE_PAGE_COLUMNS, "reason"),
            ["run_id", "capture_id"],
            "left",
        )
        new_records = stage_pages(
            pending_pages.withColumn("removed", F.col("reason").isNull())
        )
        pages = (
            staged(semi_join_runs(existing_records, pending_runs)).unionByName(
                new_records
            )
            if existing_records
            else new_records
        )
        price_rows = build_price_rows(
            pages, plan_requests(pending_runs, terms, sites), sites
        )
        self.archive.replace(
            build_master_table(price_rows, sites), pending_runs.select("run_id")
        )
        self.verdicts.append(new_records)

    def remove_marked(self) -> None:
        """Rewrite the partitions containing pages marked for deletion, so that no active file contains them."""
        marked_pages = staged(
            self.pages.index.read().join(
                self.verdicts.read().filter("removed"), "capture_id", "left_semi"
            )
        )
        if not marked_pages.isEmpty():
            self.pages.remove(marked_pages)

    def figures(self) -> DataFrame:
        """Return per-run counts of stored captures, deleted HTML bytes and archived rows."""
        stored_counts = (
            self.pages.index.read()
            .groupBy("run_id")
            .agg(F.count("*").alias("captures_after"))
        )
        marked_pages = self.verdicts.read().filter("removed")
        removed_bytes = marked_pages.groupBy("run_id").agg(
            F.sum("html_bytes").alias("removed_bytes")
        )
        archived_counts = (
            self.archive.read()
            .groupBy("run_id")
            .agg(F.count("*").alias("archived_rows"))
        )
        return stored_counts.join(removed_bytes, "run_id", "full").join(
            archived_counts, "run_id", "full"
        )


def expire_captures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_from: datetime = RETENTION_CUTOFF,
    runs_per_range: int = RUNS_PER_RANGE,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Archive the prices of finished runs with no delivery since ``keep_from``, and delete their pages from the store.

    The job maintains its own store, ``retained_captures``, and never modifies the input, which may be full or
    incremental. Failed pages are retained for inspection, and stopped runs are retained in full, as they may be resumed.
    Writes ``expiry_report``, and ``freed_folders`` listing the folders that the storage's retention job can now delete.
    """
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    store = CaptureStore(spark, out_dir, runs_per_range)
    store.add(captures)
    statuses = staged(get_retention_statuses(store.known(), runs, keep_from))
    store.archive_runs(
        runs.join(statuses.filter(F.col("status") == EXPIRED), "run_id", "left_semi"),
        terms,
        sites,
    )
    store.remove_marked()

    report, _ = run_in_parallel(
        spark,
        lambda: save(
            statuses.join(store.figures(), "run_id", "left").fillna(0),
            f"{out_dir}/expiry_report",
        ),
        lambda: save(store.pages.freed_folders(), f"{out_dir}/freed_folders"),
    )
    return report
