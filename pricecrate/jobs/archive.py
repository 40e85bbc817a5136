"""Incremental updates to stored master rows: append new runs, replace reprocessed ones, and merge late pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.text import NOT_AVAILABLE
from pricecrate.layout import (
    MASTER_COLUMNS,
    MASTER_KEY,
    POSITION_COLUMNS,
    custom_site_columns,
)
from pricecrate.operators.extraction import small_batches
from pricecrate.operators.incremental import NUM_BUCKETS, DerivedTable
from pricecrate.operators.joins import lookup
from pricecrate.plans.master import (
    build_archive_table,
    filter_finished_runs,
    build_finished_price_rows,
    build_master_table,
    build_price_rows,
)
from pricecrate.plans.pages import (
    LINEAGE_COLUMNS,
    SEARCH_KEY,
    select_latest_parse,
    is_allowed_attempt,
    is_late,
    parse_price_pages,
)
from pricecrate.plans.requests import plan_requests
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import SITES, Site, get_markets, is_site_in
from pricecrate.sources.inputs import read_scrape_inputs, read_table
from pricecrate.sources.table import Table, save


def _seed_and_build(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Seed ``table`` from the archive if it doesn't exist, and build the finished runs' rows in parallel."""
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    prices_df, _ = run_in_parallel(
        spark,
        lambda: staged(build_finished_price_rows(captures, terms, runs)),
        lambda: table.exists()
        or table.append(read_table(spark, data_dir, "master_archive")),
    )
    return build_archive_table(prices_df), filter_finished_runs(runs).select("run_id")


def append_master_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the finished runs' master rows to the append-only ``price_log``, which is seeded from the archive."""
    price_log = Table(spark, f"{resolve_output_folder(spark, out_dir)}/price_log")
    new_rows_df, _ = _seed_and_build(spark, data_dir, price_log)
    return price_log.append(new_rows_df).read()


def merge_runs_into_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the finished runs into a copy of the archive, replacing all existing rows of each run.

    Only the new rows and their run ids are written; the rest of the table isn't rewritten.
    """
    archive = Table(spark, f"{resolve_output_folder(spark, out_dir)}/master_archive")
    return archive.replace(*_seed_and_build(spark, data_dir, archive)).read()


class IncrementalMaster:
    """A master table that is maintained incrementally from captures that may arrive out of order.

    Every capture is parsed once. A new page or menu recomputes only its own search, from the parsed
    pages stored alongside the table. Runs and terms are reloaded from ``data_dir`` for each batch.
    The HTML of a results page without cards is retained, since updated selectors may still find some.

    Args:
        selector_version: The version of the selectors in ``sites``, stored in the ``reading`` column.
            If a page was parsed with several versions, the highest takes precedence.
        traced: Whether each row includes the lineage of its results page: ``capture_id`` and ``markup_version``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        path: str,
        buckets: int = NUM_BUCKETS,
        sites: Sequence[Site] = SITES,
        selector_version: int = 1,
        traced: bool = False,
    ):
        def derive_master(
            pages: DataFrame, runs: DataFrame, terms: DataFrame
        ) -> DataFrame:
            prices_df = build_price_rows(
                select_latest_parse(pages, selector_version),
                plan_requests(filter_finished_runs(runs), terms, sites),
                sites,
            )
            return build_master_table(prices_df, sites, self._origin)

        self._origin = LINEAGE_COLUMNS if traced else ()
        self._sites = sites
        self._reading = selector_version
        self._table = DerivedTable(
            spark,
            path,
            scope=["run_id", "site", "sheet_term"],
            derive=derive_master,
            context=lambda: [
                read_table(spark, data_dir, name)
                for name in ("scrape_runs", "run_terms")
            ],
            result_key=lambda scopes: scopes.toDF("run_id", "source", "search_term"),
            buckets=buckets,
            new_columns=custom_site_columns(sites),
        )
        self.rereads = Table(spark, f"{path}_rereads")

    def merge(self, captures: DataFrame) -> None:
        """Merge a batch of captures."""
        sheet_term = F.when(
            is_site_in(get_markets(self._sites)), NOT_AVAILABLE
        ).otherwise(F.col("search_term"))
        passthrough_cols = map(F.col, ("captured_at", "delivered_at", "reason", "html"))
        extra_cols = [
            sheet_term.alias("sheet_term"),
            F.lit(self._reading).alias("reading"),
            *passthrough_cols,
        ]
        with small_batches(captures.sparkSession):
            self._table.merge(parse_price_pages(captures, self._sites, extra_cols))

    def reread(self, captures: DataFrame, is_outdated: Column) -> None:
        """Reparse outdated pages from ``captures``, falling back to the retained HTML if a capture no longer exists.

        Writes one row per selector version, site and kind to ``rereads``. It counts all ``pages``, those that now
        have records (``recovered``), those that no longer have any (``broken``), and those that are unavailable
        and keep their previous parse result (``gone``).
        """
        facts = self._table.facts
        if not facts.exists():
            return
        available_df = captures.filter(is_outdated)
        failed_df = facts.read().filter(is_outdated & F.col("reason").isNotNull())
        retained_df = failed_df.select(
            *(name for name in failed_df.columns if name in available_df.columns)
        )
        fallback_df = retained_df.join(
            available_df, "capture_id", "left_anti"
        ).dropDuplicates(["capture_id"])
        self.merge(available_df.unionByName(fallback_df, allowMissingColumns=True))

        report_df = _reparse_counts(
            facts.read().filter(is_outdated & is_allowed_attempt(self._sites)),
            self._reading,
        )
        self.rereads.replace(
            report_df,
            captures.sparkSession.range(1).select(
                F.lit(self._reading).alias("reading")
            ),
        )

    def rebuild(self, site_names: Sequence[str]) -> None:
        """Apply the current rules to the given sites' stored pages without reparsing. A removed site yields no rows."""
        if self._table.facts.exists():
            self._table.refresh(
                self._table.facts.read().filter(F.col("site").isin(*site_names))
            )

    def failed_pages(self) -> DataFrame:
        """Return the fetched results pages where the latest selectors found no card, with the reason and the HTML."""
        pages = self._table.facts.read()
        latest_versions_df = pages.groupBy("capture_id").agg(
            F.max("reading").alias("reading")
        )
        failed_df = pages.filter(F.col("reason").isNotNull()).join(
            latest_versions_df, latest_versions_df.columns, "left_semi"
        )
        return failed_df.select(
            "capture_id", *SEARCH_KEY, "attempt", "reason", "html"
        ).dropDuplicates(["capture_id"])

    def late_changes(self) -> DataFrame:
        """Return the changes caused by late captures. Derived from the stored pages, so repeated merges don't affect it."""
        on_time_df, affected_searches_df = self._table.derive_around(
            self._table.facts.read().filter(is_late()), counting=~is_late()
        )
        return diff_master_tables(
            on_time_df,
            lookup(
                self.read(),
                affected_searches_df,
                affected_searches_df.columns,
                "left_semi",
            ),
        )

    def read(self) -> DataFrame:
        """Read the current master table, excluding the columns of removed sites."""
        columns = (
            *POSITION_COLUMNS,
            *MASTER_COLUMNS,
            *custom_site_columns(self._sites),
            *self._origin,
        )
        return self._table.read().select("run_id", *columns)


def _reparse_counts(pages: DataFrame, selector_version: int) -> DataFrame:
    is_current_version = F.col("reading") == selector_version
    before = F.col("before")
    after = F.col("after")
    comparison_df = pages.groupBy("site", "kind", "capture_id").agg(
        F.max_by("found", F.when(~is_current_version, F.col("reading"))).alias(
            "before"
        ),
        F.max(F.when(is_current_version, F.col("found"))).alias("after"),
    )
    previously_parsed_df = comparison_df.filter(before.isNotNull())
    return previously_parsed_df.groupBy(
        F.lit(selector_version).alias("reading"), "site", "kind"
    ).agg(
        F.count("*").alias("pages"),
        F.count_if((before == 0) & (after > 0)).alias("recovered"),
        F.count_if((before > 0) & (after == 0)).alias("broken"),
        F.count_if(after.isNull()).alias("gone"),
    )


def diff_master_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows that differ between two master tables, with the new values, or the old ones for a ``delete``."""
    value_cols = [name for name in MASTER_COLUMNS if name not in MASTER_KEY]
    before, after = F.col("before"), F.col("after")
    joined_df = old_df.select(*MASTER_KEY, F.struct(*value_cols).alias("before")).join(
        new_df.select(*MASTER_KEY, F.struct(*value_cols).alias("after")),
        list(MASTER_KEY),
        "full",
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_df = joined_df.filter(~before.eqNullSafe(after)).withColumns(
        {"change": change_type, "values": F.coalesce(after, before)}
    )
    return changed_df.select("*", "values.*").select(
        "change", "run_id", *POSITION_COLUMNS, *MASTER_COLUMNS
    )


def merge_late_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the master table from on-time captures, merge the late-arriving ones, and write a change log.

    The job is idempotent: a rerun, even after an interruption, produces the same master table and change log.
    """
    captures = read_table(spark, data_dir, "captures")
    out_dir = resolve_output_folder(spark, out_dir)
    master = IncrementalMaster(spark, data_dir, f"{out_dir}/live_master")
    master.merge(captures.filter(~is_late()))
    master.merge(captures.filter(is_late()))
    return save(master.late_changes(), f"{out_dir}/master_changes")
