"""Output tables of scrape runs: one table per site, the master table and the quarantine table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecrate.layout import MASTER, custom_site_columns
from pricecrate.operators.columns import union_all
from pricecrate.operators.joins import bloom_filter_by_runs
from pricecrate.plans.master import (
    filter_finished_runs,
    build_master_table,
    build_price_rows,
    site_table,
    stopped,
)
from pricecrate.plans.pages import (
    LINEAGE_COLUMNS,
    failed_pages,
    limited_cards_layouts,
    menu_layouts,
    parse_pages,
    stage_pages,
)
from pricecrate.plans.requests import plan_requests, selected_site_names
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import SITES, Site, value_by_site
from pricecrate.sources.table import Table


def filter_captures_before_stop(captures: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter captures or pages to the sites selected by ``runs``, dropping any captured after their run stopped."""
    joined = captures.join(
        runs.select("run_id", "selected_sites", "stopped_at"), "run_id"
    )
    is_before_stop = F.col("stopped_at").isNull() | (
        F.col("captured_at") <= F.col("stopped_at")
    )
    return joined.filter(
        F.array_contains("selected_sites", F.col("site")) & is_before_stop
    ).select(*captures.columns)


def site_progress(
    captures: DataFrame, runs: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Return the ``status`` of each selected site in the given stopped ``runs``.

    Sites are visited in rank order, so the last one with a capture is ``interrupted``. Other sites
    with captures are ``finished``, and the rest are ``skipped``.
    """
    visits = (
        filter_captures_before_stop(
            captures.select("run_id", "site", "captured_at"), runs
        )
        .select("run_id", "site")
        .distinct()
    )
    ranked_visits = visits.withColumn(
        "rank", value_by_site(sites, lambda site: site.rank)
    )
    planned_visits = runs.select(
        "run_id", F.explode(selected_site_names(sites)).alias("site")
    ).join(ranked_visits, ["run_id", "site"], "left")
    is_last_visited = F.col("rank") == F.max("rank").over(Window.partitionBy("run_id"))
    status = (
        F.when(F.col("rank").isNull(), "skipped")
        .when(is_last_visited, "interrupted")
        .otherwise("finished")
    )
    return planned_visits.select("run_id", "site", status.alias("status"))


class RunOutputs:
    """Manages the tables in one output folder. Writes overwrite existing rows by ``run_id``.

    The master schema evolves to include the columns of any new site. If ``traced`` is set, master rows also include
    lineage columns that identify their source page.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        sites: Sequence[Site] = SITES,
        traced: bool = False,
    ):
        self._spark = spark
        self._sites = sites
        self._origin = LINEAGE_COLUMNS if traced else ()
        self.folder = resolve_output_folder(spark, out_dir)
        self.master = Table(spark, f"{self.folder}/master")
        self.quarantine = Table(spark, f"{self.folder}/failed_run_pages")
        self.tables = {
            site.name: Table(spark, f"{self.folder}/{site.name.lower()}")
            for site in sites
        }
        self.tables[MASTER] = self.master

    def publish(
        self, captures: DataFrame, terms: DataFrame, runs: DataFrame
    ) -> DataFrame:
        """Process ``runs``, overwrite all of their existing outputs, and return their price rows.

        A stopped run keeps the site rows collected before the stop, but gets no master rows. Each page is
        parsed once for all tables. Other runs are unaffected.
        """
        return self.store(self.parse(captures, runs), terms, runs)

    def parse(self, captures: DataFrame, runs: DataFrame) -> DataFrame:
        """Parse the pages of ``runs`` (first step of ``publish``).

        The result may include a few pages of other runs due to Bloom filter false positives.
        """
        parsed_pages = parse_pages(
            bloom_filter_by_runs(captures, runs),
            limited_cards_layouts(self._sites) | menu_layouts(self._sites),
        )
        # Only stopped runs need the stop time filter, so skip the join to runs when there are none.
        pages = (
            parsed_pages
            if stopped(runs).isEmpty()
            else filter_captures_before_stop(parsed_pages, runs)
        )
        return stage_pages(pages.drop("url", "delivered_at"))

    def store(
        self,
        pages: DataFrame,
        terms: DataFrame,
        runs: DataFrame,
        watch_master: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write the output tables and return the price rows (second step of ``publish``).

        ``watch_master`` is applied to the master rows before they are written.
        """
        sites = self._sites
        run_ids = runs.select("run_id")
        price_rows, _ = run_in_parallel(
            self._spark,
            lambda: staged(
                build_price_rows(pages, plan_requests(runs, terms, sites), sites)
            ),
            lambda: self.quarantine.replace(
                failed_pages(filter_captures_before_stop(pages, runs)), run_ids
            ),
        )

        def write_master() -> None:
            master_df = watch_master(
                build_master_table(
                    filter_finished_runs(price_rows), sites, self._origin
                )
            )
            self.master.replace(
                master_df,
                run_ids,
                new_columns=custom_site_columns(sites) | dict.fromkeys(self._origin),
            )

        def write_site(site: Site) -> None:
            self.tables[site.name].replace(site_table(price_rows, site), run_ids)

        run_in_parallel(
            self._spark, write_master, *(partial(write_site, site) for site in sites)
        )
        return price_rows

    def rerun(
        self, captures: DataFrame, terms: DataFrame, runs: DataFrame
    ) -> DataFrame:
        """Republish ``runs`` and return master row counts before and after for each existing run and source."""
        counts_before = (
            self.master.read()
            .groupBy("run_id", "source")
            .agg(F.count("*").alias("rows_before"))
        )
        self.publish(captures, terms, runs)
        counts_after = (
            self.master.read()
            .groupBy("run_id", "source")
            .agg(F.count("*").alias("rows_after"))
        )
        return counts_before.join(counts_after, ["run_id", "source"], "left").fillna(
            {"rows_after": 0}
        )

    def row_counts(self) -> DataFrame:
        """Count the persisted rows for each ``run_id`` and ``output``."""
        output_dfs = (
            table.read().select("run_id", F.lit(name).alias("output"))
            for name, table in self.tables.items()
        )
        return (
            union_all(output_dfs)
            .groupBy("run_id", "output")
            .agg(F.count("*").alias("row_count"))
        )
