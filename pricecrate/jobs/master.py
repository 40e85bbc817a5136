"""The main pipeline and related jobs that build the site tables and master table for entire runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.jobs.downloads import publish_run_workbooks, download_name
from pricecrate.jobs.outputs import RunOutputs, site_progress
from pricecrate.layout import MASTER, POSITION_COLUMNS
from pricecrate.plans.master import (
    filter_finished_runs,
    build_finished_price_rows,
    sheet_source,
    sheet_term,
    stopped,
)
from pricecrate.plans.requests import with_visit_order, selected_site_names
from pricecrate.session import staged
from pricecrate.sites import SITES, SITES_WITH_REDESIGNS, Site
from pricecrate.sources.inputs import read_scrape_inputs, read_sites, read_table
from pricecrate.sources.table import save


def master_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Extract prices for the selected sites of every finished run and union them into the 26-column master table.

    Writes one table per site, ``master`` and ``failed_run_pages``. A run that already exists in
    ``out_dir`` is overwritten in all of them, so deselected sites leave no stale rows.
    """
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    outputs = RunOutputs(spark, out_dir, sites)
    outputs.publish(captures, terms, filter_finished_runs(runs))
    return outputs.master.read()


def master_across_redesigns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sites: Sequence[Site] = SITES_WITH_REDESIGNS,
) -> DataFrame:
    """Build the master table across site redesigns, parsing each page with the selectors valid at capture time.

    Writes the same tables as ``master_prices``. Each master row also includes the ``capture_id`` and
    ``markup_version`` of its results page. A page is quarantined as ``no_cards`` if no valid markup version finds
    any cards, or as ``no_version`` if no version was valid at capture time.
    """
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    outputs = RunOutputs(spark, out_dir, sites, traced=True)
    outputs.publish(captures, terms, filter_finished_runs(runs))
    return outputs.master.read()


def master_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master row's position in its run's sheet, ordered by site, term, card, and pack or variety."""
    numbered_rows = with_visit_order(
        staged(
            build_finished_price_rows(*read_scrape_inputs(spark, data_dir)).drop(
                "cells"
            )
        ),
        "row_pos",
    )
    return numbered_rows.select(
        "run_id", sheet_source(), *POSITION_COLUMNS, sheet_term(), "row_pos"
    )


def stopped_run_outputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the partial results of stopped runs, without a master, and report each site's status and row count."""
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    sites = read_sites(spark, data_dir)
    outputs = RunOutputs(spark, out_dir, sites)
    outputs.publish(captures, terms, stopped(runs))
    progress = site_progress(
        read_table(spark, data_dir, "captures"), stopped(runs), sites
    )
    row_counts = outputs.row_counts().withColumnRenamed("output", "site")
    return progress.join(row_counts, ["run_id", "site"], "left").fillna(
        {"row_count": 0}
    )


def output_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the tables and workbooks of all runs, list each run's expected downloads, and flag the empty ones.

    The persisted ``manifest`` also records each output's ``table`` path and workbook ``location``.
    """
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    sites = read_sites(spark, data_dir)
    outputs = RunOutputs(spark, out_dir, sites)
    workbooks = publish_run_workbooks(
        outputs.publish(captures, terms, runs), captures, runs, sites, outputs.folder
    )

    join_keys = ["run_id", "output"]
    expected_outputs = runs.select(
        "run_id",
        F.explode(F.array_append(selected_site_names(sites), MASTER)).alias("output"),
    )
    first_parts = workbooks.filter(F.col("file_no") == 0).select(*join_keys, "location")
    table_paths = F.create_map(
        *(
            F.lit(item)
            for name, table in outputs.tables.items()
            for item in (name, table.path)
        )
    )
    manifest = (
        expected_outputs.join(outputs.row_counts(), join_keys, "left")
        .join(first_parts, join_keys, "left")
        .select(
            *join_keys,
            download_name(),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            F.col("row_count").isNull().alias("missing"),
            table_paths[F.col("output")].alias("table"),
            "location",
        )
    )
    return save(manifest, f"{outputs.folder}/manifest").drop("table", "location")
