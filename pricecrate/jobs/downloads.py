"""Write price rows to downloadable site and master workbooks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.jobs.outputs import site_progress, filter_captures_before_stop
from pricecrate.layout import (
    DOWNLOAD_SUFFIX,
    MASTER,
    POSITION_COLUMNS,
    master_headers,
    site_headers,
)
from pricecrate.operators.ordered import position_block
from pricecrate.plans.master import (
    filter_finished_runs,
    master_columns,
    build_price_rows,
    sheet_source,
    sheet_term,
    stopped,
)
from pricecrate.plans.pages import parse_price_pages, stage_pages
from pricecrate.plans.requests import plan_requests, selected_site_names
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sites import SITES, Site, value_by_site
from pricecrate.sources.files import VersionedFileSet
from pricecrate.sources.inputs import read_scrape_inputs, read_sites
from pricecrate.sources.workbooks import (
    HEADER_ROW,
    MAX_DATA_ROWS,
    data_row_position,
    read_exported_workbooks,
    write_workbooks,
)

JOBS_PER_FOLDER_BITS = 10


def download_name() -> Column:
    """Return the download file name for each ``output``."""
    return F.concat("output", F.lit(DOWNLOAD_SUFFIX)).alias("download_name")


def expand_job_outputs(
    jobs: DataFrame, key_col: str, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Explode each job into one ``output`` row per selected site, plus the master if any site is selected."""
    outputs = F.explode(F.array_append(selected_site_names(sites), MASTER)).alias(
        "output"
    )
    return jobs.filter(F.size(selected_site_names(sites)) > 0).select(key_col, outputs)


def write_price_sheets(
    rows: DataFrame,
    expected: DataFrame,
    name: Column,
    rows_per_workbook: int,
    folder: str,
    sites: Sequence[Site] = SITES,
    has_master: Column | bool = True,
    has_own: Column | bool = True,
) -> DataFrame:
    """Write each price row to its site's sheet if ``has_own`` is true, and to its job's master if ``has_master`` is."""
    term, source = sheet_term(), sheet_source()
    outputs = F.concat(
        _singleton_array_if(has_own, F.col("site")),
        _singleton_array_if(has_master, F.lit(MASTER)),
    )
    site_cells = F.concat(F.array(term), "cells", F.array(source))
    cells = F.when(
        F.col("output") == MASTER, F.array(*master_columns(sites))
    ).otherwise(site_cells)
    sheet_rows = rows.withColumn("output", F.explode(outputs)).select(
        *expected.columns,
        value_by_site(sites, lambda site: site.rank).alias("rank"),
        *POSITION_COLUMNS,
        cells.alias("cells"),
    )
    headers = {site.name: site_headers(site) for site in sites} | {
        MASTER: master_headers(sites)
    }
    block = F.struct("rank", position_block("term_pos"))
    sort_cols = ["rank", *POSITION_COLUMNS]
    return write_workbooks(
        sheet_rows, expected, block, sort_cols, headers, name, rows_per_workbook, folder
    )


def _singleton_array_if(condition: Column | bool, value: Column) -> Column:
    return F.array_repeat(value, F.when(F.lit(condition), 1).otherwise(0))


def expected_run_outputs(
    captures: DataFrame, runs: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Return one row per expected ``output`` of each run. Stopped runs omit skipped sites and the master."""
    visited_sites = site_progress(captures, stopped(runs), sites).filter(
        F.col("status") != "skipped"
    )
    return expand_job_outputs(filter_finished_runs(runs), "run_id", sites).union(
        visited_sites.select("run_id", "site")
    )


def run_file_name() -> Column:
    """Return the path of workbook ``file_no`` of a run's ``output``, relative to its file set version."""
    part_dir = F.when(
        F.col("file_no") > 0, F.format_string("part%d/", "file_no")
    ).otherwise("")
    return F.format_string(
        "%d/%d/%s%s",
        F.shiftright("run_id", JOBS_PER_FOLDER_BITS),
        "run_id",
        part_dir,
        download_name(),
    )


def read_delivered_rows(
    manifest: DataFrame, rows_per_workbook: int = MAX_DATA_ROWS
) -> DataFrame:
    """Read back the rows of the run workbooks in ``manifest``, with the header at ``row_pos`` -1."""
    is_header = F.col("sheet_row") == HEADER_ROW
    sheet_rows = read_exported_workbooks(
        manifest, "run_id", "output", "file_no"
    ).filter(~is_header | (F.col("file_no") == 0))
    row_pos = F.when(is_header, -1).otherwise(data_row_position(rows_per_workbook))
    return sheet_rows.select(
        "run_id", "output", download_name(), row_pos.alias("row_pos"), "cells"
    )


def publish_run_workbooks(
    rows: DataFrame,
    captures: DataFrame,
    runs: DataFrame,
    sites: Sequence[Site],
    out_dir: str,
    rows_per_workbook: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Publish the price ``rows`` of ``runs`` as workbooks in ``run_downloads`` and return the manifest.

    Replaces all existing workbooks for these runs. Stopped runs omit skipped sites and the master.
    """
    expected_outputs = expected_run_outputs(captures, runs, sites)
    file_name = run_file_name()
    has_master = F.col("stopped_at").isNull()
    write_fn = partial(
        write_price_sheets,
        rows,
        expected_outputs,
        file_name,
        rows_per_workbook,
        sites=sites,
        has_master=has_master,
    )
    return VersionedFileSet(rows.sparkSession, f"{out_dir}/run_downloads").publish(
        write_fn, runs.select("run_id")
    )


def deliver_run_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_workbook: int = MAX_DATA_ROWS,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Write one workbook per run and visited site, plus a master workbook for each run that was not stopped.

    The manifest is stored in the ``run_downloads/listing`` table. Returns the rows read back from the files, with
    the header at ``row_pos`` -1.
    """
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    sites = read_sites(spark, data_dir, sites)
    pages = stage_pages(
        filter_captures_before_stop(
            parse_price_pages(captures, sites, also=[F.col("captured_at")]), runs
        )
    )
    price_rows = staged(
        build_price_rows(pages, plan_requests(runs, terms, sites), sites)
    )
    manifest = publish_run_workbooks(
        price_rows,
        captures,
        runs,
        sites,
        resolve_output_folder(spark, out_dir),
        rows_per_workbook,
    )
    return read_delivered_rows(manifest, rows_per_workbook)
