"""Convert uploaded search term lists into downloadable price workbooks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.jobs.downloads import (
    JOBS_PER_FOLDER_BITS,
    expand_job_outputs,
    download_name,
    write_price_sheets,
)
from pricecrate.layout import MASTER, MASTER_COLUMNS
from pricecrate.operators.joins import bloom_filter_by_runs
from pricecrate.plans.master import build_price_rows
from pricecrate.plans.pages import parse_price_pages, stage_pages
from pricecrate.plans.requests import plan_requests
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import SITES, Site
from pricecrate.sources.files import VersionedFileSet
from pricecrate.sources.inputs import read_table
from pricecrate.sources.table import Table, save
from pricecrate.sources.workbooks import (
    FIRST_DATA_ROW,
    HEADER_ROW,
    MAX_DATA_ROWS,
    MAX_WORKBOOK_BYTES,
    OK,
    data_row_position,
    read_sheets,
    read_exported_workbooks,
    scan_workbooks,
    cells_to_columns,
)

# The header of the column that holds an upload's search terms.
TERM_COLUMN = "Vegetables"

NO_RUN = "no_run"
SITE_NAMES = tuple(site.name for site in SITES)

_RUN_FOLDER_PATTERN = r"/(-?[0-9]+)/[^/]+\z"


def decode_uploads(uploads: DataFrame, column: str = TERM_COLUMN) -> DataFrame:
    """Parse uploaded workbooks into sheet rows, keeping only the cell in the search term ``column``."""
    return read_sheets(uploads, [column])


def extract_search_terms(sheets: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract the search terms of accepted uploads verbatim, with their positions and without deduplication."""
    return sheets.filter(
        (F.col("status") == OK)
        & (F.col("sheet_row") > HEADER_ROW)
        & (F.get("cells", 0) != "")
    ).select(
        "workbook_id",
        *extra_columns,
        (F.col("sheet_row") - FIRST_DATA_ROW).cast("bigint").alias("term_pos"),
        F.get("cells", 0).alias("search_term"),
    )


def accepted_uploads(sheets: DataFrame) -> DataFrame:
    """Return the uploads that have a search term column, even if it is empty."""
    return sheets.filter((F.col("status") == OK) & (F.col("sheet_row") == HEADER_ROW))


def rejected_uploads(sheets: DataFrame) -> DataFrame:
    """Return the invalid uploads, with their raw bytes and the rejection reason in ``status``."""
    return sheets.filter(
        (F.col("status") != OK) & (F.col("sheet_row") == HEADER_ROW)
    ).drop("sheet_row", "cells")


def read_term_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    column: str = TERM_COLUMN,
) -> DataFrame:
    """Extract the search terms from every uploaded workbook and write them to the ``terms`` table."""
    sheets = decode_uploads(
        read_table(spark, data_dir, "term_workbooks").select("workbook_id", "xlsx"),
        column,
    )
    return save(
        extract_search_terms(sheets), f"{resolve_output_folder(spark, out_dir)}/terms"
    )


def validate_term_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    column: str = TERM_COLUMN,
) -> DataFrame:
    """Return each upload's validation status and term counts, and write invalid ones to ``rejected_uploads``."""
    sheets = staged(
        decode_uploads(read_table(spark, data_dir, "term_workbooks"), column)
    )
    save(
        rejected_uploads(sheets),
        f"{resolve_output_folder(spark, out_dir)}/rejected_uploads",
    )
    term = F.when(
        F.col("sheet_row") > HEADER_ROW, F.nullif(F.get("cells", 0), F.lit(""))
    )
    is_ok = F.col("status") == OK
    return sheets.groupBy("workbook_id", "status").agg(
        F.when(is_ok, F.count(term)).alias("term_count"),
        F.when(is_ok, F.count(term) - F.count_distinct(term)).alias("repeated_count"),
    )


def deliver_prices(
    uploads: DataFrame,
    captures: DataFrame,
    out_dir: str,
    column: str = TERM_COLUMN,
    rows_per_workbook: int = MAX_DATA_ROWS,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Price each upload's terms from its run's pages, write its workbooks, and return the file manifest.

    Each upload gets a master workbook and one workbook per selected site, in ``downloads``. Output that
    exceeds one sheet is split into part files. Invalid uploads and those with a non-null ``refusal`` go to
    ``rejected_uploads``. Previous outputs of these uploads are overwritten; other uploads are unaffected.
    """
    spark = uploads.sparkSession
    overwrite_keys = uploads.select("workbook_id")
    rejection_reason = F.col("refusal") if "refusal" in uploads.columns else F.lit(None)
    status = F.coalesce(
        rejection_reason, F.when(F.col("run_id").isNull(), NO_RUN), "status"
    )
    sheets, pages = run_in_parallel(
        spark,
        lambda: staged(
            decode_uploads(uploads, column).withColumn("status", status).drop("refusal")
        ),
        lambda: stage_pages(
            parse_price_pages(bloom_filter_by_runs(captures, uploads), sites)
        ),
    )
    jobs = accepted_uploads(sheets).select("workbook_id", "run_id", "selected_sites")
    requests = plan_requests(
        jobs, extract_search_terms(sheets), sites, key="workbook_id"
    )
    price_rows, _ = run_in_parallel(
        spark,
        lambda: staged(build_price_rows(pages, requests, sites).drop("run_id")),
        lambda: Table(spark, f"{out_dir}/rejected_uploads").replace(
            rejected_uploads(sheets), overwrite_keys
        ),
    )

    part_prefix = F.when(
        F.col("file_no") > 0, F.format_string("part%d_", "file_no")
    ).otherwise("")
    folder = F.shiftright("workbook_id", JOBS_PER_FOLDER_BITS)
    file_name = F.format_string(
        "%d/%d_%s%s", folder, "workbook_id", part_prefix, download_name()
    )
    expected_outputs = expand_job_outputs(jobs, "workbook_id", sites)
    write_fn = partial(
        write_price_sheets,
        price_rows,
        expected_outputs,
        file_name,
        rows_per_workbook,
        sites=sites,
    )
    return VersionedFileSet(spark, f"{out_dir}/downloads").publish(
        write_fn, overwrite_keys
    )


def read_written_master_rows(
    manifest: DataFrame, *extra_columns: str, rows_per_workbook: int = MAX_DATA_ROWS
) -> DataFrame:
    """Read back the data rows of the master workbooks in ``manifest``, carrying over its ``extra_columns``."""
    sheets = read_exported_workbooks(
        manifest.filter(F.col("output") == MASTER), *extra_columns, "file_no"
    )
    data_rows = sheets.filter(F.col("sheet_row") > HEADER_ROW)
    return data_rows.select(
        *extra_columns,
        data_row_position(rows_per_workbook),
        *cells_to_columns(MASTER_COLUMNS),
    )


def upload_to_master_workbook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_workbook: int = MAX_DATA_ROWS,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Write site and master workbooks for every upload, and return the rows read back from the master workbooks."""
    uploads = read_table(spark, data_dir, "term_workbooks")
    captures = read_table(spark, data_dir, "captures")
    manifest = deliver_prices(
        uploads,
        captures,
        resolve_output_folder(spark, out_dir),
        TERM_COLUMN,
        rows_per_workbook,
        sites,
    )
    return read_written_master_rows(
        manifest, "workbook_id", rows_per_workbook=rows_per_workbook
    )


def resolve_file_run_id(run_id: int | None) -> Column:
    """Return ``run_id`` if given, otherwise the run ID parsed from the file's folder name, or null if not numeric."""
    return F.coalesce(
        F.lit(run_id),
        F.regexp_extract("file_name", _RUN_FOLDER_PATTERN, 1).try_cast("bigint"),
    )


def files_to_uploads(
    files: DataFrame, run_id: int | None, selected_sites: Sequence[str]
) -> DataFrame:
    """Convert scanned workbook files to upload rows, keyed by a hash of the file path."""
    return files.select(
        F.xxhash64("file_name").alias("workbook_id"),
        resolve_file_run_id(run_id).alias("run_id"),
        "file_name",
        F.lit(list(selected_sites)).cast("array<string>").alias("selected_sites"),
        "xlsx",
        "refusal",
    )


def price_workbook_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    workbooks: str,
    run_id: int | None = None,
    selected_sites: Sequence[str] = SITE_NAMES,
    column: str = TERM_COLUMN,
    max_bytes: int = MAX_WORKBOOK_BYTES,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Price a term workbook on disk, or all workbooks under a folder, and list the output files.

    Prices come from the pages of ``run_id``, falling back to the run ID in the name of the file's folder; a file
    with neither is rejected. Files are keyed by path, so reprocessing one overwrites its outputs. Every unpriced
    file, regardless of name or size, is recorded in ``rejected_uploads`` with its path and rejection reason.
    """
    uploads = staged(
        files_to_uploads(
            scan_workbooks(spark, workbooks, max_bytes), run_id, selected_sites
        )
    )
    captures = read_table(spark, data_dir, "captures")
    manifest = deliver_prices(
        uploads, captures, resolve_output_folder(spark, out_dir), column, sites=sites
    )
    upload_outputs = uploads.select("workbook_id", "run_id", "file_name").join(
        manifest, "workbook_id"
    )
    return upload_outputs.select(
        "file_name", "run_id", "output", "file_no", "row_count", "location"
    )
