"""Export the archive as site tables and workbooks, and import saved workbooks."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.layout import (
    ARCHIVE_TEXT_COLUMNS,
    MASTER,
    MASTER_COLUMNS,
    MASTER_HEADERS,
    SHEET_HEADERS,
    column_names,
    site_headers,
)
from pricecrate.operators.columns import union_all
from pricecrate.operators.ordered import position_block
from pricecrate.session import run_in_parallel, resolve_output_folder, staged
from pricecrate.sites import SITES, Site, is_site_in, value_by_site
from pricecrate.sources.files import VersionedFileSet
from pricecrate.sources.inputs import read_table
from pricecrate.sources.table import save
from pricecrate.sources.workbooks import (
    FIRST_DATA_ROW,
    HEADER_ROW,
    MISSING,
    UNREADABLE,
    read_sheets,
    read_exported_workbooks,
    cells_to_columns,
    write_workbooks,
)

ROWS_PER_WORKBOOK = 50_000

# A run usually has far fewer rows than a workbook, so file lookups are batched per 256 consecutive run IDs.
_RUNS_PER_BUNDLE_BITS = 8


def _site_sheet_columns(site: Site) -> list[Column]:
    return [
        F.col("search_term"),
        *map(F.col, column_names(site.columns)),
        F.col("site").alias("source"),
    ]


def write_site_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the archive into one table per site with only that site's columns, and read them back."""
    archive, out_dir = read_table(
        spark, data_dir, "master_archive"
    ), resolve_output_folder(spark, out_dir)

    def write_site(site: Site) -> DataFrame:
        site_rows = archive.filter(is_site_in([site])).select(
            "run_id", "row_pos", *_site_sheet_columns(site)
        )
        saved_df = save(site_rows, f"{out_dir}/{site.name.lower()}_archive")
        cells = F.array(*column_names(site_headers(site)))
        return saved_df.select(
            F.col("source").alias("site"), "run_id", "row_pos", cells.alias("cells")
        )

    return union_all(
        run_in_parallel(spark, *(partial(write_site, site) for site in SITES))
    )


def export_archive(
    archive: DataFrame, path: str, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> DataFrame:
    """Write the master sheet and each site's sheet as ``<output>_data_<number>.xlsx`` and return the manifest."""
    spark = archive.sparkSession
    site_cells = value_by_site(SITES, lambda site: F.array(*_site_sheet_columns(site)))
    outputs = F.when(is_site_in(SITES), F.array(F.lit(MASTER), "site")).otherwise(
        F.lit([MASTER])
    )
    cells = F.when(F.col("output") == MASTER, F.array(*ARCHIVE_TEXT_COLUMNS)).otherwise(
        site_cells
    )
    sheet_rows = archive.withColumn("output", F.explode(outputs)).select(
        "output", "run_id", "row_pos", cells.alias("cells")
    )

    expected_outputs = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(SHEET_HEADERS))).alias("output")
    )
    file_name = F.format_string("%s_data_%05d.xlsx", "output", "file_no")
    block = F.struct("run_id", position_block("row_pos"))
    sort_cols = ["run_id", "row_pos"]
    bundle_key = F.struct(
        F.shiftright("run_id", _RUNS_PER_BUNDLE_BITS), position_block("row_pos")
    )
    write_fn = partial(
        write_workbooks,
        sheet_rows,
        expected_outputs,
        block,
        sort_cols,
        SHEET_HEADERS,
        file_name,
        rows_per_workbook,
    )
    return VersionedFileSet(spark, path).publish(partial(write_fn, bundle=bundle_key))


def export_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Export the archive as workbooks of bounded size, and return the rows read back from the files."""
    path = f"{resolve_output_folder(spark, out_dir)}/workbooks"
    manifest = export_archive(
        read_table(spark, data_dir, "master_archive"), path, rows_per_workbook
    )
    return read_exported_workbooks(manifest, "output", "file_no").filter(
        F.col("sheet_row") > HEADER_ROW
    )


def import_saved_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union saved site and master workbooks into the 26-column master schema, matching headers by name.

    Writes the rows to ``imported_rows`` and records files that couldn't be opened in ``unreadable_workbooks``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    sheets = staged(
        read_sheets(read_table(spark, data_dir, "saved_workbooks"), MASTER_HEADERS)
    )
    row_pos = (F.col("sheet_row") - FIRST_DATA_ROW).cast("bigint").alias("row_pos")
    data_rows = sheets.filter(F.col("sheet_row") > HEADER_ROW).select(
        "file_id", row_pos, *cells_to_columns(MASTER_COLUMNS)
    )
    unreadable_files = sheets.filter(F.col("status").isin(MISSING, UNREADABLE)).drop(
        "sheet_row", "cells"
    )
    imported_df, _ = run_in_parallel(
        spark,
        lambda: save(data_rows, f"{out_dir}/imported_rows"),
        lambda: save(unreadable_files, f"{out_dir}/unreadable_workbooks"),
    )
    return imported_df
