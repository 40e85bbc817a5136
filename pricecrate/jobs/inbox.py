"""Incrementally process an inbox folder of search term workbooks and track each file's status in a ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.jobs.uploads import (
    SITE_NAMES,
    TERM_COLUMN,
    deliver_prices,
    files_to_uploads,
    resolve_file_run_id,
)
from pricecrate.layout import MASTER
from pricecrate.operators.joins import bloom_filter_by_runs, lookup
from pricecrate.plans.pages import site_fingerprint
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sites import SITES, Site
from pricecrate.sources.files import list_files
from pricecrate.sources.inputs import read_table
from pricecrate.sources.table import Table
from pricecrate.sources.workbooks import (
    INACCESSIBLE,
    MAX_WORKBOOK_BYTES,
    load_workbooks,
)

PRICED = "priced"

_LEDGER_SCHEMA = (
    "file_name string, workbook_id bigint, run_id bigint, status string, master_rows bigint, cause string,"
    " sweep int, file_version bigint, settings bigint, captures bigint"
)


def find_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ``files`` whose ``ledger`` entry is missing, stale or retryable, with the reason in ``cause``.

    A drop in a run's capture count (e.g. after expiry) does not trigger reprocessing, because pricing from fewer
    pages would only degrade the result.
    """
    previous = F.col("before")
    ledger_entries = ledger.select(
        "file_name",
        F.struct("status", "file_version", "settings", "captures").alias("before"),
    )
    cause = (
        F.when(previous.isNull(), "new")
        .when(previous["file_version"] != F.col("file_version"), "changed")
        .when(previous["settings"] != F.col("settings"), "other_settings")
        .when(previous["status"] == INACCESSIBLE, "retry")
        .when(
            (previous["status"] == PRICED) & (previous["captures"] < F.col("captures")),
            "more_pages",
        )
    )
    files_with_cause = files.join(ledger_entries, "file_name", "left").withColumn(
        "cause", cause
    )
    return files_with_cause.filter(F.col("cause").isNotNull()).drop("before")


def _with_capture_counts(files: DataFrame, captures: DataFrame) -> DataFrame:
    counts = (
        bloom_filter_by_runs(captures, files)
        .groupBy("run_id")
        .agg(F.count_distinct("capture_id").alias("captures"))
    )
    return lookup(files, counts, ["run_id"], "left").fillna({"captures": 0})


def _get_upload_statuses(
    uploads: DataFrame, delivered: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Derive each upload's ``status`` and ``master_rows`` from the persisted outputs."""
    master_counts = (
        delivered.filter(F.col("output") == MASTER)
        .groupBy("workbook_id")
        .agg(F.sum("row_count").alias("rows"))
    )
    upload_counts = uploads.select("file_name", "workbook_id").join(
        master_counts, "workbook_id", "left"
    )
    return upload_counts.join(
        rejected.select("workbook_id", "status"), "workbook_id", "left"
    ).select(
        "file_name",
        "workbook_id",
        F.coalesce("status", F.lit(PRICED)).alias("status"),
        F.when(F.col("status").isNull(), F.zeroifnull("rows")).alias("master_rows"),
    )


def sweep_workbook_inbox(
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
    """Process the pending files in a folder and return the status of every file seen so far.

    This is the incremental version of ``price_workbook_files``. A file is opened only if it is new, its size or
    modification time changed, it was inaccessible, the settings changed, or its run has more captures than when it
    was priced. A partially copied file is therefore priced by the next sweep. Removing a file from the folder does
    not delete its downloads. ``inbox_ledger`` is written last, so an interrupted sweep is safe to rerun.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    captures = read_table(spark, data_dir, "captures")
    ledger = Table(spark, f"{out_dir}/inbox_ledger")
    if not ledger.exists():
        ledger.append(spark.createDataFrame([], _LEDGER_SCHEMA))

    site_fingerprints = [(site.rank, site_fingerprint(site)) for site in sites]
    files = list_files(spark, workbooks).withColumn("file_name", F.col("location"))
    version_cols = {
        "run_id": resolve_file_run_id(run_id),
        "file_version": F.xxhash64("byte_count", "modified_at"),
        "settings": F.xxhash64(
            F.lit(
                repr(
                    (
                        run_id,
                        sorted(selected_sites),
                        column,
                        max_bytes,
                        site_fingerprints,
                    )
                )
            )
        ),
    }
    pending_files = staged(
        find_pending_files(
            _with_capture_counts(staged(files.withColumns(version_cols)), captures),
            ledger.read(),
        )
    )
    if not pending_files.isEmpty():
        uploads = staged(
            files_to_uploads(
                load_workbooks(pending_files, max_bytes), run_id, selected_sites
            )
        )
        delivered = deliver_prices(uploads, captures, out_dir, column, sites=sites)
        statuses = _get_upload_statuses(
            uploads, delivered, Table(spark, f"{out_dir}/rejected_uploads").read()
        )
        sweep_number = (
            ledger.last_batch().agg(F.zeroifnull(F.max("sweep"))).first()[0] + 1
        )
        ledger_entries = pending_files.select(
            "file_name", "cause", "captures", *version_cols
        ).join(statuses, "file_name")
        ledger.replace(
            ledger_entries.withColumn("sweep", F.lit(sweep_number)),
            pending_files.select("file_name"),
        )
    return ledger.read().drop("file_version", "settings", "captures")
