"""Ingest raw page snapshots into the capture store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.operators.columns import union_all
from pricecrate.plans.pages import LOCATION, OPTIONS, RESULTS
from pricecrate.session import run_in_parallel, resolve_output_folder
from pricecrate.sites import Site, is_site_in, get_retailers
from pricecrate.sources.inputs import read_raw_table, read_sites, validate_schema
from pricecrate.sources.table import Table

ACCEPTED = "accepted"

_SORT_COLUMNS = ["site", "run_id", "capture_id"]


def capture_status(sites: Sequence[Site]) -> Column:
    """Return a capture's first validation error, or ``accepted``. A failed fetch is still a valid record."""
    kind = F.col("kind")
    requires_term = is_site_in(get_retailers(sites)) & kind.isin(RESULTS, OPTIONS)
    has_valid_position = (
        (F.col("card_pos") >= 0) & (F.col("pack_pos") >= 0)
    ).eqNullSafe(True)
    return (
        F.when(~is_site_in(sites), "bad_site")
        .when(~kind.isin(RESULTS, OPTIONS, LOCATION), "bad_kind")
        .when(F.col("attempt") < 1, "bad_attempt")
        .when(requires_term & F.col("search_term").isNull(), "no_term")
        .when((kind == OPTIONS) & ~has_valid_position, "bad_position")
        .otherwise(ACCEPTED)
    )


def _append_new_captures(table: Table, captures: DataFrame) -> DataFrame:
    """Append the captures not yet in ``table``. Deduplication, the anti join and the sort share one shuffle."""
    new_captures = captures.dropDuplicates(_SORT_COLUMNS)
    if table.exists():
        new_captures = new_captures.join(
            table.read(), _SORT_COLUMNS, "left_anti"
        ).select(*captures.columns)
    return table.append(new_captures.sortWithinPartitions(*_SORT_COLUMNS)).read()


def ingest_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store raw captures, and report each one's number of copies, status and size.

    Valid records go to ``captures``, partitioned by site and sorted by run, which other jobs can
    use as their input. Invalid records go to ``rejected_captures``. The load is idempotent.
    """
    validate_schema(spark, data_dir, "captures")
    out_dir, raw_captures = resolve_output_folder(spark, out_dir), read_raw_table(
        spark, data_dir, "captures"
    )
    validated_df = raw_captures.withColumns(
        {
            "status": capture_status(read_sites(spark, data_dir)),
            "html_bytes": F.octet_length("html").cast("bigint"),
        }
    )
    is_accepted = F.col("status") == ACCEPTED
    stored_dfs = run_in_parallel(
        spark,
        lambda: _append_new_captures(
            Table(spark, f"{out_dir}/captures", partition_by=["site"]),
            validated_df.filter(is_accepted),
        ),
        lambda: _append_new_captures(
            Table(spark, f"{out_dir}/rejected_captures"),
            validated_df.filter(~is_accepted),
        ),
    )
    copy_counts = raw_captures.groupBy("capture_id").agg(F.count("*").alias("copies"))
    return copy_counts.join(
        union_all(stored_dfs).select("capture_id", "status", "html_bytes"), "capture_id"
    )
