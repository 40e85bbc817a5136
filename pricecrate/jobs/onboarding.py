"""Onboard a new retailer: backfill its prices and add its columns to the archive schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.layout import column_names
from pricecrate.operators.joins import bloom_filter_by_runs, lookup
from pricecrate.plans.master import (
    build_archive_table,
    filter_finished_runs,
    build_finished_price_rows,
    site_table,
)
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sites import SITES, Site, get_custom_sites, is_site_in
from pricecrate.sources.inputs import read_scrape_inputs, read_table
from pricecrate.sources.table import Table


def get_or_init_archive(spark: SparkSession, data_dir: str, out_dir: str) -> Table:
    """Return the ``master_archive`` table in ``out_dir``, copying it from ``data_dir`` if it doesn't exist yet."""
    archive = Table(spark, f"{out_dir}/master_archive")
    return (
        archive
        if archive.exists()
        else archive.append(read_table(spark, data_dir, "master_archive"))
    )


def onboard_site(
    archive: Table,
    site: Site,
    captures: DataFrame,
    terms: DataFrame,
    runs: DataFrame,
    out_dir: str,
) -> None:
    """Backfill prices from ``site`` for the terms of all finished runs, whether or not they selected it.

    Rows are written to the site's table, then appended to ``archive`` after each run's last row. Existing archive
    rows are not rewritten: the site's columns default to ``''`` for them and for later batches that omit the columns.
    Runs that already have rows for the site are skipped, so reruns and retries create no duplicates.
    """
    archive_df = archive.read()
    run_stats = archive_df.groupBy("run_id").agg(
        F.max("row_pos").alias("last_pos"), F.bool_or(is_site_in([site])).alias("done")
    )
    pending_runs = lookup(
        filter_finished_runs(runs), run_stats, ["run_id"], "left"
    ).filter(~F.col("done").eqNullSafe(True))
    backfill_runs = staged(
        pending_runs.withColumn("selected_sites", F.lit([site.name]))
    )
    price_rows = staged(
        build_finished_price_rows(
            bloom_filter_by_runs(captures, backfill_runs), terms, backfill_runs, [site]
        )
    )
    target_table = Table(runs.sparkSession, f"{out_dir}/{site.name.lower()}")
    target_table.replace(site_table(price_rows, site), backfill_runs.select("run_id"))

    new_rows = build_archive_table(
        price_rows, [site], first_pos=F.zeroifnull(F.col("last_pos") + 1)
    )
    archive.append(new_rows, new_columns=dict.fromkeys(column_names(site.columns), ""))


def add_site_to_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Append each new retailer's prices to the archive and add its columns to the schema.

    New retailers are all ``sites`` except the five built-in ones. Each also gets its own table. Returns the full archive.
    """
    new_sites = get_custom_sites(sites)
    if not new_sites:
        raise ValueError("describe at least one new site")
    out_dir = resolve_output_folder(spark, out_dir)
    archive = get_or_init_archive(spark, data_dir, out_dir)
    for site in new_sites:
        onboard_site(archive, site, *read_scrape_inputs(spark, data_dir), out_dir)
    return archive.read()
