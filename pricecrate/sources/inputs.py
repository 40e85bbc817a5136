"""Readers for the input tables, which share one data directory.

Each input is either a Parquet file or directory named ``<name>.parquet``, or a table ``<name>``
written there by an upstream job, such as the capture store or the merged archive.
"""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pricecrate.sites import SITES, Site, get_custom_sites, is_site_in
from pricecrate.sources.files import open_location, scan_files
from pricecrate.sources.filesystem import Folder, escape_glob
from pricecrate.sources.schemas import SCHEMAS, SchemaMismatch, column_types
from pricecrate.sources.table import Table

_MAX_REPORTED_MISMATCHES = 5


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.read().to(StructType.fromDDL(SCHEMAS[name]))
    return read_raw_table(spark, data_dir, name)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw Parquet files of an input table, even if a job has written a table with the same name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, reader: DataStreamReader
) -> DataFrame:
    """Read the same rows as ``read_table`` through a streaming file source."""
    table = Table(spark, f"{data_dir}/{name}")
    schema = StructType.fromDDL(SCHEMAS[name])
    if table.exists():
        return table.read(reader).to(schema)
    path = table_path(data_dir, name)
    # A streaming source requires a directory or a glob, so use a glob that matches only this file.
    if Folder(spark, data_dir).is_file(f"{name}.parquet"):
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    return reader.schema(schema).parquet(path)


def read_scrape_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the inputs of the price tables: captures, run terms and scrape runs."""
    return tuple(
        read_table(spark, data_dir, name)
        for name in ("captures", "run_terms", "scrape_runs")
    )


def read_sites(
    spark: SparkSession, data_dir: str, sites: Sequence[Site] = SITES
) -> list[Site]:
    """Return the ``sites`` found in the sites table, with its ranks, limits and attempts, then any custom sites."""
    sites_by_name = {site.name: site for site in sites}
    rows = (
        read_table(spark, data_dir, "sites")
        .where(is_site_in(sites))
        .orderBy("site_rank")
        .take(len(sites_by_name))
    )
    configured_sites = [
        replace(
            sites_by_name.pop(row.site),
            rank=row.site_rank,
            card_limit=row.card_limit,
            max_attempts=row.max_attempts,
        )
        for row in rows
    ]
    return configured_sites + get_custom_sites(sites_by_name.values())


def validate_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatch`` if any file of the table lacks a declared column or stores it with a different type.

    A plain scan would silently fill a missing column with nulls. Executors read only the Parquet footers.
    """
    expected_columns = set(column_types(StructType.fromDDL(SCHEMAS[name])))

    def find_mismatch(path: str) -> str | None:
        filesystem, location = open_location(path)
        try:
            actual_columns = column_types(
                from_arrow_schema(pq.read_schema(location, filesystem=filesystem))
            )
        except (pa.ArrowInvalid, TypeError) as error:
            return f"{path} can't be read: {error}"
        missing = sorted(
            " ".join(column)
            for column in expected_columns.difference(actual_columns)
            if f"/{column[0]}=" not in path
        )
        return f"{path} lacks {', '.join(missing)}" if missing else None

    @F.arrow_udf("string")
    def find_mismatches(paths: pa.Array) -> pa.Array:
        return pa.array(
            [find_mismatch(path) for path in paths.to_pylist()], pa.string()
        )

    results_df = scan_files(spark, table_path(data_dir, name)).select(
        F.explode(F.array(find_mismatches("path"))).alias("misfit")
    )
    mismatches = results_df.dropna().take(_MAX_REPORTED_MISMATCHES)
    if mismatches:
        raise SchemaMismatch(
            f"files of {name} don't fit its schema: "
            + "; ".join(row.misfit for row in mismatches)
        )
