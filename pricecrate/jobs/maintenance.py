"""Table maintenance jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricecrate.sources.table import Table


def compact_table(
    spark: SparkSession, data_dir: str, *, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compact a table in ``data_dir`` into a single batch and return the folders it no longer references.

    Run this periodically on tables that receive many small writes, with no concurrent writers. Nothing is
    deleted: the returned folders can be removed once no reader needs earlier versions of the table.
    """
    unused_folders = (
        Table(spark, f"{data_dir}/{table}", partition_by).compact().unused_folders()
    )
    return spark.createDataFrame(
        [(folder,) for folder in unused_folders], "unused_folder string"
    )
