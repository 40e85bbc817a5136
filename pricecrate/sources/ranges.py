"""Storage for large rows, such as captured pages, partitioned by run ID range.

    parts/edition=3/part=5-3/    the rows of range 5 stored by the third write
    index/                       a table with a few columns of every current row, plus its partition

A partition is committed once the index references it. Reads join the scan to the required partitions, so Spark's
dynamic partition pruning skips the others. Deletes are copy-on-write and rewrite only the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.operators.joins import broadcast_if_small
from pricecrate.session import staged
from pricecrate.sources.filesystem import Folder, escape_glob
from pricecrate.sources.table import Table

RUNS_PER_RANGE = 1024


class RunRangeStore:
    """Stores rows of one ``schema``, keyed by ``run_id`` and ``key``. The index also holds their ``index_columns``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        index_columns: Sequence[str] = (),
        runs_per_range: int = RUNS_PER_RANGE,
    ):
        if runs_per_range < 1:
            raise ValueError(f"a range holds at least one run, not {runs_per_range}")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._key = ["run_id", key]
        self._listed = index_columns
        self._runs_per_range = runs_per_range
        self.index = Table(spark, f"{self._folder.path}/index")

    def append(self, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and append it as new partitions."""
        self.index.append(self._write(df))

    def read(self, entries_df: DataFrame | None = None) -> DataFrame:
        """Read all current rows, or only the partitions referenced by the index entries in ``entries_df``."""
        index_df = self.index.read() if entries_df is None else entries_df
        partitions_df = broadcast_if_small(staged(index_df.groupBy("part").count()))
        # Dynamic partition pruning only applies if the pruning side of the join has a filter on another column.
        return (
            self._scan("parts")
            .join(partitions_df.filter(F.col("count") > 0), "part", "left_semi")
            .drop("edition", "part")
        )

    def remove(self, entries_df: DataFrame) -> None:
        """Atomically delete the rows of the stored index entries in ``entries_df`` by rewriting their partitions."""
        remaining_df = self.read(entries_df).join(
            entries_df.select(self._key), self._key, "left_anti"
        )
        self.index.replace(
            self._write(remaining_df), entries_df.select("part").distinct()
        )

    def freed_folders(self) -> DataFrame:
        """Return the ``folder`` of each superseded partition, for the storage retention job to delete."""
        superseded_df = (
            self.index.history()
            .select("part")
            .subtract(self.index.read().select("part"))
        )
        edition = F.substring_index("part", "-", -1)
        folder = F.format_string(
            "%s/parts/edition=%s/part=%s", F.lit(self._folder.path), edition, "part"
        )
        return superseded_df.select(folder.alias("folder"))

    def _write(self, df: DataFrame) -> DataFrame:
        """Write a new edition and return its index entries. One range shuffle deduplicates and splits large runs."""
        edition = max(self._folder.numbers("parts", r"edition=(\d+)"), default=0) + 1
        self._folder.create(f"parts/edition={edition}")
        range_size = F.lit(self._runs_per_range)
        run_range = F.call_function(
            "div", F.col("run_id") - F.pmod("run_id", range_size), range_size
        )
        deduplicated_df = df.repartitionByRange(*self._key).dropDuplicates(self._key)
        partitioned_df = deduplicated_df.withColumn(
            "part", F.format_string(f"%d-{edition}", run_range)
        )
        partitioned_df.write.parquet(
            f"{self._folder.path}/parts/edition={edition}", "append", "part"
        )
        return self._scan(f"parts/edition={edition}").select(
            *self._key, *self._listed, "part"
        )

    def _scan(self, subfolder: str) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, edition int, part string")
        reader = reader.option("basePath", f"{self._folder.path}/parts")
        return reader.parquet(escape_glob(f"{self._folder.path}/{subfolder}"))
