"""Distributed reads and writes of raw files, such as workbooks and saved pages."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecrate.session import get_shuffle_partitions
from pricecrate.sources.filesystem import Folder
from pricecrate.sources.table import Table

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_BYTES_PER_BATCH = 4 * 2**20
_ENTRIES_PER_BATCH = 10_000
_DISTRIBUTED_LISTING_DEPTH = 3


def open_location(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files visible to Spark under ``path`` as ``path``, ``modificationTime``, ``length`` and ``content``."""
    return (
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(str(path))
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``location``, ``byte_count`` and ``modified_at`` of the file at ``path``, or of every file under it.

    Unlike Spark's readers, this includes empty and hidden files and does no listing on the driver: the upper
    folder levels are distributed across the executors one level at a time. Folders that can't be listed and
    other entries that aren't regular files are returned with a null ``byte_count``.
    """
    folder = Folder(spark, path)
    if not folder.has(""):
        raise FileNotFoundError(f"there is no file or folder {folder.path}")
    root_entry = (
        F.lit(folder.path),
        F.lit(None).cast("bigint"),
        F.lit(None).cast("timestamp"),
        F.lit(True),
    )
    entries = (
        spark.range(1, numPartitions=1)
        .select(*root_entry)
        .toDF("location", "byte_count", "modified_at", "closed")
    )
    for level in range(_DISTRIBUTED_LISTING_DEPTH + 1):
        partitioned = _repartition_locations(entries) if level else entries
        entries = partitioned.mapInArrow(
            partial(_expand_directories, recursive=level == _DISTRIBUTED_LISTING_DEPTH),
            entries.schema,
        )
    return entries.drop("closed")


class VersionedFileSet:
    """A set of files published in numbered versions, with a manifest table of the current files.

        files/3/       the files written by version 3
        listing/       the manifest table, with one row per current file
        superseded/    a table of the locations of replaced files, which a retention job may delete

    Files are added to the manifest only after their whole version has been written, so readers never see
    a partially published version and no earlier file has to be deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.listing = Table(spark, f"{self._folder.path}/listing")
        self.superseded = Table(spark, f"{self._folder.path}/superseded")

    def publish(
        self,
        write_fn: Callable[[str], DataFrame],
        keys: DataFrame | None = None,
        list_superseded: bool = True,
    ) -> DataFrame:
        """Call ``write_fn`` on a new version folder and add the files it returns, by ``name``, to the manifest.

        The new files replace all earlier files or, if ``keys`` is given, only those matching one of its rows. The
        manifest has the columns returned by ``write_fn`` plus each file's ``location``. Jobs that publish many small
        versions should enable ``list_superseded`` only occasionally, since it scans the full manifest history.
        """
        version = max(self._folder.numbers("files", r"(\d+)"), default=0) + 1
        self._folder.create(f"files/{version}")
        folder = f"{self._folder.path}/files/{version}"
        self.listing.replace(
            write_fn(folder).withColumn(
                "location", F.concat(F.lit(f"{folder}/"), "name")
            ),
            keys,
        )
        self._folder.write_text(f"published/{version}", "")
        if version > 1 and list_superseded:
            self.list_superseded()
        return self.listing.last_batch()

    def latest_folder(self) -> str:
        """Return the folder of the latest published version."""
        versions = self._folder.numbers("published", r"(\d+)")
        if not versions:
            raise FileNotFoundError(
                f"no files have been published in {self._folder.path}"
            )
        return f"{self._folder.path}/files/{versions[-1]}"

    def read_latest(self) -> DataFrame:
        """Read the ``name`` and ``content`` of the latest version's files, skipping temp files left by failed tasks."""
        folder = self.latest_folder()
        files = list_files(self._spark, folder).filter(
            ~F.substring_index("location", "/", -1).startswith(".")
        )
        return with_contents(files).select(
            F.substr("location", F.lit(len(folder) + 2)).alias("name"), "content"
        )

    def list_superseded(self) -> None:
        """Rebuild the ``superseded`` table from the locations that are no longer in the manifest."""
        all_locations = self.listing.history().select("location")
        self.superseded.overwrite(
            all_locations.join(self.listing.read(), "location", "left_anti").distinct()
        )


class FileWriter:
    """Writes files under a folder via a temp file and rename, so a failed task never exposes a partial file."""

    def __init__(self, folder: str):
        self._filesystem, self._root = open_location(folder)

    def write(self, name: str, content: bytes | pa.Buffer) -> int:
        """Write one file and return its size in bytes."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"the file name {name!r} doesn't stay inside its folder")
        target_path = f"{self._root}/{name}"
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
        self._filesystem.create_dir(posixpath.dirname(target_path))
        with self._filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        self._filesystem.move(temp_path, target_path)
        return len(content)


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to the relative path ``name`` and replace that content with its ``byte_count``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = FileWriter(folder)
        for batch in batches:
            name_content_pairs = zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            )
            sizes = pa.array(
                [
                    writer.write(name, content.as_buffer())
                    for name, content in name_content_pairs
                ],
                pa.int64(),
            )
            yield batch.drop_columns("content").append_column("byte_count", sizes)

    return files.mapInArrow(
        write_partition,
        StructType(list(files.drop("content").schema)).add("byte_count", "long"),
    )


def with_contents(
    df: DataFrame, output_col: str = "content", may_fail: bool = False
) -> DataFrame:
    """Add the bytes of the file at each row's ``location``. Executors open the files directly, without listing.

    The content is null if the location is null, or if ``may_fail`` is set and the file can't be read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_folder = lru_cache(open_location)

        def read_file(location: str) -> bytes | None:
            filesystem, folder = open_folder(posixpath.dirname(location))
            try:
                with filesystem.open_input_file(
                    f"{folder}/{posixpath.basename(location)}"
                ) as file:
                    return file.read()
            except OSError:
                if may_fail:
                    return None
                raise

        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, location in enumerate(batch["location"].to_pylist(), 1):
                contents.append(location and read_file(location))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        output_col, pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return _repartition_locations(df).mapInArrow(
        read_partition, StructType(list(df.schema)).add(output_col, "binary")
    )


def _repartition_locations(locations: DataFrame) -> DataFrame:
    """Repartition to a fixed count: rows are tiny but expensive to process, so AQE must not coalesce them by size."""
    return locations.repartition(get_shuffle_partitions(locations.sparkSession))


def _expand_directories(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each unexpanded (``closed``) entry with its children, or with all files under it if ``recursive``."""
    for batch in batches:
        yield batch.filter(pc.invert(batch["closed"]))
        pending_locations = batch["location"].filter(batch["closed"]).to_pylist()
        children = (
            entry
            for location in pending_locations
            for entry in _list_entries(location, recursive)
        )
        for entries in batched(children, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(entries), batch.schema)


def _list_entries(location: str, recursive: bool) -> Iterator[dict]:
    filesystem, path = open_location(location)
    try:
        path_info = filesystem.get_file_info(path)
        entries = (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(FileSelector(path))
        )
    except OSError:
        entries = []
        yield {"location": location, "closed": False}
    for entry in entries:
        entry_location = location + entry.path[len(path) :]
        if entry.type != FileType.Directory:
            yield {
                "location": entry_location,
                "byte_count": entry.size,
                "modified_at": entry.mtime,
                "closed": False,
            }
        elif recursive:
            yield from _list_entries(entry_location, recursive)
        else:
            yield {"location": entry_location, "closed": True}
