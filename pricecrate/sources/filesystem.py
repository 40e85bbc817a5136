"""Lightweight metadata operations on any file system the Spark session can write to."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the session's Hadoop configuration. No operation deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path_type = self._hadoop.Path
        hadoop_path = self._path_type(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def numbers(self, subfolder: str, pattern: str) -> list[int]:
        """Return the sorted integers that the single group in ``pattern`` captures from names in ``subfolder``."""
        if not self.has(subfolder):
            return []
        # Fetch the listing from the JVM as a single string to avoid a round trip per entry.
        paths = self._hadoop.FileUtil.stat2Paths(
            self._files.listStatus(self._at(subfolder))
        )
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            map(int, re.findall(rf"/{re.escape(subfolder)}/{pattern}[,}}]", listing))
        )

    def create(self, subfolder: str) -> None:
        """Create a subdirectory."""
        self._files.mkdirs(self._at(subfolder))

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is a file rather than a directory."""
        return self._files.getFileStatus(self._at(name)).isFile()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(name)):
            raise OSError(f"could not create {self.path}/{name}")
