"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> set[str]:
    """Return a DataFrame's input file paths, URL-decoded so that Spark's readers accept them."""
    return set(map(unquote, df.inputFiles()))


class Location:
    """A file or directory on local or cluster storage."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def changed_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory is missing."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(status.getPath().getName() for status in matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)`` without fetching the others from the JVM."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self.uri)


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
