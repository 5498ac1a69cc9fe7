"""Parquet writer and Hadoop file system helpers for operations that the DataFrame API does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_PARQUET_OPTIONS = {
    # Small pages improve data skipping in sorted files and reduce the cost of opening many daily files.
    "parquet.page.size": 128 * 1024,
    # Parquet has its own page checksums, so mounted directories do not need .crc sidecar files.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` to a new directory. Fails if the path exists, so data is never overwritten."""
    df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)


class StoragePath:
    """A local, HDFS or object store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = self._java_class("org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{name}")

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def address(self) -> str:
        """Return the URI authority, if any, and absolute path, encoded as in the file URIs that Spark reports."""
        uri = self._fs.makeQualified(self._path).toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath().rstrip("/")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._listing()]

    def files_matching(self, pattern: str) -> list[str]:
        """Return the sorted names of the regular files in this directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._listing(pattern)
            if status.isFile()
        ]

    def last_name(self) -> str | None:
        """Return the last entry name in sort order, without fetching the full listing into Python."""
        statuses = self._listing()
        return statuses[-1].getPath().getName() if len(statuses) else None

    def _listing(self, pattern: str = "*"):
        return (
            self._fs.globStatus(
                self._java_class("org.apache.hadoop.fs.Path")(self._path, pattern)
            )
            or []
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read an entire small file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small binary file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def copy_to(self, target: StoragePath) -> None:
        """Copy this file to any file system without overwriting the target."""
        copy = self._java_class("org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            False,
            False,
            self._fs.getConf(),
        )

    def move_to(self, target: StoragePath) -> None:
        """Rename this path within the same file system, failing if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class ManagedDirectory(StoragePath):
    """A directory owned by the library, and the only kind it deletes. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete the directory now."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Recursively delete the directory when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
