"""Path operations and atomic directory publishing on any file system Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import PurePath
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def get_executor_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system and path for executor-side Python, which has no JVM access."""
    return FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
    )


class Location:
    """A file or directory path. Handles only metadata and small JSON files, never table data."""

    def __init__(self, spark: SparkSession, path: AnyPath) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_own = False

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: object) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which resolves identically on every executor."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def make_folder(self) -> Location:
        self._fs.mkdirs(self._hadoop_path)
        return self

    def make_scratch_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        scratch_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        self._fs.deleteOnExit(scratch_dir._hadoop_path)
        scratch_dir._is_own = True
        return scratch_dir

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def children(self) -> list[Location]:
        """The visible entries, which are none if the folder does not exist."""
        return [self / name for name in self.names()] if self.exists() else []

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Yield non-hidden zero-byte files that match this glob or are in a matching directory.

        Each item is the file's URI and its modification time in epoch milliseconds.
        """
        for match in self._fs.globStatus(self._hadoop_path) or []:
            for status in (
                self._fs.listStatus(match.getPath()) if match.isDirectory() else [match]
            ):
                if not status.getLen() and status.isFile():
                    if not status.getPath().getName().startswith(("_", ".")):
                        yield status.getPath().toString(), status.getModificationTime()

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(self._fs.getConf(), self._hadoop_path)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def read_json(self):
        stream = self._fs.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: object) -> None:
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> bool:
        return self._fs.rename(self._hadoop_path, target._hadoop_path)

    def publish(
        self, write: Callable[[Location], object], drafts: Location | None = None
    ) -> bool:
        """Publish this directory atomically.

        `write` populates a hidden staging directory, next to this one or under `drafts`, which a
        single rename then commits. Return False if `write` does or another writer published first.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        parent = Location(self.spark, self._hadoop_path.getParent().toString() or ".")
        staging_dir = (drafts or parent) / staging_name
        try:
            if write(staging_dir) is False or self.exists():
                return False
            parent.make_folder()
            if not staging_dir.move_to(self):
                raise OSError(f"cannot rename {staging_dir} to {self}")
            # If the target was created concurrently, the staging directory ends up hidden inside it.
            staging_dir = self / staging_name
            self._is_own = not staging_dir.exists()
            return self._is_own
        finally:
            self._fs.delete(staging_dir._hadoop_path, True)

    def withdraw(self) -> None:
        """Delete the directory if this instance owns it, via `make_scratch_folder` or `publish`."""
        if self._is_own:
            self._fs.delete(self._hadoop_path, True)


AnyPath = str | PurePath | Location
