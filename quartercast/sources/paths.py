"""Path utilities for shared cluster storage: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed with the Spark session's Hadoop file systems and credentials."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.is_folder():
            return []
        statuses = self._file_system.listStatus(self._path)
        return sorted(status.getPath().getName() for status in statuses)

    def stamp(self) -> tuple[int, int, int]:
        """Return the file count, total bytes and modification time, for change detection."""
        summary = self._file_system.getContentSummary(self._path)
        modified_at = self._file_system.getFileStatus(self._path).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically, without overwriting an existing one."""
        parent, _, name = self.uri.rpartition("/")
        temp_path = HadoopPath(self.spark, f"{parent}/_{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        already_exists = self._file_system.exists(self._path)
        if already_exists or not self._file_system.rename(temp_path._path, self._path):
            raise FileExistsError(
                f"could not create {self.uri}; is another job writing there?"
            )


class FolderAllocator:
    """Allocates unique directory names, and can delete only the directories it allocated."""

    def __init__(self) -> None:
        self._made: dict[str, HadoopPath] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._made))

    def new(self, parent: HadoopPath, prefix: str) -> str:
        """Allocate and return a unique directory name under ``parent``."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made[name] = parent / name
        return name

    def remove(self, name: str) -> None:
        """Delete a directory allocated by :meth:`new`."""
        directory = self._made.pop(name)
        directory._file_system.delete(directory._path, True)
