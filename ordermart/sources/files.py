"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Unique paths generated by this run. Only these are ever deleted.
_reserved_paths: set[str] = set()


class Folder:
    """A directory on local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._new_path(self.location).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._handle(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list for a missing directory."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._handle())
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a directory."""
        return self._files.getContentSummary(self._handle(name)).getLength()

    def file_count(self, name: str) -> int:
        return self._files.getContentSummary(self._handle(name)).getFileCount()

    def reserve(self, prefix: str) -> str:
        """Reserve a unique directory name that this run can write to and later `discard`."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        _reserved_paths.add(self.path(name))
        return name

    def discard(self, name: str) -> bool:
        """Delete a directory only if this run reserved it, and return whether it was reserved."""
        if self.path(name) not in _reserved_paths:
            return False
        self._files.delete(self._handle(name), True)
        _reserved_paths.discard(self.path(name))
        return True

    def modified(self, name: str) -> int:
        return self._files.getFileStatus(self._handle(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._handle(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises if it already exists."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        temp_path = self._handle(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._handle(name)):
            raise FileExistsError(self.path(name))

    def _handle(self, name: str = ""):
        return self._new_path(self.path(name))
