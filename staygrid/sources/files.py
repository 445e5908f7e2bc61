"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _statuses(self, name: str):
        return self._files.listStatus(self._resolve(name)) if self.exists(name) else []

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def names(self, subdir: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding the hidden and marker files that Spark skips."""
        names = (status.getPath().getName() for status in self._statuses(subdir))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, subdir: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._files.getContentSummary(self._resolve(subdir)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        parent, _, basename = name.rpartition("/")
        temp_path = self._resolve(f"{parent}/_{basename}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on a scratch directory that the caller just created."""
        self._files.delete(self._path_class(self.path), True)
