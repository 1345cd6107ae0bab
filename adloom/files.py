"""File system utilities for any storage that Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(
        self, spark: SparkSession, uri: str, settings: Mapping[str, str] | None = None
    ):
        self.uri = uri.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in (settings or {}).items():
            hadoop_conf.set(key, value)
        path = self._hadoop_path(self.uri)
        self._store = path.getFileSystem(hadoop_conf)
        if not path.isAbsolute():
            # Qualify the path, or the catalog would resolve it against its warehouse directory.
            self.uri = self._store.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}" if name else self.uri

    def _path(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._store.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._store.getFileStatus(self._path(name)).isFile()

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._store.getContentSummary(self._path(name)).getLength()

    def entries(self, name: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._store.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(self / target)
        target_path = self._path(target)
        self._store.mkdirs(target_path.getParent())
        if not self._store.rename(self._path(source), target_path):
            raise OSError(f"could not move {self / source} to {self / target}")

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_draft-{uuid4().hex}"
        stream = self._store.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class ManagedDirectory(HadoopDirectory):
    """A new, uniquely named directory. This is the only kind of directory that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the directory, or one of its entries."""
        self._store.delete(self._path(name), True)


class TempDirectory(ManagedDirectory):
    """A hidden temporary directory, deleted when its ``with`` block ends or, failing that, on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "_scratch")
        self._store.mkdirs(self._path(""))
        self._store.deleteOnExit(self._path(""))

    def __enter__(self) -> TempDirectory:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()
        self._store.cancelDeleteOnExit(self._path(""))
