"""File and directory operations for sinks, on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> SharedPath:
        if not self.exists():
            self._system.mkdirs(self._path)
        return self

    def names(self) -> set[str]:
        """Return the names of this directory's immediate children."""
        if not self.exists():
            return set()
        return {
            status.getPath().getName() for status in self._system.listStatus(self._path)
        }

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        self._system.createNewFile(self._path)

    def rename(self, target: SharedPath) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the same run."""
        self._system.delete(self._path, True)
