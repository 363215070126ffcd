"""Folder operations on any file system Spark supports: local, HDFS or an object store."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the names of entries that match a glob pattern relative to this folder."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        fs, path = Folder(self.spark, f"{escaped_path}/{pattern}")._resolve()
        return [entry.getPath().getName() for entry in fs.globStatus(path) or []]

    def create_temporary(self) -> None:
        """Create the folder, which must not exist yet, and delete it on application exit."""
        fs, path = self._resolve()
        if fs.exists(path) or not fs.mkdirs(path):
            raise OSError(f"could not create {self.path} as a new folder")
        fs.deleteOnExit(path)

    def touch(self) -> None:
        """Create an empty file at the path, which must not exist yet."""
        fs, path = self._resolve()
        if not fs.createNewFile(path):
            raise OSError(f"{self.path} exists already")

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri()}/")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
