"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``. Never deletes or overwrites data."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> set[str]:
        """Return a directory's entry names from one listing, or an empty set if it is missing."""
        if not self.exists(directory):
            return set()
        statuses = self._system.listStatus(self._path(directory))
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Join the paths in the JVM to avoid one Py4J call per path.
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return {path.rpartition("/")[2] for path in joined_paths.splitlines()}

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        path = self._path(target)
        self._system.mkdirs(path.getParent())
        if self._system.exists(path) or not self._system.rename(
            self._path(source), path
        ):
            raise OSError(f"could not move {source} to {target}")

    def write(self, path: str, content: bytes) -> None:
        """Create a small file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
