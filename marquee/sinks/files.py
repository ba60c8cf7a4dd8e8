"""Single files in whatever file system a table's folder lies in, next to what Spark's writers store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder that every machine of the cluster can reach, named as Spark's readers name it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self, name: str) -> None:
        """Make the empty file ``name``; fails if it exists."""
        self._files.create(self._jvm.org.apache.hadoop.fs.Path(self._path, name), False).close()

    def names(self) -> list[str]:
        """Names of the files and folders in it; none if it doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return [found.getPath().getName() for found in self._files.listStatus(self._path)]

    def remove(self, name: str) -> None:
        """Delete one file or folder in it, with all that is inside."""
        self._files.delete(self._jvm.org.apache.hadoop.fs.Path(self._path, name), True)
