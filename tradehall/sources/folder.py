"""Directory helpers for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._here = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._here.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return True if the path is a directory, or False if it is a file or does not exist."""
        return self._files.isDirectory(self._here)


class TemporaryFolder(Folder):
    """A uniquely named directory created under ``parent`` and deleted on ``discard`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tradehall-{uuid.uuid4().hex}")
        self._files.mkdirs(self._here)
        self._files.deleteOnExit(self._here)

    def discard(self) -> None:
        self._files.delete(self._here, True)
        self._files.cancelDeleteOnExit(self._here)
