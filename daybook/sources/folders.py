"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system the session is configured for: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def arrow_uri(self) -> str:
        """Fully qualified, Arrow-compatible URI. Uses the session's default file system if the path has no scheme."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def size_in_bytes(self) -> int:
        """Return the total size of all files under this path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch all names in a single JVM call, since a long-running stream creates thousands of entries.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def touched_at(self, filename: str) -> dict[str, float]:
        """Map each subdirectory containing the file to its modification time (epoch seconds, file system clock)."""
        statuses = (
            self._files.globStatus(self._hadoop_path(self._path, f"*/{filename}")) or []
        )
        return {
            status.getPath().getParent().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def touch(self, filename: str) -> None:
        """Create or overwrite an empty file. The write is atomic on every file system because there is no content."""
        self._files.create(self._hadoop_path(self._path, filename), True).close()


class OwnedFolder(Folder):
    """A directory created by the current run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self, max_workers: int = 1) -> None:
        """Delete the directory recursively, removing up to ``max_workers`` entries in parallel."""
        if max_workers > 1:
            with ThreadPoolExecutor(max_workers) as pool:
                list(
                    pool.map(
                        lambda name: self._files.delete(
                            self._hadoop_path(self._path, name), True
                        ),
                        self.names(),
                    )
                )
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class TemporaryFolder(OwnedFolder):
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
