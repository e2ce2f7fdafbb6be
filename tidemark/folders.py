"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession

# File systems that support atomic directory renames.
_ATOMIC_RENAME_SCHEMES = {"file", "hdfs", "viewfs"}


class Folder:
    """Hadoop FileSystem wrapper for metadata operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._handle = self._system.makeQualified(hadoop_path)
        self.path: str = self._handle.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def scheme(self) -> str:
        return self.path.partition(":")[0]

    @property
    def renames_atomically(self) -> bool:
        return self.scheme in _ATOMIC_RENAME_SCHEMES

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def create(self) -> Folder:
        self._system.mkdirs(self._handle)
        return self

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        matches = self._system.globStatus(self._handle.suffix(f"/{pattern}")) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def size_in_bytes(self) -> int:
        return self._system.getContentSummary(self._handle).getLength()

    def move_to(self, target: Folder) -> None:
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A folder created and owned by this process. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._handle)
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)
