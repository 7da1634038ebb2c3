"""File system operations missing from PySpark, implemented with the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the file system (local, HDFS or an object store) that contains `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def uri(self, path: str) -> str:
        """Return the path as a fully qualified, percent-encoded URI for non-Hadoop libraries."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def make_empty_file(self, path: str) -> None:
        self._hadoop.create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        if self._hadoop.exists(self._path(target)) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"can't rename {source} to {target}")

    def remove_folder(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
