"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop `FileSystem` API, so they work on any path that Spark can read.
"""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def children(self) -> list[str]:
        """Return this directory's entry names, or an empty list if there is no such directory."""
        if not self._fs.isDirectory(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def read(self) -> bytes:
        """Read the entire file as bytes."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def date(self, mtime_ms: int) -> None:
        """Set this file's modification time, in epoch milliseconds."""
        self._fs.setTimes(self._path, mtime_ms, -1)

    def write(self, content: bytes) -> None:
        """Write `content` to this file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def rename_to(self, target: str) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        destination = self._path_type(target)
        if self._fs.exists(destination) or not self._fs.rename(self._path, destination):
            raise OSError(f"cannot rename {self._path.toString()} to {target}")

    def remove(self) -> None:
        """Delete this path recursively."""
        self._fs.delete(self._path, True)
