"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they share Spark's storage access and credentials.
No operation deletes or overwrites data.
"""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return name if ":/" in name else f"{self.uri}/{name}"

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the directories are the same or one contains the other."""
        return (self / "").startswith(other / "") or (other / "").startswith(self / "")

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._fs.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        """Return whether an existing path is a file rather than a directory."""
        return self._fs.getFileStatus(self._path(name)).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths matching a relative glob."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the glob matches without fetching their names from the JVM."""
        return len(self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match, if any, without fetching the others."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def modified(self, name: str) -> int:
        """Return a path's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(self / name)

    def _path(self, name: str):
        return self._new_path(self / name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
