"""Path operations and small metadata file I/O on any file system configured for Spark."""

import re
import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path, resolved the way Spark's own readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        raw_path = self._hadoop.Path(path)
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._path.toString()

    def without_scheme(self) -> str:
        """Return the absolute path within its file system."""
        return self._path.toUri().getPath().rstrip("/")

    def as_pattern(self) -> str:
        """Return the path with glob metacharacters escaped."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))

    def contains(self, path: str) -> bool:
        """Return whether ``path`` is this directory or one of its descendants."""
        return f"{HadoopPath(self._spark, path)}/".startswith(
            f"{str(self).rstrip('/')}/"
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def delete(self) -> None:
        """Recursively delete a directory. Intended only for output the calling job has just written."""
        self._fs.delete(self._path, True)

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._hadoop.Path(f"{self.as_pattern()}/{pattern}"))
            or []
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Write a small file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._hadoop.Path(
            self._path.getParent(), f".{uuid.uuid4().hex}.tmp"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        is_published = not self._fs.exists(self._path) and self._fs.rename(
            temp_path, self._path
        )
        if not is_published:
            self._fs.delete(temp_path, False)
        return is_published
