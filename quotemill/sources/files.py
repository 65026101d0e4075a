"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so that other processes resolve it to the same file."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def file_size(self, path: str) -> int | None:
        """Return a file's size in bytes, or None for a directory or a missing path."""
        target = self._path(path)
        return (
            self._fs.getFileStatus(target).getLen() if self._fs.isFile(target) else None
        )

    def signature(self, path: str) -> str:
        """Fingerprint a file or directory by size and modification time, to detect replaced files."""
        target = self._path(path)
        size = self._fs.getContentSummary(target).getLength()
        return f"{size} bytes at {self._fs.getFileStatus(target).getModificationTime()}"

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if the path already exists."""
        target = self._path(path)
        temp_path = self._path(
            posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.pending")
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(path)


class ManagedDirectory(FileSystem):
    """A uniquely named directory under ``parent``. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._fs.delete(self._path(self.path), True)
