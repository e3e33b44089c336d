"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop configuration, so paths resolve the same way as in Spark. There is
no general-purpose delete: only the working directories created by this module are ever removed.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:12]}"


class Files:
    """A wrapper around the Hadoop ``Files`` for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._system.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in file listings."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._system.mkdirs(self._path(directory)):
            raise OSError(f"could not make {directory}")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. The target must not exist, but its parent must."""
        if self.exists(target):
            raise FileExistsError(target)
        self._rename(self._path(source), self._path(target))

    def replace(self, source: str, target: str, keep_as: str) -> None:
        """Rename ``source`` to ``target``, backing up any existing target to ``keep_as``."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            self.make_folder(posixpath.dirname(keep_as))
            self._rename(target_path, self._path(keep_as))
        self._rename(self._path(source), target_path)

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file."""
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def session_folder(self, parent: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        directory = self._new_folder(parent)
        self._system.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a directory under ``parent`` that is deleted when the block exits."""
        directory = self._new_folder(parent)
        try:
            yield directory
        finally:
            self._system.delete(self._path(directory), True)

    @contextmanager
    def recovery_folder(self, parent: str) -> Iterator[str]:
        """Create a directory under ``parent`` that is deleted only if the block succeeds."""
        directory = self._new_folder(parent)
        yield directory
        self._system.delete(self._path(directory), True)

    def _new_folder(self, parent: str) -> str:
        directory = posixpath.join(parent, unique_name())
        self.make_folder(directory)
        return directory

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if not self._system.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
