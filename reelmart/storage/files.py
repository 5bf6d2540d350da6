"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system identified by its URI."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._to_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the full URI of a file or subdirectory."""
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._fs.exists(self._entry(name))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted subdirectory names of this directory, or of ``name`` if given."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
            if status.isDirectory()
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.path(name))

    def new_temporary_subfolder(self) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its URI."""
        temp_dir = self._new_subfolder()
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def subfolder_for_block(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its URI, and delete it when the context exits."""
        temp_dir = self._new_subfolder()
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _new_subfolder(self):
        subdir = self._entry(f"reelmart-{uuid.uuid4().hex}")
        self._fs.mkdirs(subdir)
        return subdir

    def _entry(self, name: str):
        return self._to_path(self.path(name))
