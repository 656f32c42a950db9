"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    """The file count, total size and modification time of a file or directory. Count and size are recursive."""

    n_files: int
    n_bytes: int
    modified: int


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, as it appears in Spark's file listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def walk(self, folder: str) -> Iterator[str]:
        """Recursively yield every file's URI in Spark's format. Unlike Spark's listing, this includes hidden files."""
        pending = [self._path(folder)]
        while pending:
            for status in self._fs.listStatus(pending.pop()):
                if status.isDirectory():
                    pending.append(status.getPath())
                else:
                    yield self._path(status.getPath().toString()).toUri().toString()

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def summary(self, path: str) -> ContentSummary:
        content = self._fs.getContentSummary(self._path(path))
        status = self._fs.getFileStatus(self._path(path))
        return ContentSummary(
            content.getFileCount(), content.getLength(), status.getModificationTime()
        )

    def first_line(self, path: str) -> str:
        io = self._jvm.java.io
        with closing(
            io.BufferedReader(
                io.InputStreamReader(self._fs.open(self._path(path)), "UTF-8")
            )
        ) as reader:
            return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")

    def create(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> None:
        """Create a directory that is deleted when the application exits. Fails if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
