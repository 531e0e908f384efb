"""Utilities for listing, renaming and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


def glob_escape(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class PathStatus(NamedTuple):
    """A file's size in bytes and modification time. For a folder, the total size and latest time of its files."""

    size: int
    modified: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. It never reads or writes row data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding those Spark treats as hidden. Empty if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def matches(self, folder: str, pattern: str) -> dict[str, PathStatus]:
        """Return the status of each folder entry that matches a glob pattern, keyed by name."""
        entries = {}
        for status in self._glob(folder, pattern):
            name = status.getPath().getName()
            files = (
                [status]
                if status.isFile()
                else self._glob(f"{folder}/{name}", "[^._]*")
            )
            mtimes = (file.getModificationTime() for file in files)
            entries[name] = PathStatus(
                sum(file.getLen() for file in files), max(mtimes, default=0)
            )
        return entries

    def data_files(self, folder: str) -> list[int]:
        """Return the size in bytes of each Parquet file under a folder, searching recursively."""
        sizes = []
        files = self._hadoop.listFiles(self._path(folder), True)
        while files.hasNext():
            if (status := files.next()).getPath().getName().endswith(".parquet"):
                sizes.append(status.getLen())
        return sizes

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, or None."""
        statuses = self._glob(folder, pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def _glob(self, folder: str, pattern: str) -> Sequence[Any]:
        return (
            self._hadoop.globStatus(self._path(f"{glob_escape(folder)}/{pattern}"))
            or []
        )

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def publish(self, source: str, target: str) -> None:
        """Rename a fully written file or folder to its final path, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    def new_folder(self, prefix: str) -> str:
        """Return a unique path starting with ``prefix``, and register it as owned by this instance."""
        folder = f"{prefix}{uuid4().hex}"
        self._own.add(folder)
        return folder

    def is_own(self, path: str) -> bool:
        return any(
            folder in self._own
            for folder in accumulate(path.split("/"), "{}/{}".format)
        )

    def remove(self, path: str) -> None:
        """Delete a folder owned by this instance, or a path under one. All deletes in the library go through here."""
        if not self.is_own(path):
            raise PermissionError(f"{path} was not made by this run")
        self._hadoop.delete(self._path(path), True)
        self._own.discard(path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a temporary folder whose path starts with ``prefix``, and delete it on exit."""
        folder = self.new_folder(f"{prefix}-")
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self.remove(folder)
