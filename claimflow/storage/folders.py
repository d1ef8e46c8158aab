"""Utilities for directories and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import cache

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = _hadoop_class(spark._jvm, "Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def bare_path(self) -> str:
        """Return the absolute path without the scheme or authority."""
        return self._fs.makeQualified(self._hadoop_path).toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._fs.globStatus(self._hadoop_path))

    def matching_files(self) -> Iterator[str]:
        """Yield the scheme-less paths of files matching this glob pattern, recursing into matching directories."""
        stack = list(self._fs.globStatus(self._hadoop_path) or ())
        while stack:
            if (entry := stack.pop()).isDirectory():
                stack.extend(self._fs.listStatus(entry.getPath()))
            else:
                yield entry.getPath().toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self) -> dict | None:
        """Parse this file as JSON. Return None if it is missing or malformed, e.g. after an interrupted write."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def copy_to(self, target: Location) -> None:
        """Copy this file to `target`, preserving its modification time. The target must not exist."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        copy = _hadoop_class(self.spark._jvm, "FileUtil").copy
        copy(
            self._fs,
            self._hadoop_path,
            target._fs,
            target._hadoop_path,
            False,
            False,
            hadoop_conf,
        )
        target._fs.setTimes(
            target._hadoop_path,
            self._fs.getFileStatus(self._hadoop_path).getModificationTime(),
            -1,
        )

    def move_files(self, target: Location) -> None:
        """Move this directory's part files into `target`. Their names are unique, so nothing is overwritten."""
        self._fs.mkdirs(target._hadoop_path)
        for file in self._fs.globStatus((self / "part-*")._hadoop_path) or ():
            if not self._fs.rename(
                file.getPath(), (target / file.getPath().getName())._hadoop_path
            ):
                raise OSError(f"could not move {file.getPath()} to {target.path}")


class ManagedFolder(Location):
    """A uniquely named directory created on instantiation. This is the only kind of location that supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        if not self._fs.mkdirs(self._hadoop_path):
            raise OSError(f"could not create {self.path}")

    def move(self, name: str, target: Location) -> None:
        """Move the named entry of this directory to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(
            (self / name)._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the named entry, or the whole directory if no name is given."""
        target_path = (self / name if name else self)._hadoop_path
        self._fs.delete(target_path, True)
        self._fs.cancelDeleteOnExit(target_path)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)


@cache
def _hadoop_class(jvm, name: str):
    """Look up a Hadoop file system class. Cached because each part of the qualified name requires a JVM call."""
    return getattr(jvm.org.apache.hadoop.fs, name)
