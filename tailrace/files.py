"""Hadoop file system helpers for the small metadata files that jobs store alongside their data."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path whose Hadoop file system is resolved from its URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        return child

    @property
    def _path(self):
        return self._new_path(self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List directory entries, skipping hidden ones as Spark's readers do."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    @contextmanager
    def staging_area(self) -> Iterator[StoragePath]:
        """Yield a unique staging path under this directory, hidden from readers.

        The staging directory is deleted on exit, along with anything that has not been moved
        out of it.
        """
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        staging_dir.make_folder()
        try:
            yield staging_dir / "data"
        finally:
            staging_dir.remove()

    def remove(self) -> None:
        """Recursively delete a directory. Only use on directories created by the current run."""
        self._fs.delete(self._path, True)

    def move_to(self, target: StoragePath) -> None:
        """Move this path with a single rename. The target must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file in this directory."""
        temp_path = self / f".{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_path.move_to(self / name)


class VersionedDocument:
    """A small JSON document stored as an append-only directory of numbered versions."""

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._number = 0
        self._content = None

    def latest(self) -> Any:
        """Return the latest content, or None. Uses exponential search to avoid listing files."""
        version, step = self._number, 1
        while step:
            if (self._folder / f"{version + step}.json").exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._number:
            self._number = version
            self._content = (self._folder / f"{version}.json").read_json()
        return self._content

    def add(self, content: Any) -> None:
        """Commit the version after the last one seen. Fails if another writer already did."""
        self._folder.create_json(f"{self._number + 1}.json", content)
        self._number, self._content = self._number + 1, content
