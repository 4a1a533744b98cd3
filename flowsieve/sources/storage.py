"""Path operations and atomic writes for any Hadoop file system that supports atomic rename."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._handle).toString()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._system.makeQualified(self._handle).getParent().toString()
        )

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._handle).depth()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self, oldest_first: bool = False) -> list[str]:
        """List this directory's entry names, sorted by name by default, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._handle)
        entries = sorted(
            (oldest_first and status.getModificationTime(), status.getPath().getName())
            for status in statuses
        )
        return [name for _, name in entries if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._system.deleteOnExit(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def create(self, write_fn: Callable[[str], None]) -> None:
        """Create this path atomically by calling ``write_fn`` on a hidden sibling path and then renaming it."""
        if self.exists():
            raise FileExistsError(self.path)
        staging_path = self.parent / f"_pending-{uuid.uuid4().hex}"
        write_fn(staging_path.path)
        staging_path.move_to(self)

    def create_json(self, content: object) -> None:
        """Create a small JSON file."""

        def write_json(path: str) -> None:
            stream = self._system.create(Location(self.spark, path)._handle, False)
            try:
                stream.write(json.dumps(content).encode())
            finally:
                stream.close()

        self.create(write_json)

    def read_json(self):
        stream = self._system.open(self._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
