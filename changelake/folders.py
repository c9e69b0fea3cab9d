"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper for the Hadoop FileSystem operations that DataFrame readers and writers don't expose."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves to the same location everywhere."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        if not self._system.isDirectory(self._location):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )
        # Fetch the listing as one string, "{parent/a,parent/b}", to avoid several Py4J calls per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return (
            f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
            if len(paths)
            else []
        )

    def holds(self, suffix: str) -> bool:
        """Return whether any file under the path has this suffix, searching recursively."""
        if not self.exists():
            return False
        files = self._system.listFiles(self._location, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(suffix):
                return True
        return False

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._location).getLength()

    def create_marker(self, name: str) -> None:
        """Create an empty marker file in the folder, failing if it already exists."""
        self._system.create((self / name)._location, False).close()

    def write_json(self, name: str, value: dict | list) -> None:
        """Write a small JSON file. The write is not atomic, so only trust the file once a commit marker exists."""
        self._system.mkdirs(self._location)
        self._java("org.apache.hadoop.fs.FileUtil").write(
            self._system, (self / name)._location, json.dumps(value)
        )

    def read_json(self, name: str) -> dict | list:
        stream = self._system.open((self / name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A uniquely named folder created on construction. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
