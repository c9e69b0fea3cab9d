"""Versioned, file-based tables with atomic commits.

Each write is a regular ``DataFrame.write`` to a new directory, committed by an empty marker file in
``_complete``. Readers only see committed directories, so failed writes are never visible, and nothing is
overwritten or deleted. A write can have a tag, such as its batch ID. Tagged writes are idempotent, which
gives exactly-once results when replaying after a crash. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.folders import Folder
from changelake.functions.frames import create_empty_df
from changelake.operators.skew import is_small
from changelake.schemas import TEXT, columns

APPEND = "append"

_VERSION_FOLDER = re.compile(
    r"version=(?P<number>\d+)\.(?P<kind>[a-z]+)\.(?P<tag>[\w-]*)\.[0-9a-f]+"
)


class Version(NamedTuple):
    number: int
    kind: str
    tag: str
    folder: str


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits a version while this one is being written."""


class VersionedTable:
    """A table stored as a directory of versions, numbered from 0."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self._markers = folder / "_complete"

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        matches = filter(None, map(_VERSION_FOLDER.fullmatch, self._markers.names()))
        return sorted(
            Version(int(match["number"]), match["kind"], match["tag"], match[0])
            for match in matches
        )

    def version(self) -> int | None:
        """Return the latest committed version number, or None if the table doesn't exist."""
        versions = self.versions()
        return versions[-1].number if versions else None

    def exists(self) -> bool:
        return self.version() is not None

    def version_tagged(self, tag: str | None) -> int | None:
        return (
            next(
                (version.number for version in self.versions() if version.tag == tag),
                None,
            )
            if tag
            else None
        )

    def was_started(self) -> bool:
        """Return whether any write to this table has started, committed or not."""
        return any(map(_VERSION_FOLDER.fullmatch, self.folder.names()))

    def begin(
        self,
        kind: str,
        tag: str | None = None,
        prior_versions: Sequence[Version] | None = None,
    ) -> Version:
        """Allocate the next version after ``prior_versions``, with a unique directory name for each write attempt."""
        number = len(self.versions() if prior_versions is None else prior_versions)
        folder = f"version={number:08d}.{kind}.{tag or ''}.{uuid.uuid4().hex[:8]}"
        if not _VERSION_FOLDER.fullmatch(folder):
            raise ValueError(f"tag {tag!r} may hold only letters, digits, '_' and '-'")
        return Version(number, kind, tag or "", folder)

    def folder_of(self, version: Version) -> Folder:
        return self.folder / version.folder

    def complete(self, version: Version) -> None:
        """Commit a written version, making it visible to readers."""
        if len(self.versions()) != version.number:
            raise ConcurrentWriteError(
                f"{self.folder.path} already has a version {version.number}"
            )
        self._markers.create_marker(version.folder)


class AppendTable(VersionedTable):
    """An append-only table, optionally partitioned by one column of its schema."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(folder)
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.options = dict(options or {})

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Append ``df`` and return the row count. Empty input or an already committed tag creates no version."""
        if self.version_tagged(tag) is not None:
            return 0
        version = self.begin(APPEND, tag)
        observation = Observation()
        observed_df = self._laid_out(df).observe(
            observation, F.expr("count(*) AS rows")
        )
        observed_df.write.save(
            self.folder_of(version).path,
            self.file_format,
            None,
            self.partition_by,
            **self.options,
        )
        count = observation.get["rows"]
        if count:
            self.complete(version)
        return count

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition so that small partitions produce one file each and large ones are split across tasks."""
        if self.partition_by is None:
            return df
        if is_small(df):
            # File open overhead dominates small writes, and rebalancing would coalesce them into a single task.
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by
            )
        return df.hint("rebalance", self.partition_by)

    def read(
        self, version: int | None = None, added_columns: bool = False
    ) -> DataFrame:
        """Read the rows appended up to ``version``, or return an empty DataFrame if the table doesn't exist.

        Declared columns missing from older appends are null. ``added_columns`` enables schema merging to
        include undeclared columns, at the cost of reading every file's footer.
        """
        if not added_columns:
            return self.read_by_version(self.schema, version).drop("version")
        return create_empty_df(self.spark, self.schema).unionByName(
            self.read_as_stored(version), allowMissingColumns=True
        )

    def read_as_stored(self, version: int | None = None) -> DataFrame:
        """Read rows using the merged schema of the stored files. This requires reading every file's footer."""
        return self.read_by_version(None, version).drop("version")

    def read_by_version(
        self, schema: StructType | None, version: int | None = None
    ) -> DataFrame:
        """Read rows using ``schema``, adding each row's ``version`` as a string that sorts in append order."""
        paths = [
            self.folder_of(v).path
            for v in self.versions()
            if version is None or v.number <= version
        ]
        if not paths:
            return create_empty_df(
                self.spark, columns(schema or self.schema, version=TEXT)
            )
        reader = self.spark.read.options(
            basePath=self.folder.path, mergeSchema=schema is None, **self.options
        )
        return reader.load(paths, self.file_format, schema)
