"""Versioned tables with one row per key and time travel support."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.folders import Folder
from changelake.functions.frames import create_empty_df
from changelake.operators.skew import is_small
from changelake.schemas import LONG, columns
from changelake.scratch import materialize
from changelake.settings import REWRITE_BYTES
from changelake.store.versioned import Version, VersionedTable

# Write types. A replace and a snapshot both contain all rows, but a snapshot is produced by an update.
REPLACE = "replace"
SNAPSHOT = "snapshot"
PATCH = "patch"

MAX_BROADCAST_KEY_BYTES = 128 << 20
# A patch is compacted into a new snapshot when its keys are too large to broadcast or its size exceeds this
# fraction of the snapshot size.
MAX_PATCH_FRACTION = 0.25
_BYTES_PER_BROADCAST_ROW = 32
# Up to this many keys are also pushed down to the scan, which can then skip non-matching pages in sorted files.
MAX_PUSHDOWN_KEYS = 256
# For longer IN lists, Parquet checks only the list's min and max values against its statistics.
_MAX_IN_FILTER_VALUES = 10

_EMPTY_AUDIT_SCHEMA = StructType()
_VERSION_PATH_PATTERN = r"/version=(\d+)\.[^/]*/rows/[^/]*$"


class KeyedTable(VersionedTable):
    """A table whose versions are full snapshots or, for small updates to a large table, merge-on-read patches.

    A patch contains the rows for all keys affected since the last snapshot. Its keys are checked against the
    broadcast size limit, so writing, reading and compacting a patch never shuffle the table. Only updates
    whose keys exceed that limit are joined with the full table.

    A write may include audit columns beyond the table schema. Readers can request them with ``notes``; they
    are null for rows that the version didn't write.
    """

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]):
        super().__init__(folder)
        self.schema = schema
        self.keys = list(keys)

    def read(
        self, version: int | None = None, notes: StructType = _EMPTY_AUDIT_SCHEMA
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). The result is empty if the table doesn't exist."""
        history = self.versions()
        if version is not None and not 0 <= version < len(history):
            raise ValueError(f"{self.folder.path} has no version {version}")
        return self._rows(history if version is None else history[: version + 1], notes)

    def read_touched(self, affected_df: DataFrame) -> DataFrame:
        """Read the current rows, filtered to the keys in ``affected_df`` only if that avoids a large shuffle."""
        history = self.versions()
        current_df = self._rows(history)
        keys = self._few_keys(affected_df, history)
        return current_df if keys is None else self._pick(current_df, keys)

    def written_by(
        self, version: Version, notes: StructType = _EMPTY_AUDIT_SCHEMA
    ) -> DataFrame:
        """Read a version's own data files, which include every row it changed, with the requested audit columns."""
        return self.spark.read.schema(columns(self.schema, notes)).parquet(
            rows_path(self, version)
        )

    def written_by_each(
        self, versions: Sequence[Version], notes: StructType = _EMPTY_AUDIT_SCHEMA
    ) -> DataFrame:
        """Like :meth:`written_by`, but read multiple versions in one scan and add a ``_version`` column."""
        schema = columns(self.schema, notes)
        if not versions:
            return create_empty_df(self.spark, columns(schema, _version=LONG))
        df = self.spark.read.schema(schema).parquet(
            *(rows_path(self, version) for version in versions)
        )
        version_col = F.regexp_extract("_metadata.file_path", _VERSION_PATH_PATTERN, 1)
        return df.withColumn("_version", version_col.cast(LONG))

    def replace(self, rows: DataFrame, tag: str | None = None) -> int:
        """Overwrite the table with ``rows`` and return the committed version number."""
        if (existing_version := self.version_tagged(tag)) is not None:
            return existing_version
        version = self._write(self.begin(REPLACE, tag), rows)
        self.complete(version)
        return version.number

    def update(
        self,
        affected_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        tag: str | None = None,
    ) -> int:
        """Commit an update for the keys in ``affected_df`` and return the version number.

        ``update_fn`` receives the current rows for at least the affected keys and returns their replacements.
        """
        if (existing_version := self.version_tagged(tag)) is not None:
            return existing_version
        version = self._write_update(affected_df, update_fn, tag)
        self.complete(version)
        return version.number

    def upsert(
        self, rows: DataFrame, tag: str | None = None, removed: DataFrame | None = None
    ) -> int:
        """Delete the keys in ``removed``, then upsert ``rows``, in a single commit. Return the version number."""
        affected_df = rows.select(self.keys)
        if removed is not None:
            affected_df = affected_df.union(removed.select(self.keys))

        def apply_upsert(current_df: DataFrame) -> DataFrame:
            return current_df.join(
                affected_df.select(self._key()),
                self._key() == F.col("_key"),
                "left_anti",
            ).unionByName(rows)

        return self.update(affected_df, apply_upsert, tag)

    def _write_update(
        self,
        affected_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        tag: str | None,
    ) -> Version:
        """Write the files for an update without committing the version."""
        history = self.versions()
        current_df = self._rows(history)
        keys = self._few_keys(affected_df, history)
        if keys is None:
            return self._write(
                self.begin(SNAPSHOT, tag, history), update_fn(current_df)
            )

        patch_keys = self._extended_patch(history, keys)
        version = self.begin(SNAPSHOT if patch_keys is None else PATCH, tag, history)
        if patch_keys is None:
            base_df = current_df
        else:
            patch_keys.write.parquet((self.folder_of(version) / "keys").path)
            base_df = (
                self.written_by(history[-1])
                if history[-1].kind == PATCH
                else current_df.limit(0)
            )
        updated_df = update_fn(self._pick(current_df, keys))
        return self._write(
            version,
            updated_df.unionByName(
                self._without(base_df, keys), allowMissingColumns=True
            ),
        )

    def _few_keys(
        self, affected_df: DataFrame, history: Sequence[Version]
    ) -> DataFrame | None:
        """Return the distinct keys, or None if they can't be broadcast or the table is small enough to rewrite."""
        if self._snapshot_bytes(history) <= REWRITE_BYTES.get(self.spark):
            return None
        keys = materialize(affected_df.select(self.keys).distinct()).select(self._key())
        return keys if _can_broadcast(keys) else None

    def _snapshot_bytes(self, history: Sequence[Version]) -> int:
        return self.folder_of(_last_snapshot(history)).size() if history else 0

    def _extended_patch(
        self, history: Sequence[Version], keys: DataFrame
    ) -> DataFrame | None:
        """Return the cumulative keys for the next patch, or None if compaction into a snapshot is due."""
        if history[-1].kind != PATCH:
            return keys
        if self.folder_of(
            history[-1]
        ).size() > MAX_PATCH_FRACTION * self._snapshot_bytes(history):
            return None
        all_keys = keys.union(
            self._keys_of(history[-1]).join(F.broadcast(keys), "_key", "left_anti")
        )
        return all_keys if _can_broadcast(all_keys) else None

    def _write(self, version: Version, rows: DataFrame) -> Version:
        output_df = rows if is_small(rows) else rows.sortWithinPartitions(self.keys)
        output_df.write.parquet(rows_path(self, version))
        return version

    def _rows(
        self, history: Sequence[Version], notes: StructType = _EMPTY_AUDIT_SCHEMA
    ) -> DataFrame:
        if not history:
            return create_empty_df(self.spark, columns(self.schema, notes))
        latest_df = self.written_by(history[-1], notes)
        if history[-1].kind != PATCH:
            return latest_df
        unpatched_df = self._without(
            self.written_by(_last_snapshot(history)), self._keys_of(history[-1])
        )
        return unpatched_df.unionByName(latest_df, allowMissingColumns=True)

    def _key(self) -> Column:
        """Wrap the key columns in a struct to form a null-safe join key."""
        return F.struct(*self.keys).alias("_key")

    def _keys_of(self, version: Version) -> DataFrame:
        schema = columns(_key=StructType([self.schema[name] for name in self.keys]))
        return self.spark.read.schema(schema).parquet(
            (self.folder_of(version) / "keys").path
        )

    def _pick(self, rows: DataFrame, broadcast_keys: DataFrame) -> DataFrame:
        """Filter ``rows`` to the given keys. The result is materialized so that reusing it doesn't rescan the table."""
        first_key_values = [
            key[0] for (key,) in broadcast_keys.take(MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(first_key_values) <= MAX_PUSHDOWN_KEYS and all(
            isinstance(value, str | int | None) for value in first_key_values
        ):
            key = F.col(self.keys[0])
            value_batches = batched(
                set(first_key_values) - {None}, _MAX_IN_FILTER_VALUES
            )
            rows = rows.where(
                reduce(
                    or_, (key.isin(*values) for values in value_batches), key.isNull()
                )
            )
        return materialize(
            rows.join(
                F.broadcast(broadcast_keys), self._key() == F.col("_key"), "left_semi"
            )
        )

    def _without(self, rows: DataFrame, broadcast_keys: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(broadcast_keys), self._key() == F.col("_key"), "left_anti"
        )


def rows_path(table: VersionedTable, version: Version) -> str:
    return (table.folder_of(version) / "rows").path


def _can_broadcast(keys: DataFrame) -> bool:
    size_expr = (
        f"coalesce(sum(octet_length(string(_key)) + {_BYTES_PER_BROADCAST_ROW}), 0)"
    )
    return keys.selectExpr(size_expr).first()[0] <= MAX_BROADCAST_KEY_BYTES


def _last_snapshot(history: Sequence[Version]) -> Version:
    return next(version for version in reversed(history) if version.kind != PATCH)
