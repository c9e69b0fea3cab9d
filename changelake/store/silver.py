"""A Silver table: the current state of one entity, one row per key, with deletes kept as tombstones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake import schemas
from changelake.folders import Folder
from changelake.functions.columns import is_live
from changelake.functions.frames import create_empty_df, union_all, with_expressions
from changelake.operators import merge
from changelake.operators.merge_audits import net_changes
from changelake.scratch import materialize
from changelake.store.keyed import REPLACE, KeyedTable, rows_path
from changelake.store.versioned import Version, VersionedTable

log = logging.getLogger(__name__)

_BATCH_TAG = "batch-"
_COUNTS_FILE = "counts.json"


@dataclass(frozen=True)
class MergeStats:
    """Metrics for one merge: the input record count, key counts by action and the resulting table ``version``."""

    version: int | None
    records: int = 0
    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    @property
    def ignored(self) -> int:
        """The number of records that had no key, were superseded or stale, or deleted an unknown key."""
        return self.records - self.inserted - self.updated - self.deleted


class SilverTable(KeyedTable):
    """A keyed table where each merge commits one version, with audit columns recording the action for each key."""

    def __init__(self, folder: Folder, fields: StructType, key: str):
        if reserved := merge.RESERVED_NAMES.intersection(map(str.lower, fields.names)):
            raise ValueError(
                f"the merge needs these column names for itself: {', '.join(sorted(reserved))}"
            )
        self.fields = schemas.columns(StructType([fields[key]]), fields)
        self.key = key
        super().__init__(folder, schemas.silver(self.fields), [key])

    @classmethod
    def open(cls, folder: Folder) -> SilverTable | None:
        """Open the table in ``folder`` using its stored schema, or return None if it has no committed version."""
        table = VersionedTable(folder)
        versions = table.versions()
        if not versions:
            return None
        stored_schema = folder.spark.read.parquet(rows_path(table, versions[-1])).schema
        fields = StructType(
            [field for field in stored_schema if field.name not in merge.RESERVED_NAMES]
        )
        return cls(folder, fields, key=fields.names[0])

    def live(self, version: int | None = None) -> DataFrame:
        """Read a version, excluding tombstones."""
        return self.read(version).where(is_live())

    def read_with_notes(self) -> DataFrame:
        """Read all current rows with the latest version's ``action`` and ``applied_rows`` audit columns."""
        df = self.read(notes=merge.merge_audit_schema(self.fields)).drop("previous")
        return df.fillna({"action": merge.UNTOUCHED, "applied_rows": 0})

    def restore(self, snapshot_df: DataFrame) -> int:
        """Commit an existing snapshot, such as a backup, as the table's next version."""
        return self.replace(
            with_expressions(
                snapshot_df.to(self.schema), is_deleted="is_deleted IS TRUE"
            )
        )

    def expire_tombstones(self, cutoff: datetime) -> DataFrame:
        """Commit a version without the tombstones written before ``cutoff`` and return the removed tombstones.

        Idempotent for a given cutoff. Once a tombstone is removed, a stale change can recreate the deleted row.
        """
        is_expired = (
            F.col("is_deleted") & (F.col("last_synced_at") < cutoff)
        ).eqNullSafe(True)
        if not self.exists():
            return self.read()
        version = self.replace(
            self.read().where(~is_expired),
            f"expiry-{cutoff.astimezone(UTC):%Y%m%dT%H%M%S%f}",
        )
        return self.read(version - 1).where(is_expired)

    def merge(
        self,
        records: DataFrame,
        batch_id: int | None = None,
        *,
        order_by: str | None = "change_id",
        time_column: str = "ts_ms",
        whole_rows: bool = False,
        keep_orphan_deletes: bool = False,
    ) -> MergeStats:
        """Merge flat change records as one batch; see :func:`changelake.operators.merge.merge_batch`.

        If given, ``batch_id`` is recorded in the rows the batch writes. An already merged batch is skipped
        and its original stats are returned.
        """
        changes = merge.standardize(records, self.fields, order_by, time_column)
        return self._publish(
            changes,
            lambda target_df: merge.merge_batch(
                target_df, changes, self.key, whole_rows, keep_orphan_deletes
            ),
            tag=None if batch_id is None else f"{_BATCH_TAG}{batch_id}",
            batch_id=batch_id,
        )

    def merge_batches(
        self, records: DataFrame, after_each: Callable[[], object] | None = None
    ) -> dict[int, MergeStats]:
        """Merge batches in ascending ``batch_id`` order, each as a separate version."""
        stats_by_batch = {}
        for (batch_id,) in sorted(records.select("batch_id").distinct().collect()):
            stats_by_batch[batch_id] = self.merge(
                records.where(f"batch_id = {batch_id:d}"), batch_id
            )
            if after_each:
                after_each()
        return stats_by_batch

    def apply(self, changes: DataFrame, tag: str | None = None) -> MergeStats:
        """Merge standardized changes sequentially; see :func:`changelake.operators.merge.merge_in_order`."""
        return self._publish(
            changes,
            lambda target_df: merge.merge_in_order(target_df, changes, self.key),
            tag,
        )

    def apply_and_report(
        self,
        changes: DataFrame,
        on_replay: Callable[[DataFrame], object],
        tag: str | None = None,
        carry: Sequence[str] = (),
    ) -> MergeStats:
        """Like :meth:`apply`, but first pass the :func:`changelake.operators.merge.replay` output to ``on_replay``."""

        def replay_and_merge(target_df: DataFrame) -> DataFrame:
            replayed_df = materialize(
                merge.replay(target_df, changes, [self.key], carry)
            )
            on_replay(replayed_df)
            return merge.merge_replayed(target_df, replayed_df, self.key)

        return self._publish(changes, replay_and_merge, tag)

    def changed_by(self, *versions: Version) -> DataFrame:
        """Return the rows each ``_version`` wrote, with each key's ``previous`` row. Reads all merges in one scan."""
        merges = [version for version in versions if version.kind != REPLACE]
        merged_df = self.written_by_each(
            merges, merge.merge_audit_schema(self.fields)
        ).where("applied_rows > 0")
        restore_dfs = [
            self._changed_by_restore(version)
            for version in versions
            if version.kind == REPLACE
        ]
        return union_all(
            [
                merged_df.select(
                    *merge.content_columns(self.schema.names), "previous", "_version"
                ),
                *restore_dfs,
            ]
        )

    def _changed_by_restore(self, version: Version) -> DataFrame:
        """Diff a restore against the previous version, since it has no audit data. Dropped keys count as deletes."""
        content_cols = merge.content_columns(self.schema.names)
        before_df = (
            self.read(version.number - 1)
            if version.number
            else create_empty_df(self.spark, self.schema)
        )
        previous_df = before_df.select(
            self.key, F.struct(content_cols).alias("previous")
        )
        diff_df = (
            self.written_by(version)
            .select(content_cols)
            .join(previous_df, self.key, "full")
            .fillna({"is_deleted": True})
        )
        return diff_df.withColumn("_version", F.lit(version.number))

    def change_feed(self, after: int = 0) -> DataFrame:
        """Return the net inserts, updates and deletes of live rows for each version later than ``after``.

        Changes are derived from the merge audit columns, which avoids joining versions.
        """
        changed_df = self.changed_by(*self.versions()[after + 1 :])
        feed_df = net_changes(changed_df, ["_version", self.key], self.fields.names[1:])
        return feed_df.withColumnRenamed("_version", "version")

    def _publish(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        tag: str | None,
        batch_id: int | None = None,
    ) -> MergeStats:
        if (tagged_version := self.version_tagged(tag)) is not None:
            return MergeStats(
                tagged_version,
                **self.folder_of(self.versions()[tagged_version]).read_json(
                    _COUNTS_FILE
                ),
            )
        observation = Observation()

        def merge_and_observe(target_df: DataFrame) -> DataFrame:
            count_exprs = [
                f"count_if(action = '{a}') AS {a}"
                for a in (merge.INSERTED, merge.UPDATED, merge.DELETED)
            ]
            df = merge_fn(target_df).observe(
                observation,
                *map(F.expr, ["coalesce(sum(records), 0) AS records", *count_exprs]),
            )
            batch_id_expr = f"if(applied_rows > 0, {'NULL' if batch_id is None else batch_id}, last_batch_id)"
            return with_expressions(
                df.where("has_row"), last_batch_id=batch_id_expr
            ).drop("has_row", "records")

        version = self._write_update(changes, merge_and_observe, tag)
        metrics = observation.get
        # A new version requires input records; creating the table requires at least one inserted row.
        if metrics["records" if version.number else merge.INSERTED]:
            self.folder_of(version).write_json(_COUNTS_FILE, metrics)
            self.complete(version)
            stats = MergeStats(version.number, **metrics)
        else:
            stats = MergeStats(self.version(), **metrics)
        log.info(
            "merged into %s: %s, %d ignored", self.folder.path, stats, stats.ignored
        )
        return stats


def batch_id_of(version: Version) -> int | None:
    """Return the ``batch_id`` that produced a Silver version, or None if it has none."""
    return (
        int(version.tag.removeprefix(_BATCH_TAG))
        if version.tag.startswith(_BATCH_TAG)
        else None
    )
