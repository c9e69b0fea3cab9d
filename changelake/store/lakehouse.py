"""A lakehouse directory containing Bronze, Silver, quarantine and derived tables."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake import schemas
from changelake.entities import ENTITIES, Entity
from changelake.folders import Folder
from changelake.functions.clock import to_utc_date
from changelake.functions.frames import union_all
from changelake.functions.sql_text import identifier
from changelake.operators.changelog import prepare_bronze_records
from changelake.scratch import materialize, scratch_folder
from changelake.session import run_concurrently
from changelake.store.keyed import KeyedTable
from changelake.store.silver import MergeStats, SilverTable
from changelake.store.versioned import AppendTable

log = logging.getLogger(__name__)

BRONZE, SILVER = "bronze", "silver"

_QUARANTINE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "lineSep": "\n",
}
_RECORD_METADATA_COLUMNS = {
    "op",
    "cdc_lsn",
    "ts_ms",
    "_cdc_op",
    "_lsn",
    "_cdc_ts_ms",
    "change_id",
    "batch_id",
}


def bronze_table(folder: Folder) -> AppendTable:
    return AppendTable(folder, schemas.BRONZE, "partition_date")


class Lakehouse:
    """A collection of tables under one root directory, on any file system Spark supports::

        bronze/<entity>/     all accepted changes, append-only, partitioned by day
        silver/<entity>/     current state of each key, versioned
        quarantine/          rejected messages as JSON Lines, partitioned by day
        gold/<name>/         tables derived from the above
        models/<name>/       fitted models
        checkpoints/<name>/  streaming checkpoints

    If ``root`` is omitted, a scratch directory is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike | None = None,
        entities: Sequence[Entity] = ENTITIES,
    ):
        self.spark = spark
        self.root = Folder(spark, root) if root else scratch_folder(spark, "store")
        self.entities = tuple(entities)

    def declares(self, entity: str) -> bool:
        return any(declared.name == entity for declared in self.entities)

    def folder_of(self, layer: str, entity: str) -> Folder:
        """Return an entity's table directory. Names can come from data, so special characters are hex-escaped."""
        return (
            self.root
            / layer
            / (
                re.sub(r"[^a-z0-9_]", lambda match: f"-{ord(match[0]):x}-", entity)
                or "-"
            )
        )

    def bronze(self, entity: str) -> AppendTable:
        return bronze_table(self.folder_of(BRONZE, entity))

    def silver(self, entity: str) -> SilverTable:
        """Return the Silver table for a declared entity or one created by :meth:`merge_silver`."""
        folder = self.folder_of(SILVER, entity)
        for declared in self.entities:
            if declared.name == entity:
                return SilverTable(folder, declared.schema, declared.key)
        if table := SilverTable.open(folder):
            return table
        raise KeyError(f"entity {entity!r} is neither declared nor stored")

    def quarantine(self) -> AppendTable:
        schema = schemas.columns(schemas.QUARANTINE, day=schemas.DAY)
        return AppendTable(
            self.root / "quarantine", schema, "day", "json", _QUARANTINE_JSON_OPTIONS
        )

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.root / "gold" / name, schemas.columns(schema), keys)

    def append_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> AppendTable:
        return AppendTable(
            self.root / "gold" / name, schemas.columns(schema), partition_by
        )

    def checkpoint(self, job_name: str) -> str:
        return (self.root / "checkpoints" / job_name).path

    def new_model_path(self, name: str) -> str:
        return (
            self.root / "models" / name / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        ).path

    def append_bronze(
        self, entity: str, records: DataFrame, tag: str | None = None
    ) -> int:
        """Append records to an entity's changelog and return the row count. Missing or extra columns are allowed."""
        count = self.bronze(entity).append(
            prepare_bronze_records(records.withColumn("entity", F.lit(entity))), tag
        )
        log.info("appended %d rows to bronze %s", count, entity)
        return count

    def append_changelog(self, changelog: DataFrame, tag: str | None = None) -> int:
        """Append rows to the Bronze table of each entity, declared or not, and return the total row count."""
        entities = [
            entity for (entity,) in changelog.select("entity").distinct().collect()
        ]
        entity_dfs = {
            entity: changelog.where(F.col("entity") == entity) for entity in entities
        }
        append_tasks = [
            partial(self.append_bronze, entity, df, tag)
            for entity, df in entity_dfs.items()
        ]
        return sum(run_concurrently(self.spark, append_tasks))

    def append_quarantine(self, entries: DataFrame, tag: str | None = None) -> int:
        """Append entries to the quarantine table, partitioned by UTC date, and return the row count."""
        count = self.quarantine().append(
            entries.withColumn("day", to_utc_date("quarantined_at")), tag
        )
        log.info("quarantined %d messages", count)
        return count

    def merge_silver(
        self, entity: str, key: str, records: DataFrame, **options
    ) -> MergeStats:
        """Merge a batch of flat records on ``key``, passing ``options`` to :meth:`SilverTable.merge`.

        The schema of an undeclared entity is inferred from its first batch.
        """
        folder = self.folder_of(SILVER, entity)
        table = (
            self.silver(entity) if self.declares(entity) else SilverTable.open(folder)
        )
        if table is None:
            metadata_cols = {
                *_RECORD_METADATA_COLUMNS,
                options.get("time_column"),
                options.get("order_by"),
            }
            table = SilverTable(
                folder,
                StructType([f for f in records.schema if f.name not in metadata_cols]),
                key,
            )
        if table.key != key:
            raise ValueError(f"Silver {entity} is keyed by {table.key}, not by {key}")
        return table.merge(records, **options)

    def changelog(self, added_columns: bool = False) -> DataFrame:
        """Return the union of all Bronze tables. See :meth:`AppendTable.read` for ``added_columns``."""
        return union_all(
            table.read(added_columns=added_columns) for table in self._bronze_tables()
        )

    def changelog_as_ingested(self) -> DataFrame:
        """Return the changelog with an ``arrival`` sort key: append version, then ingestion order within the batch."""
        schema = schemas.columns(schemas.BRONZE, schemas.REPLAY_ORDER)
        bronze_df = union_all(
            table.read_by_version(schema) for table in self._bronze_tables()
        )
        arrival = F.struct(
            "version",
            "replay_order",
            "ingested_at",
            "source_topic",
            "partition_no",
            "offset_no",
        )
        return bronze_df.select(*schemas.BRONZE.names, arrival.alias("arrival"))

    def _bronze_tables(self) -> list[AppendTable]:
        """Return all Bronze tables, or a single empty placeholder if there are none."""
        bronze_dir = self.root / BRONZE
        return [
            bronze_table(bronze_dir / name) for name in sorted(bronze_dir.names())
        ] or [bronze_table(bronze_dir)]

    def quarantine_lines(self) -> DataFrame:
        """Read the quarantine as unparsed lines for the quarantine jobs, treating each day's files as one file."""
        schema = schemas.columns(value=schemas.TEXT, day=schemas.DAY)
        lines_df = AppendTable(
            self.quarantine().folder, schema, "day", "text", {"lineSep": "\n"}
        ).read()
        numbered_df = lines_df.selectExpr(
            "monotonically_increasing_id() AS line_id",
            "concat('quarantine_', date_format(day, 'yyyyMMdd'), '.jsonl') AS file_name",
            "value AS line_text",
        )
        # Materialize to keep line IDs stable across Spark actions.
        return materialize(numbered_df)

    def current_state(self, notes: Sequence[str] = ()) -> DataFrame:
        """Union all entities' Silver tables, including tombstones. Columns an entity lacks are null.

        ``notes`` lists audit columns from :meth:`SilverTable.read_with_notes` to include.
        """
        metadata_cols = [*schemas.CHANGE.names, "is_deleted", *notes]

        def read_entity_state(entity: Entity) -> DataFrame:
            table = self.silver(entity.name)
            silver_df = table.read_with_notes() if notes else table.read()
            key_exprs = [
                f"'{entity.name}' AS entity",
                f"string({identifier(entity.key)}) AS row_key",
            ]
            return silver_df.selectExpr(
                *key_exprs, *map(identifier, entity.value_names), *metadata_cols
            )

        value_cols = dict.fromkeys(
            identifier(name) for entity in self.entities for name in entity.value_names
        )
        return union_all(map(read_entity_state, self.entities)).selectExpr(
            "entity", "row_key", *value_cols, *metadata_cols
        )

    def inspect(self) -> DataFrame:
        """Report table existence, latest committed version and row counts for each layer and entity."""

        def describe_table(layer: str, entity: str) -> DataFrame:
            table = self.silver(entity) if layer == SILVER else self.bronze(entity)
            version = table.version()
            return table.read(version).selectExpr(
                f"'{layer}' AS layer",
                f"'{entity}' AS entity",
                f"{version is not None} AS table_exists",
                f"bigint({'NULL' if version is None else version}) AS version",
                "count(*) AS total_rows",
                f"{'count_if(is_deleted IS NOT TRUE)' if layer == SILVER else 'bigint(NULL)'} AS live_rows",
            )

        return union_all(
            describe_table(layer, entity.name)
            for layer in (BRONZE, SILVER)
            for entity in self.entities
        )
