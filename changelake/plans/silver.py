"""Jobs that build, merge into, repair and audit Silver tables."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import schemas
from changelake.entities import ENTITIES, INVENTORY, ORDERS, Entity
from changelake.functions.frames import create_empty_df, union_all
from changelake.operators import merge, merge_audits
from changelake.operators.changelog import filter_by_entities
from changelake.session import run_concurrently
from changelake.sources.tables import read_records, read_source, read_state, read_table
from changelake.store import maintenance
from changelake.store.gold import RevenueTable
from changelake.store.lakehouse import Lakehouse
from changelake.store.silver import MergeStats, SilverTable

# Default cutoff timestamps for silver_as_of_position and tombstone_expiry.
AS_OF = datetime(2025, 3, 31, tzinfo=UTC)
TOMBSTONE_HORIZON = datetime(2025, 2, 24, tzinfo=UTC)


def restored(store: Lakehouse, data_dir: str, entity: Entity) -> SilverTable:
    """Return the entity's Silver table, restoring it from the input state table if it doesn't exist yet."""
    table = store.silver(entity.name)
    if not table.exists():
        table.restore(read_state(store.spark, data_dir, entity))
    return table


def _read_state_and_changes(
    spark: SparkSession, data_dir: str, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    return read_state(spark, data_dir, entity), merge.standardize(
        read_records(spark, data_dir, entity), entity.schema
    )


def _state_columns(entity: Entity) -> list[str]:
    return [*entity.field_names, *schemas.CHANGE.names, "is_deleted"]


def silver_initial_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create the Silver orders table from its first batch of change records."""
    store = Lakehouse(spark, store_dir)
    store.merge_silver(ORDERS.name, ORDERS.key, read_records(spark, data_dir, ORDERS))
    return store.silver(ORDERS.name).read().selectExpr(*_state_columns(ORDERS))


def silver_merge_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all order changes as one batch and return the updated table with the merge action for each key."""
    store = Lakehouse(spark, store_dir)
    table = restored(store, data_dir, ORDERS)
    store.merge_silver(ORDERS.name, ORDERS.key, read_records(spark, data_dir, ORDERS))
    return table.read_with_notes().selectExpr(*_state_columns(ORDERS), "action")


def silver_merge_keep_tombstones(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge full rows and keep tombstones for unmatched deletes, so the result is independent of arrival order."""
    table = restored(Lakehouse(spark, store_dir), data_dir, ORDERS)
    table.merge(
        read_records(spark, data_dir, ORDERS), whole_rows=True, keep_orphan_deletes=True
    )
    return table.read().selectExpr(*_state_columns(ORDERS))


def silver_merge_inventory(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge inventory changes batch by batch. A rerun on the same store skips batches that are already merged."""
    table = restored(Lakehouse(spark, store_dir), data_dir, INVENTORY)
    table.merge_batches(read_records(spark, data_dir, INVENTORY))
    return table.read().selectExpr(*_state_columns(INVENTORY), "last_batch_id")


def silver_merge_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge order changes batch by batch and return each batch's merge metrics and resulting row counts."""
    table = restored(Lakehouse(spark, store_dir), data_dir, ORDERS)
    metric_names = ["version", "records", "inserted", "updated", "deleted", "ignored"]

    def compute_batch_metrics(batch_id: int, stats: MergeStats) -> DataFrame:
        return table.read(stats.version).selectExpr(
            f"{batch_id}L AS batch_id",
            *[f"{getattr(stats, name)}L AS {name}" for name in metric_names],
            "count_if(NOT is_deleted) AS live_rows",
            "count_if(is_deleted) AS tombstones",
        )

    stats_by_batch = table.merge_batches(read_records(spark, data_dir, ORDERS))
    schema = schemas.columns(
        **dict.fromkeys(
            ["batch_id", *metric_names, "live_rows", "tombstones"], schemas.LONG
        )
    )
    return union_all(
        [
            create_empty_df(spark, schema),
            *[compute_batch_metrics(*item) for item in stats_by_batch.items()],
        ]
    )


def silver_time_travel(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, version: int = 3
) -> DataFrame:
    """Merge order changes batch by batch, then read the table as of ``version``, capped at the latest version."""
    table = restored(Lakehouse(spark, store_dir), data_dir, ORDERS)
    table.merge_batches(read_records(spark, data_dir, ORDERS))
    version = min(version, table.version())
    return table.read(version).selectExpr(
        *_state_columns(ORDERS), f"{version}L AS version"
    )


def silver_change_feed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge inventory changes batch by batch and return the net row changes between consecutive versions."""
    table = restored(Lakehouse(spark, store_dir), data_dir, INVENTORY)
    table.merge_batches(read_records(spark, data_dir, INVENTORY))
    return table.change_feed()


def revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh revenue totals after each order batch and return the groups each batch changed."""
    store = Lakehouse(spark, store_dir)
    orders_table = restored(store, data_dir, ORDERS)
    revenue_table = RevenueTable(store)
    revenue_table.refresh()
    orders_table.merge_batches(
        read_records(spark, data_dir, ORDERS), after_each=revenue_table.refresh
    )
    return revenue_table.movements().drop("version")


def silver_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild Silver in an empty store from the changelog alone, reproducing the result of live ingestion."""
    store = Lakehouse(spark, store_dir)
    maintenance.catch_up(store, read_table(spark, data_dir, "change_log"))
    return store.current_state()


def silver_catch_up(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the changelog to update Silver tables that are lagging or were restored from a backup."""
    store = Lakehouse(spark, store_dir)
    run_concurrently(
        spark, [partial(restored, store, data_dir, entity) for entity in store.entities]
    )
    maintenance.catch_up(store, read_table(spark, data_dir, "change_log"))
    return store.current_state(notes=["applied_rows"])


def silver_as_of_position(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of_lsn: int | None = None,
) -> DataFrame:
    """Rebuild orders and inventory as of the same LSN, so that they form a consistent snapshot.

    Defaults to the highest LSN among order inserts ingested before :data:`AS_OF`.
    """
    changelog_df = read_table(spark, data_dir, "change_log")
    if as_of_lsn is None:
        inserts_df = (
            filter_by_entities(changelog_df, ORDERS)
            .where("op = 'c'")
            .where(F.col("ingested_at") < AS_OF)
        )
        as_of_lsn = inserts_df.agg(F.max("cdc_lsn")).first()[0] or 0
    as_of_store = maintenance.rebuild_as_of(
        Lakehouse(spark, store_dir), as_of_lsn, changelog_df
    )
    return as_of_store.current_state().withColumn(
        "as_of_lsn", F.lit(as_of_lsn).cast("bigint")
    )


def tombstone_expiry(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    horizon: datetime = TOMBSTONE_HORIZON,
) -> DataFrame:
    """Expire tombstones older than ``horizon`` and report which later changes would resurrect a deleted row."""
    store = Lakehouse(spark, store_dir)

    def expire_and_audit(entity: Entity) -> DataFrame:
        expired_df = restored(store, data_dir, entity).expire_tombstones(horizon)
        changes_df = merge.standardize(
            read_records(spark, data_dir, entity), entity.schema
        )
        resurrected_df = merge_audits.find_resurrected_rows(
            expired_df, changes_df, entity.key
        ).withColumnRenamed(entity.key, "row_key")
        return resurrected_df.selectExpr(f"'{entity.name}' AS entity", "*")

    return union_all(
        run_concurrently(
            spark, [partial(expire_and_audit, entity) for entity in store.entities]
        )
    )


def _resync(store: Lakehouse, data_dir: str, entity: Entity) -> DataFrame:
    restored(store, data_dir, entity)
    return maintenance.resync(store, entity, read_source(store.spark, data_dir, entity))


def inventory_resync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resync Silver inventory from a full source snapshot and return the repair records."""
    return _resync(Lakehouse(spark, store_dir), data_dir, INVENTORY)


def orders_resync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resync Silver orders from a full source snapshot and return the repair records."""
    return _resync(Lakehouse(spark, store_dir), data_dir, ORDERS)


def _replay_changes(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return merge.replay(*_read_state_and_changes(spark, data_dir, entity), [entity.key])


def event_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge outcome of each inventory change when applied one at a time in arrival order."""
    return _replay_changes(spark, data_dir, INVENTORY).selectExpr(
        "arrival AS change_id",
        "sku",
        "met.cdc_lsn AS stored_lsn",
        "met.ts_ms AS stored_ts_ms",
        "outcome",
    )


def ordering_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-order, duplicate, late and clock-skewed changes for each entity."""
    return union_all(
        merge_audits.count_ordering_cases(
            _replay_changes(spark, data_dir, entity)
        ).selectExpr(f"'{entity.name}' AS entity", "*")
        for entity in ENTITIES
    )


def replay_idempotence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the merge is idempotent: redelivering all order changes must leave every row unchanged."""
    return merge_audits.check_idempotency(
        *_read_state_and_changes(spark, data_dir, ORDERS), ORDERS.key
    )


def batch_event_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose state differs between a bulk backfill and per-event ingestion of the same changes."""
    return merge_audits.find_batch_divergence(
        *_read_state_and_changes(spark, data_dir, ORDERS), ORDERS.key
    )


def tombstone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each deleted key stayed deleted, was resurrected, or never had a tombstone written."""
    return merge_audits.tombstone_outcomes(
        filter_by_entities(read_table(spark, data_dir, "change_log"), *ENTITIES)
    )


def stale_change_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after a newer change stale changes arrive, which sets the required tombstone retention."""
    return merge_audits.stale_delays(
        filter_by_entities(read_table(spark, data_dir, "change_log"), *ENTITIES)
    )
