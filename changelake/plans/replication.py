"""Jobs that reconcile Silver with its source and monitor the database's replication slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import ENTITIES, INVENTORY, ORDERS, Entity
from changelake.functions.columns import is_live
from changelake.functions.frames import union_all
from changelake.operators import reconcile, slots
from changelake.sources.tables import ENTITY_TABLES, read_source, read_state, read_table


def _replication_check(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    source = read_source(spark, data_dir, entity)
    state = read_state(spark, data_dir, entity)
    return reconcile.compare_with_source(source, state, entity)


def replication_check_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live Silver orders with a dump of the source table, comparing keys and column values."""
    return _replication_check(spark, data_dir, ORDERS)


def replication_check_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live Silver inventory with a dump of the source table, without repairing mismatches."""
    return _replication_check(spark, data_dir, INVENTORY)


def missing_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source rows that have no live row in Silver, with the reason for each."""
    return union_all(
        reconcile.find_missing_keys(
            read_source(spark, data_dir, entity),
            read_state(spark, data_dir, entity),
            entity,
        )
        for entity in ENTITIES
    )


def table_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the source's key, not-null and range constraints in Silver and in incoming inserts."""
    results = []
    for entity in ENTITIES:
        tables = ENTITY_TABLES[entity.name]
        for table, predicate in (
            (tables.state, is_live()),
            (tables.records, "op = 'c'"),
        ):
            violations = reconcile.count_constraint_violations(
                read_table(spark, data_dir, table).where(predicate), entity
            )
            results.append(violations.selectExpr(f"'{table}' AS table_name", "*"))
    return union_all(results)


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far Silver lags behind the changelog for each entity, in log bytes and in keys."""
    changelog = read_table(spark, data_dir, "change_log")
    return union_all(
        reconcile.compute_changelog_lag(
            changelog, read_state(spark, data_dir, entity), entity
        )
        for entity in ENTITIES
    )


def slot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replication slot's latest state."""
    return slots.latest_status(read_table(spark, data_dir, "slot_samples"))


def slot_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each change in a slot's confirmed LSN between consecutive samples."""
    return slots.movements(read_table(spark, data_dir, "slot_samples"))
