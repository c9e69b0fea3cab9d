"""Jobs that audit and maintain the Bronze changelog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import INVENTORY
from changelake.functions.frames import union_all
from changelake.operators import deliveries, images, traffic, transactions
from changelake.operators.changelog import filter_by_entities, filter_by_ingest_date
from changelake.sources.tables import read_for_parsing, read_table
from changelake.store.lakehouse import BRONZE, Lakehouse
from changelake.store.maintenance import write_compacted
from changelake.store.views import publish_views


def changelog_lookup(
    spark: SparkSession,
    data_dir: str,
    entity: str = INVENTORY.name,
    key: str = "ART-WASHER-M8",
) -> DataFrame:
    """Return the audit trail of one key in arrival order."""
    return deliveries.get_key_history(
        read_table(spark, data_dir, "change_log"), entity, key
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages duplicated in the changelog by at-least-once delivery."""
    return deliveries.find_duplicate_deliveries(
        read_table(spark, data_dir, "change_log")
    )


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose changes span multiple broker partitions and could therefore arrive out of order."""
    return deliveries.find_multi_partition_keys(
        read_table(spark, data_dir, "change_log")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the broker offsets that are in neither the changelog nor the quarantine."""
    changelog = read_table(spark, data_dir, "change_log")
    quarantine = read_table(spark, data_dir, "quarantine_lines")
    return deliveries.find_offset_gaps(changelog, quarantine)


def column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail from before and after images."""
    return images.field_changes(read_for_parsing(spark, data_dir, "change_log"))


def image_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes by finding before images that don't match the previous after image."""
    return images.find_before_image_mismatches(
        read_for_parsing(spark, data_dir, "change_log")
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise source transactions, including missing changes and arrival time spread."""
    return transactions.summarize_transactions(
        read_table(spark, data_dir, "change_log")
    )


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions into groups that change disjoint rows and can be replayed or repaired independently."""
    return transactions.group_connected_transactions(
        read_table(spark, data_dir, "change_log")
    )


def bronze_date_range_audit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: date | None = date(2025, 3, 10),
    until: date | None = date(2025, 3, 16),
) -> DataFrame:
    """Write the changelog to Bronze and audit a date range through the Bronze views, using partition pruning."""
    store = Lakehouse(spark, store_dir)
    store.append_changelog(
        filter_by_entities(read_table(spark, data_dir, "change_log"), *store.entities),
        tag="change_log",
    )

    def read_bronze_view(entity: str) -> DataFrame:
        is_published = publish_views(store, BRONZE, entity)
        return (
            spark.table(f"{BRONZE}_{entity}")
            if is_published
            else store.bronze(entity).read()
        )

    changelog = union_all(read_bronze_view(entity.name) for entity in store.entities)
    return deliveries.daily_activity(filter_by_ingest_date(changelog, since, until))


def bronze_compaction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the changelog and report the rows removed per day."""
    changelog = read_table(spark, data_dir, "change_log")
    return deliveries.compaction_report(
        changelog, write_compacted(Lakehouse(spark, store_dir), changelog)
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingest latency and throughput over the whole changelog, with exact percentiles."""
    return traffic.ingest_latency(read_table(spark, data_dir, "change_log"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per entity in one pass."""
    return traffic.daily_latency_estimates(read_table(spark, data_dir, "change_log"))


def changed_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct keys change per day and per trailing week, to size Silver merges."""
    return traffic.changed_key_estimates(read_table(spark, data_dir, "change_log"))
