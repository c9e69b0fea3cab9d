"""Streaming jobs that process all available data in the input tables and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import INVENTORY, ORDERS
from changelake.functions.frames import repartition_for_parsing
from changelake.plans.ingest import TOPIC_PREFIX
from changelake.plans.silver import restored
from changelake.sources.streams import table_backlog, table_stream
from changelake.sources.tables import table_folder
from changelake.store.lakehouse import Lakehouse
from changelake.streaming import jobs, monitors


def stream_deduplicate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once message stream into a table that contains each message exactly once."""
    return jobs.Deduplicate(Lakehouse(spark, store_dir)).catch_up(
        [table_stream(spark, data_dir, "cdc_messages")]
    )


def stream_change_velocity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain hourly change counts per entity and operation from the changelog stream."""
    return monitors.ChangeVelocity(Lakehouse(spark, store_dir)).catch_up(
        [table_stream(spark, data_dir, "change_log")]
    )


def stream_quarantine_rate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Monitor ingestion metrics and the message rejection rate over a one-hour sliding window."""
    input_bytes = table_folder(spark, data_dir, "cdc_messages").size()
    messages_df = repartition_for_parsing(
        table_stream(spark, data_dir, "cdc_messages"), input_bytes
    )
    return monitors.QuarantineRate(Lakehouse(spark, store_dir), topic_prefix).catch_up(
        [messages_df]
    )


def stream_low_stock_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Raise, update and clear stock alerts from the inventory change stream."""
    store = Lakehouse(spark, store_dir)
    restored(store, data_dir, INVENTORY)
    return jobs.StockAlerts(store).catch_up(
        [table_backlog(spark, data_dir, "inventory_changes")]
    )


def stream_revenue_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain revenue by customer and status, applying retractions for updates and deletes."""
    store = Lakehouse(spark, store_dir)
    restored(store, data_dir, ORDERS)
    return jobs.LiveRevenue(store).catch_up(
        [table_backlog(spark, data_dir, "order_changes")]
    )


def stream_fulfilment_queue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain confirmed orders enriched with warehouse and stock levels as orders and inventory change."""
    store = Lakehouse(spark, store_dir)
    for entity in (ORDERS, INVENTORY):
        restored(store, data_dir, entity)
    orders_df, inventory_df = (
        table_backlog(spark, data_dir, name)
        for name in ("order_changes", "inventory_changes")
    )
    return jobs.LiveFulfilment(store).catch_up(
        [jobs.LiveFulfilment.both(orders_df, inventory_df)]
    )


def stream_reservation_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match order inserts to the stock update in the same transaction and flag orders with no reservation."""
    changelog_df = table_stream(spark, data_dir, "change_log")
    return jobs.ReservationMatch(Lakehouse(spark, store_dir)).catch_up([changelog_df])


def stream_unconfirmed_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag orders that were not confirmed, cancelled or deleted within a day of being placed."""
    changelog_df = table_stream(spark, data_dir, "change_log")
    return jobs.UnconfirmedOrders(Lakehouse(spark, store_dir)).catch_up([changelog_df])


def stream_slot_stalls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect replication slots that stall while the database's WAL keeps advancing."""
    return jobs.SlotStalls(Lakehouse(spark, store_dir)).catch_up(
        [table_backlog(spark, data_dir, "slot_samples")]
    )
