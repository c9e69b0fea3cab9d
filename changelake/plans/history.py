"""Jobs that reconstruct order and inventory history from the changelog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import ORDERS
from changelake.operators import history
from changelake.operators.stock import REORDER_THRESHOLD
from changelake.sources.tables import read_table
from changelake.store.lakehouse import Lakehouse


def order_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all order versions and their validity intervals to an SCD Type 2 table, and read it back."""
    versions = history.row_versions(read_table(spark, data_dir, "change_log"), ORDERS)
    table = Lakehouse(spark, store_dir).keyed_table(
        "order_history", versions.schema, ["order_id", "version_no"]
    )
    return table.read(table.replace(versions))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transitions and their durations."""
    return history.status_transitions(read_table(spark, data_dir, "change_log"))


def customer_order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's new orders and their value per day and over the trailing week."""
    return history.order_velocity(read_table(spark, data_dir, "change_log"))


def order_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace orders through primary key changes to their final key."""
    return history.key_lineage(read_table(spark, data_dir, "change_log"))


def inventory_daily_levels(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 3),
    last_day: date = date(2025, 4, 13),
) -> DataFrame:
    """Reconstruct end-of-day stock levels for each warehouse."""
    return history.daily_stock_levels(
        read_table(spark, data_dir, "change_log"), first_day, last_day
    )


def low_stock_episodes(
    spark: SparkSession, data_dir: str, threshold: int = REORDER_THRESHOLD
) -> DataFrame:
    """Find every period in which an item stayed below the reorder threshold, and how it ended."""
    return history.low_stock_runs(read_table(spark, data_dir, "change_log"), threshold)


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order with its product's available stock as of just before the order was placed."""
    return history.stock_as_of_orders(read_table(spark, data_dir, "change_log"))
