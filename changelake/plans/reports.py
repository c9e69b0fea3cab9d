"""Gold reports built from stored state tables and the changelog. Missing tables are treated as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.entities import ORDERS
from changelake.functions.columns import is_live
from changelake.operators import revenue, stock, summary, traffic
from changelake.sources.tables import read_as_stored, read_or_empty


def _live(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_or_empty(spark, data_dir, table).where(is_live())


def _changelog(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return read_as_stored(spark, data_dir, "change_log").where(
        F.col("entity") == entity
    )


def gold_low_stock_alerts(
    spark: SparkSession, data_dir: str, threshold: int = stock.REORDER_THRESHOLD
) -> DataFrame:
    """List live items that need reordering or are almost fully reserved, sorted by available stock ascending."""
    return summary.LOW_STOCK.sort(
        stock.low_stock_alerts(_live(spark, data_dir, "inventory_state"), threshold)
    )


def gold_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count, units, revenue and average order value by customer and status, highest revenue first."""
    return summary.REVENUE.sort(
        revenue.revenue_summary(_live(spark, data_dir, "order_state"))
    )


def gold_velocity_audit(
    spark: SparkSession, data_dir: str, entity: str = ORDERS.name
) -> DataFrame:
    """Count an entity's inserts, updates, deletes and snapshot reads, with their first and latest ingest times."""
    return summary.VELOCITY.sort(
        traffic.velocity_audit(_changelog(spark, data_dir, entity))
    )


def gold_executive_summary(
    spark: SparkSession, data_dir: str, threshold: int = stock.REORDER_THRESHOLD
) -> DataFrame:
    """Combine the stock, revenue and change reports into one ranked summary."""
    orders = _live(spark, data_dir, "order_state")
    inventory = _live(spark, data_dir, "inventory_state")
    return summary.executive_summary(
        orders, inventory, _changelog(spark, data_dir, ORDERS.name), threshold
    )


def open_demand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open order demand with reserved and available stock to identify upcoming stockouts."""
    return stock.demand_coverage(
        _live(spark, data_dir, "order_state"), _live(spark, data_dir, "inventory_state")
    )
