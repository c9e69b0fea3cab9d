"""Stock reports: low-stock alerts, alert status transitions and stock coverage of open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake import schemas
from changelake.functions.sql_text import quote_all
from changelake.operators.skew import lookup_join

# An item is critical below REORDER_THRESHOLD available units, and highly allocated below MIN_FREE_STOCK free units.
REORDER_THRESHOLD = 500
MIN_FREE_STOCK = 100
CRITICAL_REORDER = "CRITICAL_REORDER"
WARNING_HIGH_ALLOCATION = "WARNING_HIGH_ALLOCATION"
HEALTHY = "HEALTHY"
ABSENT = "ABSENT"
# The columns that determine an item's stock status.
STOCK_LEVELS = ("available_stock", "reserved_stock")

OPEN_STATUSES = ("PENDING", "PROCESSING", "CONFIRMED")

ALERT_CHANGE_SCHEMA = schemas.columns(
    change_id=schemas.LONG,
    sku=schemas.TEXT,
    old_status=schemas.TEXT,
    new_status=schemas.TEXT,
    available_stock=schemas.INT,
    net_free_stock=schemas.LONG,
)
QUEUED_ORDER_SCHEMA = schemas.columns(
    order_id=schemas.TEXT,
    customer_id=schemas.TEXT,
    product_id=schemas.TEXT,
    quantity=schemas.INT,
)
QUEUE_SCHEMA = schemas.columns(
    QUEUED_ORDER_SCHEMA,
    has_stock_row=schemas.FLAG,
    warehouse_id=schemas.TEXT,
    available_stock=schemas.INT,
    reserved_stock=schemas.INT,
)


def _net_free_stock(prefix: str = "") -> str:
    return f"bigint({prefix}available_stock) - {prefix}reserved_stock"


def _stock_status(threshold: int, prefix: str = "") -> str:
    return f"""CASE
        WHEN {prefix}available_stock < {threshold:d} THEN '{CRITICAL_REORDER}'
        WHEN {_net_free_stock(prefix)} < {MIN_FREE_STOCK} THEN '{WARNING_HIGH_ALLOCATION}'
        ELSE '{HEALTHY}' END"""


def low_stock_alerts(
    live_inventory: DataFrame, threshold: int = REORDER_THRESHOLD
) -> DataFrame:
    """Return the items that need reordering or are almost fully reserved."""
    classified = live_inventory.selectExpr(
        "sku",
        "warehouse_id",
        "available_stock",
        "reserved_stock",
        f"{_net_free_stock()} AS net_free_stock",
        f"{_stock_status(threshold)} AS stock_status",
        "last_restocked_at",
    )
    return classified.where(f"stock_status != '{HEALTHY}'")


def alert_changes(
    replayed_changes: DataFrame, threshold: int = REORDER_THRESHOLD
) -> DataFrame:
    """Return the applied changes that raise, change or clear an item's alert.

    The input must have been replayed with the :data:`STOCK_LEVELS` columns.
    """
    transitions = replayed_changes.where("applied").selectExpr(
        "arrival AS change_id",
        "sku",
        f"if(NOT met.is_deleted, {_stock_status(threshold, 'met.')}, '{ABSENT}') AS old_status",
        f"if(op != 'd', {_stock_status(threshold)}, '{ABSENT}') AS new_status",
        "available_stock",
        f"{_net_free_stock()} AS net_free_stock",
    )
    alerts = quote_all([CRITICAL_REORDER, WARNING_HIGH_ALLOCATION])
    return transitions.where(
        f"old_status != new_status AND (old_status IN ({alerts}) OR new_status IN ({alerts}))"
    )


def demand_coverage(live_orders: DataFrame, live_inventory: DataFrame) -> DataFrame:
    """Compare each item's open order demand with its reserved and available stock."""
    demand = (
        live_orders.where(
            f"product_id IS NOT NULL AND upper(status) IN ({quote_all(OPEN_STATUSES)})"
        )
        .groupBy(F.col("product_id").alias("sku"))
        .agg(F.count("*").alias("open_orders"), F.sum("quantity").alias("open_units"))
    )
    stock = live_inventory.selectExpr(
        "sku", "available_stock", "reserved_stock", "true AS is_stocked"
    )
    items = demand.join(stock, "sku", "full_outer").fillna(
        0, ["open_orders", "open_units"]
    )
    coverage = """CASE
        WHEN is_stocked IS NULL THEN 'NO_STOCK_ROW'
        WHEN open_units > coalesce(available_stock, 0L) + coalesce(reserved_stock, 0L) THEN 'SHORT'
        WHEN open_units > coalesce(reserved_stock, 0L) THEN 'UNDER_RESERVED'
        ELSE 'COVERED' END"""
    return items.selectExpr(
        "sku",
        "open_orders",
        "open_units",
        "available_stock",
        "reserved_stock",
        f"{coverage} AS coverage",
    )


def confirmed_orders(live_orders: DataFrame) -> DataFrame:
    return live_orders.where("upper(status) = 'CONFIRMED'").select(
        QUEUED_ORDER_SCHEMA.names
    )


def with_stock(orders: DataFrame, live_inventory: DataFrame) -> DataFrame:
    """Enrich orders with their product's warehouse and stock levels, if any, to match :data:`QUEUE_SCHEMA`."""
    items = live_inventory.selectExpr(
        "sku AS product_id", "true AS has_stock_row", "warehouse_id", *STOCK_LEVELS
    )
    return (
        lookup_join(orders, items, ["product_id"])
        .fillna({"has_stock_row": False})
        .select(QUEUE_SCHEMA.names)
    )
