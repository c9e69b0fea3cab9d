"""Revenue by customer and status, computed in full or incrementally from the rows a merge changed.

Every order contributes a signed *delta* to its group's totals. Deltas and totals have the same columns and are
additive, so totals can be maintained by adding the deltas of new rows and retracting those of replaced rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from changelake import schemas
from changelake.functions.columns import round_price, is_live

GROUP_KEYS = ["customer_id", "status"]
TOTALS_SCHEMA = schemas.columns(
    customer_id=schemas.TEXT,
    status=schemas.TEXT,
    orders=schemas.LONG,
    units=schemas.LONG,
    orders_with_units=schemas.LONG,
    revenue=DecimalType(22, 2),
    orders_with_price=schemas.LONG,
)
_MEASURE_TYPES = {
    field.name: field.dataType.simpleString()
    for field in TOTALS_SCHEMA
    if field.name not in GROUP_KEYS
}


def _signed_measures(
    orders: DataFrame, sign: str = "1", passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    return orders.withColumn("price", round_price("total_price")).selectExpr(
        *passthrough_columns,
        *GROUP_KEYS,
        f"{sign} AS orders",
        f"{sign} * bigint(quantity) AS units",
        f"if(quantity IS NULL, 0, {sign}) AS orders_with_units",
        f"if({sign} > 0, price, -price) AS revenue",
        f"if(price IS NULL, 0, {sign}) AS orders_with_price",
    )


def compute_revenue_deltas(
    changed_orders: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return deltas that add the live rows a merge wrote and retract the live ``previous`` rows it replaced."""
    row_images = changed_orders.selectExpr(
        *passthrough_columns,
        """inline(array(
            struct(customer_id, status, quantity, total_price, is_deleted, 1 AS sign),
            struct(previous.customer_id, previous.status, previous.quantity, previous.total_price,
                   previous IS NULL OR previous.is_deleted AS is_deleted, -1 AS sign)))""",
    )
    return _signed_measures(row_images.where(is_live()), "sign", passthrough_columns)


def aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas and any earlier totals by group, dropping groups with no remaining orders."""
    sums = [
        f"cast(coalesce(sum({name}), 0) AS {sql_type}) AS {name}"
        for name, sql_type in _MEASURE_TYPES.items()
    ]
    return deltas.groupBy(GROUP_KEYS).agg(*map(F.expr, sums)).where("orders > 0")


def compute_totals(live_orders: DataFrame) -> DataFrame:
    return aggregate_deltas(_signed_measures(live_orders))


def report(totals: DataFrame) -> DataFrame:
    """Format totals as order count, units, revenue and average order value; null where no order has a value."""
    return totals.selectExpr(
        *GROUP_KEYS,
        "orders AS total_orders",
        "if(orders_with_units > 0, units, NULL) AS total_units_ordered",
        "if(orders_with_price > 0, double(revenue), NULL) AS total_revenue_eur",
        "double(round(try_divide(revenue, orders_with_price), 2)) AS avg_order_value_eur",
    )


def revenue_summary(live_orders: DataFrame) -> DataFrame:
    """Return order count, units, revenue and average order value by customer and status."""
    return report(compute_totals(live_orders))


def movements(initial_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """For each ``version``, return the groups whose orders, units or revenue changed, with their new totals.

    Totals are running sums that start from ``initial_totals``, computed over one row per group and version.
    """
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("orders", "units", "revenue")
    ]
    by_version = (
        initial_totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy("version", *GROUP_KEYS)
        .agg(*sums)
    )
    running_window = (
        f"OVER (PARTITION BY {', '.join(GROUP_KEYS)} ORDER BY version NULLS FIRST)"
    )
    running_totals = by_version.selectExpr(
        "version",
        *GROUP_KEYS,
        f"sum(orders) {running_window} AS total_orders",
        f"sum(units) {running_window} AS total_units_ordered",
        f"double(sum(revenue) {running_window}) AS total_revenue_eur",
        "orders AS orders_delta",
        "units AS units_delta",
        "double(revenue) AS revenue_delta_eur",
    )
    return running_totals.where(
        "version IS NOT NULL AND (orders_delta != 0 OR units_delta != 0 OR revenue_delta_eur != 0)"
    )
