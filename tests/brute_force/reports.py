"""Reference implementations of the Gold reports."""

from __future__ import annotations

from tests.brute_force.values import (
    to_price_decimal,
    group_by_columns,
    select_columns,
    round_to_cents,
)

ALERTS = ("CRITICAL_REORDER", "WARNING_HIGH_ALLOCATION")


def live(rows):
    return [row for row in rows if not row["is_deleted"]]


def free_stock(item):
    stock_levels = item.get("available_stock"), item.get("reserved_stock")
    return None if None in stock_levels else stock_levels[0] - stock_levels[1]


def stock_status(item):
    if item.get("available_stock") is not None and item["available_stock"] < 500:
        return "CRITICAL_REORDER"
    return (
        "WARNING_HIGH_ALLOCATION"
        if free_stock(item) is not None and free_stock(item) < 100
        else "HEALTHY"
    )


def stock_alerts(items):
    return [
        select_columns(
            item,
            "sku",
            "warehouse_id",
            "available_stock",
            "reserved_stock",
            "last_restocked_at",
        )
        | {"net_free_stock": free_stock(item), "stock_status": stock_status(item)}
        for item in live(items)
        if stock_status(item) in ALERTS
    ]


def revenue(orders):
    def aggregate_orders(group):
        quantities = [
            order["quantity"] for order in group if order["quantity"] is not None
        ]
        prices = [
            price
            for order in group
            if (price := to_price_decimal(order["total_price"])) is not None
        ]
        return {
            "total_orders": len(group),
            "total_units_ordered": sum(quantities) if quantities else None,
            "total_revenue_eur": float(sum(prices)) if prices else None,
            "avg_order_value_eur": (
                float(round_to_cents(sum(prices) / len(prices))) if prices else None
            ),
        }

    return [
        key | aggregate_orders(group)
        for key, group in group_by_columns(live(orders), "customer_id", "status")
    ]


def gold_executive_summary(tables):
    """Return the expected executive summary, excluding the ``row_json`` column."""
    op_names = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT_READ"}
    order_log = [row for row in tables["change_log"] if row["entity"] == "orders"]
    sections = {
        "low_stock_alerts": [
            (row["sku"], row["stock_status"], row["net_free_stock"])
            for row in stock_alerts(tables["inventory_state"])
        ],
        "revenue_summary": [
            (row["customer_id"], row["status"], row["total_revenue_eur"])
            for row in revenue(tables["order_state"])
        ],
        "cdc_audit": [
            (key["op"], op_names.get(key["op"], "UNKNOWN"), len(rows))
            for key, rows in group_by_columns(order_log, "op")
        ],
    }
    summary = []
    for section, rows in sections.items():
        sort_direction = 1 if section == "low_stock_alerts" else -1
        rows.sort(
            key=lambda row: [
                (value is None, value)
                for value in (row[2] and sort_direction * row[2], row[0], row[1])
            ]
        )
        summary += [
            {
                "section": section,
                "place": rank,
                "item": item,
                "detail": detail,
                "amount": amount,
            }
            for rank, (item, detail, amount) in enumerate(rows, 1)
        ]
    return summary
