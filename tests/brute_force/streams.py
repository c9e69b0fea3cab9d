"""Reference implementations that compute the expected final output of the streaming jobs."""

from __future__ import annotations

from datetime import timedelta

from tests.brute_force import reports
from tests.brute_force.ingest import classify_subscribed
from tests.brute_force.silver import APPLIED_OUTCOMES, apply_each, records, stored
from tests.brute_force.values import (
    DAY_MS,
    EPOCH,
    group_by_columns,
    members,
    select_columns,
    read,
)

QUARTER_HOUR = timedelta(minutes=15)


def stream_quarantine_rate(tables):
    windowed = [
        message
        | {
            "window_start": EPOCH
            + ((message["broker_ts"] - EPOCH) // QUARTER_HOUR - slide_offset)
            * QUARTER_HOUR
        }
        for message in classify_subscribed(tables)
        for slide_offset in range(4)
    ]

    def compute_error_metrics(reasons):
        quarantined_count = len(reasons) - reasons.count(None)
        return {
            "processed_events": len(reasons),
            "accepted_events": reasons.count(None),
            "quarantined_errors": quarantined_count,
            "contract_violations": reasons.count("SCHEMA_CONTRACT_VIOLATION"),
            "error_rate": quarantined_count / len(reasons),
        }

    return [
        key | compute_error_metrics([row["reason"] for row in group])
        for key, group in group_by_columns(windowed, "window_start", "topic")
    ]


def stream_low_stock_alerts(tables):
    rows = []
    for change, outcome, existing_row in apply_each(
        stored(tables, "inventory"), records(tables, "inventory"), "inventory"
    ):
        old_status = (
            "ABSENT"
            if existing_row is None or existing_row["is_deleted"]
            else reports.stock_status(existing_row)
        )
        new_status = "ABSENT" if change["op"] == "d" else reports.stock_status(change)
        if (
            outcome in APPLIED_OUTCOMES
            and old_status != new_status
            and (old_status in reports.ALERTS or new_status in reports.ALERTS)
        ):
            statuses = {
                "old_status": old_status,
                "new_status": new_status,
                "net_free_stock": reports.free_stock(change),
            }
            rows.append(
                select_columns(change, "change_id", "sku", "available_stock") | statuses
            )
    return rows


def stream_revenue_summary(tables):
    table = stored(tables, "orders")
    apply_each(table, records(tables, "orders"), "orders")
    return reports.revenue(table.values())


def stream_fulfilment_queue(tables):
    silver = {entity: stored(tables, entity) for entity in ("orders", "inventory")}
    for entity, table in silver.items():
        apply_each(table, records(tables, entity), entity)
    inventory_by_sku = {
        item["sku"]: item for item in reports.live(silver["inventory"].values())
    }
    return [
        select_columns(order, "order_id", "customer_id", "product_id", "quantity")
        | {"has_stock_row": order["product_id"] in inventory_by_sku}
        | select_columns(
            inventory_by_sku.get(order["product_id"], {}),
            "warehouse_id",
            "available_stock",
            "reserved_stock",
        )
        for order in reports.live(silver["orders"].values())
        if (order["status"] or "").upper() == "CONFIRMED"
    ]


def stream_reservation_match(tables):
    rows = []
    for key, group in group_by_columns(
        [row for row in tables["change_log"] if row["tx_id"] != 0], "tx_id"
    ):
        inventory_updates = [
            row for row in group if (row["entity"], row["op"]) == ("inventory", "u")
        ]
        order_inserts = [
            row for row in group if (row["entity"], row["op"]) == ("orders", "c")
        ]
        for order_key, inserts in group_by_columns(order_inserts, "row_key"):
            matches = [
                update
                for insert in inserts
                for update in inventory_updates
                if update["row_key"]
                == read(members(insert["after_json"]), "orders", "product_id")
                and abs(update["ts_ms"] - insert["ts_ms"]) <= 3_600_000
            ]
            reservation_summary = {
                "order_id": order_key["row_key"],
                "placed_ms": min(insert["ts_ms"] for insert in inserts),
                "reservation_events": len(group_by_columns(matches, "event_id")),
                "is_reserved": bool(matches),
                "first_reservation_lsn": min(
                    (update["cdc_lsn"] for update in matches), default=None
                ),
            }
            rows.append(key | reservation_summary)
    return rows


def stream_unconfirmed_orders(tables):
    def is_order_settled(row):
        status = read(members(row["after_json"]), "orders", "status") or ""
        return row["op"] == "d" or status.upper() in (
            "CONFIRMED",
            "SHIPPED",
            "DELIVERED",
            "CANCELLED",
        )

    order_log = [row for row in tables["change_log"] if row["entity"] == "orders"]
    max_event_time_ms = max((row["ts_ms"] for row in order_log), default=0)
    rows = []
    for key, group in group_by_columns(order_log, "row_key"):
        placed_ms = min(
            (row["ts_ms"] for row in group if row["op"] == "c"), default=None
        )
        settled_ms = min(
            (row["ts_ms"] for row in group if is_order_settled(row)), default=None
        )
        if (
            placed_ms is not None
            and placed_ms + DAY_MS < max_event_time_ms
            and (settled_ms is None or settled_ms > placed_ms + DAY_MS)
        ):
            timestamps = {
                "placed_ms": placed_ms,
                "deadline_ms": placed_ms + DAY_MS,
                "settled_ms": settled_ms,
            }
            rows.append({"order_id": key["row_key"]} | timestamps)
    return rows
