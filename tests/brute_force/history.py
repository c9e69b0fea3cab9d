"""Reference implementations of the order and inventory history jobs."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby, pairwise
from statistics import mean, median

from tests.brute_force.changelog import deduplicate_changes, changes_with_lsn
from tests.brute_force.values import (
    DAY_MS,
    FIELDS,
    to_price_decimal,
    epoch_ms_to_date,
    group_by_columns,
    date_to_epoch_ms,
    select_columns,
)


def order_history(tables):
    rows = []
    for key, changes in group_by_columns(
        deduplicate_changes(tables, "orders"), "row_key"
    ):
        versions = [
            (change, next_change)
            for change, next_change in pairwise([*changes, {}])
            if change["op"] != "d"
        ]
        rows += [
            select_columns(change, *FIELDS["orders"])
            | {"order_id": key["row_key"], "version_no": version_no}
            | {"valid_from_lsn": change["cdc_lsn"], "valid_from_ms": change["ts_ms"]}
            | {
                "valid_to_lsn": next_change.get("cdc_lsn"),
                "valid_to_ms": next_change.get("ts_ms"),
            }
            | {
                "is_current": not next_change,
                "ended_by_delete": next_change.get("op") == "d",
            }
            for version_no, (change, next_change) in enumerate(versions, 1)
        ]
    return rows


def order_status_transitions(tables):
    transitions = []
    for key, changes in group_by_columns(changes_with_lsn(tables, "orders"), "row_key"):
        status_changes = [
            change
            for change in changes
            if change["op"] == "d" or change["status"] is not None
        ]
        runs = groupby(
            status_changes,
            lambda change: (
                "DELETED" if change["op"] == "d" else change["status"].upper()
            ),
        )
        status_starts = [(status, next(run)["ts_ms"]) for status, run in runs]
        for (from_status, start), (to_status, end) in pairwise(status_starts):
            transitions.append(
                key
                | {
                    "from_status": from_status,
                    "to_status": to_status,
                    "ms": end - start,
                }
            )

    def compute_metrics(group):
        durations = [transition["ms"] for transition in group]
        counts = {
            "transitions": len(group),
            "distinct_orders": len(group_by_columns(group, "row_key")),
        }
        duration_stats = {
            "mean_ms": float(mean(durations)),
            "median_ms": float(median(durations)),
        }
        return counts | duration_stats | {"max_ms": max(durations)}

    return [
        key | compute_metrics(group)
        for key, group in group_by_columns(transitions, "from_status", "to_status")
    ]


def first_order_inserts(tables):
    inserts = [
        change
        for change in deduplicate_changes(tables, "orders")
        if change["op"] == "c"
    ]
    return [
        group[0] | {"order_date": epoch_ms_to_date(group[0]["ts_ms"])}
        for _, group in group_by_columns(inserts, "row_key")
    ]


def customer_order_velocity(tables):
    def sum_prices(orders):
        return float(
            sum(to_price_decimal(order["total_price"]) or 0 for order in orders)
        )

    rows = []
    for _, orders in group_by_columns(first_order_inserts(tables), "customer_id"):
        for key, daily_orders in group_by_columns(orders, "customer_id", "order_date"):
            orders_7d = [
                order
                for order in orders
                if 0 <= (key["order_date"] - order["order_date"]).days < 7
            ]
            metrics = {
                "orders_placed": len(daily_orders),
                "value_eur": sum_prices(daily_orders),
            }
            metrics |= {
                "orders_7d": len(orders_7d),
                "value_7d_eur": sum_prices(orders_7d),
            }
            rows.append(key | metrics)
    return rows


def order_key_lineage(tables):
    rows = [
        row
        for row in tables["change_log"]
        if row["entity"] == "orders" and row["tx_id"] != 0
    ]
    links = {}
    for key, group in sorted(
        group_by_columns(rows, "tx_id"), key=lambda pair: pair[0]["tx_id"]
    ):
        deleted, inserted = (
            {row["row_key"] for row in group if row["op"] == op} for op in "dc"
        )
        if len(deleted) == len(inserted) == 1 and deleted != inserted:
            links[deleted.pop()] = inserted.pop(), key["tx_id"]

    def resolve_final_key(target, tx_id):
        hops = 1
        while target in links and links[target][1] > tx_id:
            (target, tx_id), hops = links[target], hops + 1
        return {"final_order_id": target, "hops": hops}

    return [
        {"order_id": key, "next_order_id": target, "tx_id": tx_id}
        | resolve_final_key(target, tx_id)
        for key, (target, tx_id) in links.items()
    ]


def inventory_daily_levels(tables):
    changes = deduplicate_changes(tables, "inventory")
    rows = []
    for day in (
        date(2025, 3, 3) + timedelta(days=day_offset) for day_offset in range(42)
    ):
        states = {
            change["row_key"]: change
            for change in changes
            if change["ts_ms"] < date_to_epoch_ms(day) + DAY_MS
        }
        for key, items in group_by_columns(
            [state for state in states.values() if state["op"] != "d"], "warehouse_id"
        ):
            available = [
                item["available_stock"]
                for item in items
                if item["available_stock"] is not None
            ]
            metrics = {
                "skus": len(items),
                "available_units": sum(available),
                "reserved_units": sum(item["reserved_stock"] or 0 for item in items),
                "critical_skus": sum(stock < 500 for stock in available),
            }
            rows.append({"stock_date": day} | key | metrics)
    return rows


def low_stock_episodes(tables):
    rows = []
    for key, changes in group_by_columns(
        changes_with_lsn(tables, "inventory"), "row_key"
    ):
        stock_changes = [
            change
            for change in changes
            if change["op"] == "d" or change["available_stock"] is not None
        ]
        by_low_stock = groupby(
            stock_changes,
            lambda change: change["op"] != "d" and change["available_stock"] < 500,
        )
        runs = [(is_low, list(run)) for is_low, run in by_low_stock]
        episodes = [
            (run, next_run[0])
            for (is_low, run), (_, next_run) in pairwise([*runs, (False, [None])])
            if is_low
        ]
        rows += [
            {
                "sku": key["row_key"],
                "episode_no": episode_no,
                "started_ms": run[0]["ts_ms"],
            }
            | {
                "ended_ms": end and end["ts_ms"],
                "ended_by": end and ("delete" if end["op"] == "d" else "recovery"),
            }
            | {
                "low_changes": len(run),
                "lowest_stock": min(change["available_stock"] for change in run),
            }
            for episode_no, (run, end) in enumerate(episodes, 1)
        ]
    return rows


def stock_at_order_time(tables):
    changes_by_sku = {
        key["row_key"]: changes
        for key, changes in group_by_columns(
            changes_with_lsn(tables, "inventory"), "row_key"
        )
    }

    def with_stock(order):
        prior_changes = [
            change
            for change in changes_by_sku.get(order["product_id"], [])
            if change["cdc_lsn"] < order["cdc_lsn"]
        ]
        latest_change = prior_changes[-1] if prior_changes else {}
        available = (
            None
            if latest_change.get("op") == "d"
            else latest_change.get("available_stock")
        )
        return select_columns(order, "cdc_lsn", "ts_ms", "product_id", "quantity") | {
            "order_id": order["row_key"],
            "stock_lsn": latest_change.get("cdc_lsn"),
            "available_stock": available,
            "covered": (
                None
                if None in (available, order["quantity"])
                else available >= order["quantity"]
            ),
        }

    return [
        with_stock(order)
        for order in changes_with_lsn(tables, "orders")
        if order["op"] == "c"
    ]
