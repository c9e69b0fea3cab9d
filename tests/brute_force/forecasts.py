"""Expected values for the models' deterministic outputs, and baselines for evaluating their predictions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from statistics import median

from tests.brute_force.changelog import deduplicate_changes
from tests.brute_force.history import first_order_inserts
from tests.brute_force.values import (
    DAY_MS,
    group_by_columns,
    parse_hex_lsn,
    date_to_epoch_ms,
    to_epoch_ms,
    select_columns,
)


def lag_anomaly_model(tables):
    readings = [
        sample
        | {
            "lag_bytes": max(current_lsn - flushed_lsn, 0),
            "x": math.log1p(max(current_lsn - flushed_lsn, 0)),
        }
        for sample in tables["slot_samples"]
        if (current_lsn := parse_hex_lsn(sample["current_wal_lsn"])) is not None
        and (flushed_lsn := parse_hex_lsn(sample["confirmed_flush_lsn"])) is not None
    ]
    cutoff_ms = date_to_epoch_ms(date(2025, 3, 31))
    rows = []
    for _, group in group_by_columns(readings, "slot_name"):
        train_values = [
            reading["x"]
            for reading in group
            if to_epoch_ms(reading["sampled_at"]) < cutoff_ms
        ]
        baseline = median(train_values) if train_values else None
        mad = median(abs(x - baseline) for x in train_values) if train_values else None
        for reading in group:
            score = (reading["x"] - baseline) / (1.4826 * mad) if mad else None
            score_fields = {
                "baseline": baseline,
                "spread": mad,
                "score": score,
                "is_anomaly": (score or 0) > 3.5,
            }
            if to_epoch_ms(reading["sampled_at"]) >= cutoff_ms:
                rows.append(
                    select_columns(reading, "sample_id", "slot_name", "lag_bytes")
                    | score_fields
                )
    return rows


def cancellation_examples(tables):
    """Return each placed order with its train/test split, its label, and its price as the ``baseline`` score."""
    changes = deduplicate_changes(tables, "orders")
    seen_statuses = {
        (change["row_key"], (change["status"] or "").upper()) for change in changes
    }

    def get_label(key):
        return (
            1
            if (key, "CANCELLED") in seen_statuses
            else 0 if {(key, "SHIPPED"), (key, "DELIVERED")} & seen_statuses else None
        )

    return [
        {
            "order_id": order["row_key"],
            "data_split": (
                "train" if order["order_date"] < date(2025, 3, 31) else "test"
            ),
            "label": get_label(order["row_key"]),
            "baseline": order["total_price"] or 0,
        }
        for order in first_order_inserts(tables)
    ]


def stock_risk_examples(tables):
    """Return each SKU not low on stock at the cutoff, with its label and negated stock as the ``baseline`` score."""
    cutoff_ms = date_to_epoch_ms(date(2025, 4, 7))
    changes = deduplicate_changes(tables, "inventory")
    states = {
        change["row_key"]: change for change in changes if change["ts_ms"] < cutoff_ms
    }
    next_week = [
        change
        for change in changes
        if 0 <= change["ts_ms"] - cutoff_ms < 7 * DAY_MS and change["op"] != "d"
    ]
    stock_changes = [
        change for change in next_week if change["available_stock"] is not None
    ]
    low_stock_skus = {
        change["row_key"] for change in stock_changes if change["available_stock"] < 500
    }
    return [
        {
            "sku": sku,
            "available_stock": stock,
            "label": int(sku in low_stock_skus),
            "baseline": -stock,
        }
        for sku, state in states.items()
        if state["op"] != "d" and (stock := state["available_stock"] or 0) >= 500
    ]


def demand_examples(tables):
    """Return demand per product and day of the forecast week, with the training daily mean as the ``baseline``."""
    demand, train_units = Counter(), Counter()
    for order in first_order_inserts(tables):
        if order["product_id"] is not None and (order["quantity"] or 0) >= 1:
            demand[order["product_id"], order["order_date"]] += order["quantity"]
            if date(2025, 3, 3) <= order["order_date"] <= date(2025, 4, 6):
                train_units[order["product_id"]] += order["quantity"]
    return [
        {
            "product_id": product,
            "forecast_date": day,
            "actual_units": demand[product, day],
            "baseline": units / 35,
        }
        for product, units in train_units.items()
        for day in (
            date(2025, 4, 7) + timedelta(days=day_offset) for day_offset in range(7)
        )
    ]


def roc_auc(examples, score_column):
    positives, negatives = (
        [row[score_column] for row in examples if row["label"] == label]
        for label in (1, 0)
    )
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
