"""Reference implementation of ingestion that processes messages sequentially in arrival order."""

from __future__ import annotations

from collections import Counter

from tests.brute_force import reports
from tests.brute_force.messages import judge, present_values
from tests.brute_force.silver import CHANGE, apply, flatten_silver_tables, stored
from tests.brute_force.values import (
    ENTITIES,
    FIELDS,
    to_price_decimal,
    group_by_columns,
    members,
    to_epoch_ms,
    select_columns,
)


def in_arrival_order(tables):
    sort_columns = ("broker_ts", "topic", "partition_no", "offset_no")
    return sorted(
        tables["cdc_messages"],
        key=lambda message: [message[name] for name in sort_columns],
    )


def classify_subscribed(tables, entities=ENTITIES, declared_entities=ENTITIES):
    topics = [f"depot.public.{entity}" for entity in entities]
    return [
        judge(message, declared_entities)
        for message in in_arrival_order(tables)
        if message["topic"] in topics
    ]


def build_silver(classified_messages):
    silver = {entity: {} for entity in FIELDS}
    for message in classified_messages:
        if not message["reason"]:
            values = present_values(message["image"], message["entity"])
            apply(silver[message["entity"]], message["row_key"], message, values)
    return {
        entity: {
            key: select_columns(row, *FIELDS[entity], *CHANGE, "is_deleted")
            for key, row in table.items()
        }
        for entity, table in silver.items()
    }


def stream_ingest(tables):
    return flatten_silver_tables(build_silver(classify_subscribed(tables)))


def silver_rebuild_check(tables):
    match_result = {"verdict": "match", "differing_columns": None}
    return [
        {"entity": row["entity"], "row_key": row["row_key"]} | match_result
        for row in stream_ingest(tables)
    ]


def broker_live_ingest(tables):
    def summarize_partition(group):
        offsets = {message["offset_no"] for message in group}
        quarantined_count = sum(message["reason"] is not None for message in group)
        return {
            "processed": len(group),
            "bronze_rows": len(group) - quarantined_count,
            "quarantine_rows": quarantined_count,
            "distinct_events": len(offsets),
            "first_offset": min(offsets),
            "next_offset": max(offsets) + 1,
        }

    return [
        key | summarize_partition(group)
        for key, group in group_by_columns(
            classify_subscribed(tables), "topic", "partition_no"
        )
    ]


def message_merge_results(tables):
    silver = {entity: stored(tables, entity) for entity in ENTITIES}
    delivery_counts = Counter()
    rows = []
    metric_by_outcome = {
        "inserted": "inserted",
        "updated": "updated",
        "revived": "updated",
        "deleted": "deleted",
    }
    metric_names = ("inserted", "updated", "deleted", "ignored")
    for message in map(judge, in_arrival_order(tables)):
        delivery_counts[message["event_id"]] += 1
        result = dict.fromkeys(["entity", "op", "row_key", *metric_names]) | {
            "status": "quarantined"
        }
        if not message["reason"]:
            outcome, _ = apply(
                silver[message["entity"]], message["row_key"], message, {}
            )
            result = {
                name: int(name == metric_by_outcome.get(outcome, "ignored"))
                for name in metric_names
            }
            result |= select_columns(message, "entity", "op", "row_key") | {
                "status": "success"
            }
        rows.append(
            select_columns(message, "event_id", "reason")
            | {"delivery_no": delivery_counts[message["event_id"]]}
            | result
        )
    return rows


def messages_to_revenue_summary(tables):
    return reports.revenue(build_silver(classify_subscribed(tables))["orders"].values())


def messages_to_stock_alerts(tables):
    return reports.stock_alerts(
        build_silver(classify_subscribed(tables))["inventory"].values()
    )


def entity_onboarding(tables):
    return list(
        build_silver(classify_subscribed(tables, ["shipments"], list(FIELDS)))[
            "shipments"
        ].values()
    )


def offline_replay(tables):
    def infer_topic(text):
        value = members(text)
        for name in ("payload", "source", "table"):
            value = value.get(name) if isinstance(value, dict) else None
        return "depot.public." + (value if isinstance(value, str) else "orders")

    saved_messages = [
        message
        for message in in_arrival_order(tables)
        if message["msg_value"] is not None
    ]
    classified_messages = [
        judge(message | {"topic": infer_topic(message["msg_value"])})
        for message in saved_messages
    ]
    accepted_count = sum(not message["reason"] for message in classified_messages)
    silver = build_silver(classified_messages)
    counts = {
        "processed_events": len(classified_messages),
        "bronze_appended": accepted_count,
        "silver_upserts": accepted_count,
        "quarantined_errors": len(classified_messages) - accepted_count,
        **{
            f"live_{entity}": len(reports.live(silver[entity].values()))
            for entity in ENTITIES
        },
        "tombstones": sum(row["is_deleted"] for row in flatten_silver_tables(silver)),
    }
    return [counts]


def end_to_end_verify(tables):
    orders = build_silver(classify_subscribed(tables))["orders"]
    first_message_by_order = {}
    for message in classify_subscribed(tables, ["orders"]):
        after = message.get("body", {}).get("after")
        if isinstance(after, dict) and isinstance(after.get("order_id"), str):
            first_message_by_order.setdefault(after["order_id"], message)

    def verify_probe(probe):
        message = first_message_by_order.get(probe["order_id"])
        order = orders.get(probe["order_id"])
        if message is None:
            return {"event_id": None, "delay_ms": None, "verdict": "NOT_RECEIVED"}
        delay_ms = to_epoch_ms(message["broker_ts"]) - to_epoch_ms(
            probe["committed_at"]
        )
        actual_values = order and (
            order["customer_id"],
            order["quantity"],
            to_price_decimal(order["total_price"]),
        )
        verdicts = {
            "TIMED_OUT": delay_ms > 30_000,
            "QUARANTINED": message["reason"],
            "NOT_IN_SILVER": order is None or order["is_deleted"],
            "DIFFERS": actual_values
            != (probe["customer_id"], probe["quantity"], probe["total_price"]),
            "VERIFIED": True,
        }
        return {
            "event_id": message["event_id"],
            "delay_ms": delay_ms,
            "verdict": next(filter(verdicts.get, verdicts)),
        }

    return [
        select_columns(probe, "probe_id", "order_id") | verify_probe(probe)
        for probe in tables["order_probes"]
    ]
