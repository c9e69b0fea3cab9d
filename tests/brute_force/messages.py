"""Reference implementation that validates and classifies raw CDC messages one at a time."""

from __future__ import annotations

import re
from decimal import Decimal

from tests.brute_force.values import (
    ALL_VALUES,
    INVALID,
    ENTITIES,
    FIELDS,
    KEYS,
    as_integer,
    as_number,
    as_text,
    decode,
    group_by_columns,
    parse_hex_lsn,
    join_sorted_names,
    to_epoch_ms,
    select_columns,
    read,
)

ABSENT = object()
SOURCE_STRING_MEMBERS = (
    "version",
    "connector",
    "name",
    "db",
    "schema",
    "table",
    "sequence",
)
STATUSES = ("PENDING", "PROCESSING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    Decimal: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def _is_non_empty_string(value):
    return isinstance(value, str) and value != ""


def _is_valid_time(value):
    return value is ABSENT or isinstance(value, str | Decimal | None)


def _int_at_least(minimum):
    return (
        lambda value: as_integer(value, 32) is not None
        and as_integer(value, 32) >= minimum
    )


FIELD_RULES = {
    **dict.fromkeys(
        ["order_id", "customer_id", "product_id", "sku", "warehouse_id", "shipment_id"],
        _is_non_empty_string,
    ),
    **dict.fromkeys(["created_at", "updated_at", "last_restocked_at"], _is_valid_time),
    **dict.fromkeys(["quantity", "parcels"], _int_at_least(1)),
    "available_stock": _int_at_least(0),
    "reserved_stock": lambda value: value is ABSENT or _int_at_least(0)(value),
    "total_price": lambda value: as_number(value) is not None and as_number(value) >= 0,
    "status": lambda value: value is ABSENT
    or isinstance(value, str)
    and value.upper() in STATUSES,
    "carrier": lambda value: value is ABSENT or isinstance(value, str | None),
}


def read_lsn(value):
    if value is None:
        return "missing", 0
    lsn_form = "number"
    lsn = as_integer(value) if isinstance(value, Decimal) else None
    if isinstance(value, str):
        is_decimal = re.fullmatch(r"[+-]?[0-9]+", value.strip())
        lsn_form, lsn = (
            ("decimal", as_integer(value.strip()))
            if is_decimal
            else ("hex", parse_hex_lsn(value))
        )
    return ("malformed", None) if lsn is None else (lsn_form, lsn)


def _image_side(body):
    return "before" if body["op"] == "d" and body.get("before") else "after"


def _envelope_checks(body, entities):
    """Lazily yield ``(rule, passed)`` for each envelope rule, so callers can stop at the first failure."""
    source = body.get("source")
    yield "extra_member", set(body) <= {
        "before",
        "after",
        "source",
        "op",
        "ts_ms",
        "transaction",
    }
    yield "op", body.get("op") in ("r", "c", "u", "d")
    yield "ts_ms", (as_integer(body.get("ts_ms", True)) or 0) > 0
    yield "source", isinstance(source, dict)
    yield "source_ts_ms", (as_integer(source.get("ts_ms", True)) or 0) > 0
    type_checks = [
        *[
            isinstance(body.get(name), dict | None)
            for name in ("before", "after", "transaction")
        ],
        *[isinstance(source.get(name), str | None) for name in SOURCE_STRING_MEMBERS],
        source.get("txId") is None or as_integer(source["txId"]) is not None,
        isinstance(source.get("lsn"), str | None)
        or as_integer(source["lsn"]) is not None,
        isinstance(source.get("snapshot"), str | bool | None),
    ]
    yield "member_type", all(type_checks)
    yield "source_table", (source.get("table") or "").lower() in ("", *entities)
    yield "image", bool(body.get(_image_side(body)))
    yield "lsn", read_lsn(source.get("lsn"))[1] is not None


def topic_entity(topic, entities=ENTITIES):
    return next((entity for entity in entities if entity in topic.lower()), "unknown")


def judge(message, entities=ENTITIES, relaxed=False):
    """Validate a message and return it with the fields parsed up to the first failed check.

    ``reason`` holds the error type of that check, or ``None`` if the message is valid.
    """
    value = decode(message["msg_value"])
    is_wrapped = isinstance(value, dict) and "payload" in value
    body = value["payload"] if is_wrapped else value
    result = {
        "event_id": "{topic}:{partition_no}:{offset_no}".format(**message),
        **message,
        "wrapped": is_wrapped,
    }
    if not isinstance(body, dict):
        return result | {
            "reason": (
                "JSON_DECODE_ERROR" if value is INVALID else "INVALID_PAYLOAD_STRUCTURE"
            )
        }

    failed_rule = next(
        (rule for rule, passed in _envelope_checks(body, entities) if not passed), None
    )
    result |= {"body": body, "failed_rule": failed_rule}
    if failed_rule:
        return result | {"reason": "ENVELOPE_VALIDATION_ERROR"}

    entity_from_topic = topic_entity(message["topic"], entities)
    entity_from_source = (body["source"].get("table") or "unknown").lower()
    result |= {
        "topic_entity": entity_from_topic,
        "source_entity": entity_from_source,
        "op": body["op"],
    }
    result |= {
        "cdc_lsn": read_lsn(body["source"].get("lsn"))[1],
        "ts_ms": _timestamp_or_broker_time(body, message),
    }
    candidate_entities = [
        entity
        for entity in dict.fromkeys([entity_from_source, entity_from_topic])
        if entity != "unknown"
    ]
    if not candidate_entities or (len(candidate_entities) > 1 and not relaxed):
        return result | {
            "reason": (
                "TOPIC_SOURCE_MISMATCH" if candidate_entities else "UNKNOWN_ENTITY_TYPE"
            )
        }

    entity = candidate_entities[0]
    image = body[_image_side(body)]
    if body["op"] == "d":
        failed_fields = {KEYS[entity]} - set(image)
    else:
        failed_fields = {
            name
            for name in FIELDS[entity]
            if not FIELD_RULES[name](image.get(name, ABSENT))
        }
        failed_fields |= set() if relaxed else set(image) - set(FIELDS[entity])
    result |= {
        "entity": entity,
        "image": image,
        "image_side": _image_side(body),
        "failed_fields": join_sorted_names(failed_fields),
    }
    result["row_key"] = read(image, entity, KEYS[entity])
    return result | {"reason": "SCHEMA_CONTRACT_VIOLATION" if failed_fields else None}


def _timestamp_or_broker_time(json_object, message):
    return (
        as_integer(json_object["ts_ms"])
        if "ts_ms" in json_object
        else to_epoch_ms(message["broker_ts"])
    )


def classify_messages(tables):
    return [judge(message) for message in tables["cdc_messages"]]


def accepted_messages(tables):
    return [message for message in classify_messages(tables) if not message["reason"]]


def message_parse(tables):
    return [
        select_columns(message, "event_id")
        | {
            "error_type": None if "body" in message else message["reason"],
            "wrapped": message["wrapped"],
        }
        | {
            "body_members": (
                ",".join(sorted(message["body"])) if "body" in message else None
            )
        }
        for message in classify_messages(tables)
    ]


def envelope_validate(tables):
    return [
        select_columns(message, "event_id", "failed_rule")
        for message in classify_messages(tables)
        if "body" in message
    ]


def lsn_decode(tables):
    return [
        select_columns(message, "event_id")
        | dict(zip(["lsn_form", "cdc_lsn"], read_lsn(source.get("lsn"))))
        for message in classify_messages(tables)
        if isinstance(source := message.get("body", {}).get("source"), dict)
    ]


def _source_block(message):
    source = {"connector": "postgresql", "snapshot": "false"} | message["body"][
        "source"
    ]
    integer_fields = {
        "ts_ms": _timestamp_or_broker_time(source, message),
        "txId": as_integer(source.get("txId")),
    }
    return (
        select_columns(source, *SOURCE_STRING_MEMBERS, "snapshot", "lsn")
        | integer_fields
    )


def source_metadata(tables):
    def build_metadata_row(message, source):
        snapshot = source["snapshot"]
        return {
            **select_columns(message, "event_id", "cdc_lsn"),
            **{
                f"source_{name}": source[name]
                for name in (*SOURCE_STRING_MEMBERS, "ts_ms")
                if name != "connector"
            },
            "connector": source["connector"],
            "snapshot": (
                str(snapshot).lower() if isinstance(snapshot, bool) else snapshot
            ),
            "tx_id": source["txId"],
        }

    return [
        build_metadata_row(message, _source_block(message))
        for message in classify_messages(tables)
        if "op" in message
    ]


def entity_route(tables):
    return [
        select_columns(
            message, "event_id", "topic_entity", "source_entity", "entity", "image_side"
        )
        | {"error_type": None if "entity" in message else message["reason"]}
        for message in classify_messages(tables)
        if "op" in message
    ]


def _contract_check(tables, entity):
    return [
        select_columns(message, "event_id", "failed_fields")
        | {"is_valid": not message["reason"]}
        for message in classify_messages(tables)
        if message.get("entity") == entity
    ]


def order_contract_check(tables):
    return _contract_check(tables, "orders")


def inventory_contract_check(tables):
    return _contract_check(tables, "inventory")


def message_classify(tables):
    return [
        select_columns(message, "event_id", "reason")
        | {"status": "quarantined" if message["reason"] else "success"}
        | select_columns({} if message["reason"] else message, "entity", "op")
        for message in classify_messages(tables)
    ]


def present_values(image, entity):
    return {name: read(image, entity, name) for name in FIELDS[entity] if name in image}


def change_flatten(tables):
    def flatten_message(message, values):
        change = select_columns(
            message, "event_id", "entity", "row_key", "op", "cdc_lsn", "ts_ms"
        )
        return (
            change
            | select_columns(values, *ALL_VALUES)
            | {"present_fields": join_sorted_names(values)}
        )

    return [
        flatten_message(message, present_values(message["image"], message["entity"]))
        for message in accepted_messages(tables)
    ]


def schema_drift(tables):
    observed_fields = [
        message | {"field_name": name, "json_type": JSON_TYPES[type(value)]}
        for message in classify_messages(tables)
        if isinstance(after := message.get("body", {}).get("after"), dict)
        for name, value in after.items()
    ]
    return [
        key
        | {
            "messages": len(group),
            "first_seen_at": min(message["broker_ts"] for message in group),
            "last_seen_at": max(message["broker_ts"] for message in group),
            "is_declared": key["field_name"]
            in FIELDS.get(topic_entity(key["topic"]), ()),
        }
        for key, group in group_by_columns(
            observed_fields, "topic", "field_name", "json_type"
        )
    ]


def bronze_append(tables):
    """Return the expected Bronze rows, with JSON columns decoded because their serialization is unspecified."""

    def build_bronze_row(message):
        source = _source_block(message)
        source["schema_"] = source.pop("schema")
        return {
            **select_columns(
                message,
                "event_id",
                "entity",
                "partition_no",
                "offset_no",
                "row_key",
                "op",
                "ts_ms",
                "cdc_lsn",
            ),
            **{
                f"{name}_json": message["body"].get(name) or None
                for name in ("before", "after", "transaction")
            },
            "source_topic": message["topic"],
            "source_json": source,
            "tx_id": source["txId"] or 0,
            "ingested_at": message["broker_ts"],
            "partition_date": message["broker_ts"].date(),
        }

    return [build_bronze_row(message) for message in accepted_messages(tables)]


def quarantine_write(tables):
    """Return the expected quarantine entries.

    ``error_message`` and ``stack_trace`` are free-form text, so they only indicate whether a value is populated.
    """

    def build_entry(message):
        keys = [
            as_text(message.get("image", {}).get(name)) for name in ("order_id", "sku")
        ]
        routing = {
            "operation": message.get("op"),
            "source_table": message.get("source_entity"),
        }
        details = {
            "JSON_DECODE_ERROR": {"stack_trace": True},
            "ENVELOPE_VALIDATION_ERROR": {"stack_trace": True},
            "UNKNOWN_ENTITY_TYPE": select_columns(routing, "operation"),
            "TOPIC_SOURCE_MISMATCH": routing | {"entity": message.get("source_entity")},
            "SCHEMA_CONTRACT_VIOLATION": routing
            | {
                "entity": message.get("entity"),
                "row_key": next(filter(None, keys), ""),
                "stack_trace": True,
            },
        }.get(message["reason"], {})
        return {
            **select_columns(message, "event_id", "topic", "partition_no", "offset_no"),
            **select_columns(
                details, "row_key", "entity", "operation", "source_table", "stack_trace"
            ),
            "raw_payload": message["msg_value"],
            "error_type": message["reason"],
            "error_message": True,
            "quarantined_at": message["broker_ts"],
        }

    return [
        build_entry(message)
        for message in classify_messages(tables)
        if message["reason"]
    ]
