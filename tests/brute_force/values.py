"""Helpers for parsing and converting JSON values, prices, timestamps and LSNs."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY_MS = 86_400_000

# Field names and types for each entity. The primary key comes first.
FIELDS = {
    "orders": {
        "order_id": "text",
        "customer_id": "text",
        "product_id": "text",
        "quantity": "int",
        "total_price": "number",
        "status": "text",
        "created_at": "text",
        "updated_at": "text",
    },
    "inventory": {
        "sku": "text",
        "warehouse_id": "text",
        "available_stock": "int",
        "reserved_stock": "int",
        "last_restocked_at": "text",
    },
    "shipments": {
        "shipment_id": "text",
        "order_id": "text",
        "carrier": "text",
        "parcels": "int",
    },
}
KEYS = {entity: next(iter(fields)) for entity, fields in FIELDS.items()}
ENTITIES = ("orders", "inventory")
ALL_VALUES = [name for entity in ENTITIES for name in list(FIELDS[entity])[1:]]

INVALID = object()


def decode(text):
    """Parse ``text`` as JSON with numbers as exact ``Decimal`` values. Return ``INVALID`` if parsing fails."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return INVALID


def members(text):
    value = decode(text)
    return value if isinstance(value, dict) else {}


def as_number(value):
    if isinstance(value, str) and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII
    ):
        return Decimal(value)
    return Decimal(value) if isinstance(value, (bool, Decimal)) else None


def as_integer(value, bits=64):
    """Return ``value`` as a signed integer of the given bit width, or ``None`` if it cannot be converted exactly.

    Unlike ``as_number``, this rejects strings in scientific notation.
    """
    number = (
        None if isinstance(value, str) and "e" in value.lower() else as_number(value)
    )
    is_valid = (
        number is not None
        and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        and number == int(number)
    )
    return int(number) if is_valid else None


def as_text(value):
    if isinstance(value, Decimal) and value == int(value):
        return str(int(value))
    return as_string(value)


def as_string(value):
    return value if isinstance(value, str) else None


def read(image, entity, name):
    field_type = FIELDS[entity][name]
    value = image.get(name)
    if field_type == "number":
        return None if as_number(value) is None else float(as_number(value))
    return as_integer(value, 32) if field_type == "int" else as_text(value)


def round_to_cents(number):
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def to_price_decimal(price):
    if price is None or not math.isfinite(price) or abs(price) > 1e11:
        return None
    rounded = round_to_cents(Decimal(repr(price)))
    return rounded if abs(rounded) < 10**10 else None


def parse_hex_lsn(text):
    match = re.fullmatch(r"([0-9A-Fa-f]{1,8})/([0-9A-Fa-f]{1,8})", (text or "").strip())
    lsn = int(match[1], 16) * 2**32 + int(match[2], 16) if match else 2**63
    return lsn if lsn < 2**63 else None


def to_epoch_ms(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def date_to_epoch_ms(day):
    return (day - date(1970, 1, 1)).days * DAY_MS


def epoch_ms_to_date(epoch_ms):
    return date(1970, 1, 1) + timedelta(days=epoch_ms // DAY_MS)


def position(change):
    return change["cdc_lsn"], change["ts_ms"]


def join_sorted_names(names):
    return ",".join(sorted(names)) or None


def select_columns(row, *columns):
    return {name: row.get(name) for name in columns}


def group_by_columns(rows, *columns):
    """Group rows by ``columns`` and return ``(key, rows)`` pairs, where ``key`` maps each column to its value."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return [(dict(zip(columns, values)), group) for values, group in groups.items()]
