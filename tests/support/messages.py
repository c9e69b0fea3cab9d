"""CDC message builders. All orders, items and customers are synthetic test data."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changelake.schemas import MESSAGES

PREFIX = "shop"
ORDERS_TOPIC = "shop.public.orders"
INVENTORY_TOPIC = "shop.public.inventory"
# Late in the UTC day, when it is already the next day in the tests' time zone.
RECEIVED_AT = datetime(2025, 3, 3, 23, 0, tzinfo=UTC)

ABSENT = object()


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def order(**overrides) -> dict:
    defaults = {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "S1",
        "quantity": 2,
        "total_price": 19.5,
    }
    return _drop_absent_fields(defaults | {"status": "PENDING"} | overrides)


def item(**overrides) -> dict:
    return _drop_absent_fields(
        {
            "sku": "S1",
            "warehouse_id": "W1",
            "available_stock": 900,
            "reserved_stock": 40,
        }
        | overrides
    )


def envelope(
    op="c", after=None, table="orders", lsn=100, in_source=None, **overrides
) -> str:
    source = _drop_absent_fields(
        {"table": table, "lsn": lsn, "ts_ms": 1000} | (in_source or {})
    )
    return json.dumps(
        _drop_absent_fields(
            {"op": op, "after": after, "source": source, "ts_ms": 1000} | overrides
        )
    )


def wrapped(text: str) -> str:
    return f'{{"schema": {{"type": "struct"}}, "payload": {text}}}'


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def messages(spark: SparkSession, payloads: list, first_offset: int = 0) -> DataFrame:
    """Create messages one second apart from ``(topic, payload)`` pairs or bare payloads, which use the orders topic."""
    topic_payloads = [
        payload if isinstance(payload, tuple) else (ORDERS_TOPIC, payload)
        for payload in payloads
    ]
    rows = [
        {
            "topic": topic,
            "partition_no": 1,
            "offset_no": offset,
            "broker_ts": RECEIVED_AT + timedelta(seconds=offset),
            "msg_value": payload,
        }
        for offset, (topic, payload) in enumerate(topic_payloads, first_offset)
    ]
    return create_df(spark, rows, MESSAGES)
