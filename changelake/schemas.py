"""Explicit schemas for the input and lakehouse tables. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changelake.entities import INVENTORY, ORDERS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
TIME = TimestampType()
DAY = DateType()
NUMBER, PRICE = DoubleType(), DecimalType(12, 2)


def columns(*schemas: StructType, **column_types: DataType) -> StructType:
    """Merge ``schemas`` and append ``column_types``. A repeated column name overrides the earlier type."""
    merged_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | column_types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged_types.items()]
    )


MESSAGES = columns(
    topic=TEXT,
    partition_no=INT,
    offset_no=LONG,
    broker_ts=TIME,
    msg_key=TEXT,
    msg_value=TEXT,
)

BRONZE = columns(
    event_id=TEXT,
    entity=TEXT,
    source_topic=TEXT,
    partition_no=INT,
    offset_no=LONG,
    row_key=TEXT,
    op=TEXT,
    before_json=TEXT,
    after_json=TEXT,
    source_json=TEXT,
    transaction_json=TEXT,
    ts_ms=LONG,
    cdc_lsn=LONG,
    tx_id=LONG,
    ingested_at=TIME,
    partition_date=DAY,
)

# Extra Bronze column that preserves the order of replayed messages that have no Kafka partition or offset.
REPLAY_ORDER = columns(replay_order=ArrayType(TEXT))

# Schema of one record (line) in the quarantine files.
QUARANTINE = columns(
    event_id=TEXT,
    raw_payload=TEXT,
    error_type=TEXT,
    error_message=TEXT,
    topic=TEXT,
    partition=INT,
    offset=LONG,
    key=TEXT,
    entity=TEXT,
    operation=TEXT,
    source_table=TEXT,
    stack_trace=TEXT,
    quarantined_at=TIME,
)

QUARANTINE_LINES = columns(line_id=LONG, file_name=TEXT, line_text=TEXT)

# CDC metadata columns that a change record has in addition to the entity's columns.
CHANGE = columns(op=TEXT, cdc_lsn=LONG, ts_ms=LONG)


def state(entity_schema: StructType) -> StructType:
    """Build a current-state schema: the entity's columns plus metadata for the last applied change."""
    return columns(entity_schema, CHANGE, is_deleted=FLAG, last_synced_at=TIME)


def silver(entity_schema: StructType) -> StructType:
    return columns(state(entity_schema), last_batch_id=LONG)


INPUT_TABLES = {
    "cdc_messages": MESSAGES,
    "change_log": BRONZE,
    "quarantine_lines": QUARANTINE_LINES,
    "order_changes": columns(
        columns(change_id=LONG, batch_id=LONG), ORDERS.schema, CHANGE
    ),
    "inventory_changes": columns(
        columns(change_id=LONG, batch_id=LONG), INVENTORY.schema, CHANGE
    ),
    "order_state": state(ORDERS.schema),
    "inventory_state": state(INVENTORY.schema),
    "source_orders": columns(
        ORDERS.schema, total_price=PRICE, created_at=TIME, updated_at=TIME
    ),
    "source_inventory": columns(INVENTORY.schema, last_restocked_at=TIME),
    "order_probes": columns(
        probe_id=LONG,
        order_id=TEXT,
        customer_id=TEXT,
        quantity=INT,
        total_price=PRICE,
        committed_at=TIME,
    ),
    "slot_samples": columns(
        sample_id=LONG,
        slot_name=TEXT,
        sampled_at=TIME,
        is_active=FLAG,
        restart_lsn=TEXT,
        confirmed_flush_lsn=TEXT,
        current_wal_lsn=TEXT,
        published_tables=ArrayType(TEXT),
    ),
}
