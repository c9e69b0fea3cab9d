"""Build Bronze changelog rows from accepted messages and read change records from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType, TimestampType

from changelake.entities import Entity
from changelake.functions import json_values as js
from changelake.functions.clock import to_utc_date
from changelake.functions.frames import with_expressions
from changelake.functions.sql_text import identifier, let, quote_all
from changelake.operators.envelopes import OBJECT_MEMBERS, source_json
from changelake.operators.timelines import Timelines, lead_value

# Columns that order the changes to a key. The LSN takes precedence over the timestamp.
POSITION_COLUMNS = ("cdc_lsn", "ts_ms")
LOG_ARRIVAL_COLUMNS = ("ingested_at", "event_id")

_COUNTER_COLUMN_TYPES = {
    "partition_no": "int",
    "offset_no": "bigint",
    "ts_ms": "bigint",
    "cdc_lsn": "bigint",
    "tx_id": "bigint",
}
# Columns named differently in older changelogs, as (current name, legacy name, SQL type).
_LEGACY_COLUMNS = (
    ("op", "_cdc_op", "string"),
    ("ingested_at", "_ingested_at", "timestamp"),
    ("partition_date", "_partition_date", "date"),
)


def with_bronze_columns(classified_df: DataFrame) -> DataFrame:
    """Add the Bronze columns for accepted messages, using the broker timestamp as the ingest time."""
    fields_ddl = ",".join(f"{name}:string" for name in OBJECT_MEMBERS)
    payload_sql, top_level_sql = (
        ", ".join(f"{prefix}.{name}" for name in OBJECT_MEMBERS)
        for prefix in ("it.payload", "it")
    )

    def extract_members(json_sql: str) -> str:
        # Extracting members from the raw JSON is several times cheaper than serializing the parsed document.
        members_sql = f"from_json({json_sql}, 'struct<{fields_ddl},payload:struct<{fields_ddl}>>')"
        return let(
            "it",
            members_sql,
            f"if(wrapped, array({payload_sql}), array({top_level_sql}))",
        )

    df = with_expressions(
        classified_df,
        texts=f"if(reason IS NULL, {js.extract_members_lossless('msg_value', extract_members)}, NULL)",
    )
    df = with_expressions(
        df,
        **{
            f"{name}_json": f"nullif(texts[{index}], '{{}}')"
            for index, name in enumerate(OBJECT_MEMBERS)
        },
        source_json=f"CASE WHEN reason IS NULL THEN {source_json()} END",
        source_topic="topic",
        ingested_at="broker_ts",
    )
    return prepare_bronze_records(df)


def migrate_legacy_columns(log_df: DataFrame) -> DataFrame:
    """Coalesce legacy changelog columns into their current equivalents and drop the legacy columns."""
    for name, legacy_name, sql_type in _LEGACY_COLUMNS:
        if legacy_name in log_df.columns:
            candidates = [
                F.col(column).try_cast(sql_type)
                for column in (name, legacy_name)
                if column in log_df.columns
            ]
            log_df = log_df.withColumn(name, F.coalesce(*candidates)).drop(legacy_name)
    return log_df


def prepare_bronze_records(df: DataFrame) -> DataFrame:
    """Normalize records for Bronze.

    Migrates legacy columns, fills in the ingest time and date, defaults null counters to 0 and
    serializes nested ``*_json`` columns to JSON.
    """
    df = migrate_legacy_columns(df)
    column_types = {field.name: field.dataType for field in df.schema}

    def cast_or_null(name: str, sql_type: str) -> str:
        return f"cast({name if name in column_types else 'NULL'} AS {sql_type})"

    nested_columns = [
        name
        for name in column_types
        if name.endswith("_json") and column_types[name] != StringType()
    ]
    normalized_df = with_expressions(
        df,
        **{
            name: f"coalesce({cast_or_null(name, sql_type)}, 0)"
            for name, sql_type in _COUNTER_COLUMN_TYPES.items()
            if name in column_types
        },
        **{
            name: f"to_json({identifier(name)}, map('ignoreNullFields', 'false'))"
            for name in nested_columns
        },
        ingested_at=f"coalesce({cast_or_null('ingested_at', 'timestamp')}, current_timestamp())",
    )
    partition_date = F.coalesce(
        F.expr(cast_or_null("partition_date", "date")), to_utc_date("ingested_at")
    )
    return normalized_df.withColumn("partition_date", partition_date)


def to_sort_key(df: DataFrame, name: str) -> Column:
    """Encode a string, integer or timestamp column, or a struct of these, as an order-preserving string array."""

    def encode(value: Column, data_type) -> list[Column]:
        if isinstance(data_type, StructType):
            return [
                part
                for field in data_type
                for part in encode(value[field.name], field.dataType)
            ]
        if isinstance(data_type, IntegralType | TimestampType):
            number = (
                F.unix_micros(value)
                if data_type == TimestampType()
                else value.cast("bigint")
            )
            return [F.lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")]
        return [value.cast("string")]

    return F.array(*encode(F.col(name), df.schema[name].dataType))


def filter_by_entities(log_df: DataFrame, *entities: Entity) -> DataFrame:
    return log_df.where(f"entity IN ({quote_all(entity.name for entity in entities)})")


def filter_by_ingest_date(
    log_df: DataFrame, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Filter to an inclusive ingest date range, pruning the other Bronze partitions. Either bound is optional."""
    if since:
        log_df = log_df.where(F.col("partition_date") >= since)
    return log_df.where(F.col("partition_date") <= until) if until else log_df


def with_fields(
    log_df: DataFrame, entity: Entity, field_names: Sequence[str]
) -> DataFrame:
    """Add typed columns for the given entity fields, read from ``after_json``."""
    df = js.with_json_struct(log_df, "_after", "after_json", field_names)
    field_exprs = {
        name: js.read_field("_after", entity.field(name)) for name in field_names
    }
    return with_expressions(df, **field_exprs).drop("_after")


def decode_changes(
    log_df: DataFrame, entity: Entity, field_names: Sequence[str]
) -> DataFrame:
    """Return an entity's changes with the given ``after_json`` fields decoded, to avoid shuffling raw JSON."""
    df = with_fields(filter_by_entities(log_df, entity), entity, field_names)
    return df.selectExpr(
        "row_key",
        "op",
        *POSITION_COLUMNS,
        *LOG_ARRIVAL_COLUMNS,
        *map(identifier, field_names),
    )


def build_change_records(
    df: DataFrame, entity: Entity, value_exprs: Sequence[str], arrival_sql: str
) -> DataFrame:
    """Convert an entity's Bronze rows to change records for merging.

    ``value_exprs`` holds the SQL for each non-key field. ``df`` must have a ``present`` column listing
    the fields in the row image.
    """
    key_sql = f"try_cast(row_key AS {entity.key_field.data_type.simpleString()}) AS {identifier(entity.key)}"
    aliased_exprs = [
        f"{expr} AS {identifier(name)}"
        for name, expr in zip(entity.value_names, value_exprs, strict=True)
    ]
    absent_sql = f"array_except(cast(array({quote_all(entity.value_names)}) AS array<string>), present) AS absent"
    return df.selectExpr(
        key_sql,
        *aliased_exprs,
        absent_sql,
        "op",
        *POSITION_COLUMNS,
        f"{arrival_sql} AS arrival",
    )


def read_change_records(log_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse an entity's stored Bronze rows into change records.

    Arrival order comes from the ``arrival`` column if present, otherwise from the ingest time and event ID.
    """
    df = js.with_parsed_json(
        filter_by_entities(log_df, entity),
        "deleted_row",
        "if(op = 'd', before_json, NULL)",
    )
    df = js.with_parsed_json(df, "new_row", "after_json")
    has_deleted_row = f"cardinality({js.extract_path('deleted_row', as_type=js.MEMBER_NAMES_TYPE)}) > 0"
    df = with_expressions(df, document=f"if({has_deleted_row}, deleted_row, new_row)")
    df = with_expressions(
        df,
        image=js.extract_path(
            "document", as_type=js.record_type_ddl(entity.value_names)
        ),
        present=f"coalesce(map_keys({js.extract_path('document', as_type=js.MEMBER_NAMES_TYPE)}), array())",
    )
    value_exprs = [js.read_field("image", field) for field in entity.value_fields]
    arrival_sql = (
        "arrival"
        if "arrival" in log_df.columns
        else f"struct({', '.join(LOG_ARRIVAL_COLUMNS)})"
    )
    return build_change_records(df, entity, value_exprs, arrival_sql)


def _deduplicate_by(
    log_df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    non_key_struct = F.struct([name for name in log_df.columns if name not in keys])
    return (
        log_df.groupBy(*keys)
        .agg(agg_func(non_key_struct).alias("rest"))
        .select(*keys, "rest.*")
        .select(log_df.columns)
    )


def deduplicate_messages(log_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest ingested row."""
    return _deduplicate_by(
        log_df, ["event_id"], lambda row: F.min_by(row, "ingested_at")
    )


def deduplicate_changes(log_df: DataFrame) -> DataFrame:
    """Deduplicate a single entity's changelog by key and position, keeping the latest arrival."""
    return _deduplicate_by(
        log_df,
        ["row_key", *POSITION_COLUMNS],
        lambda row: F.max_by(row, F.struct(*LOG_ARRIVAL_COLUMNS)),
    )


def change_timelines(
    log_df: DataFrame, keys: Sequence[str] = ("row_key",)
) -> Timelines:
    """Return each key's distinct changes in position order. Sorting and deduplication share one shuffle."""
    position_sql = f"struct({', '.join(POSITION_COLUMNS)})"
    timelines = Timelines.of(
        log_df, keys, [*POSITION_COLUMNS, *LOG_ARRIVAL_COLUMNS]
    ).scan(next_position=lead_value(position_sql))
    return timelines.where(f"NOT next_position <=> {position_sql}")
