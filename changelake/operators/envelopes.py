"""Parse raw broker messages into CDC envelopes and validate them.

Each stage adds columns and keeps every row, so a single pass identifies both accepted and rejected
messages, and jobs compute only the columns they need. No stage shuffles or raises on invalid data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changelake.entities import ENTITIES, Entity
from changelake.functions import json_values as js
from changelake.functions import lsn
from changelake.functions.frames import (
    with_pushdown_barrier,
    filter_without_pushdown,
    with_expressions,
)
from changelake.functions.sql_text import named_struct, exclude_known, quote_all

JSON_DECODE_ERROR = "JSON_DECODE_ERROR"
INVALID_PAYLOAD_STRUCTURE = "INVALID_PAYLOAD_STRUCTURE"

# The envelope schema: top-level fields, operations (snapshot read, insert, update, delete), source block
# fields, and the defaults for source.connector and source.snapshot.
ENVELOPE_MEMBERS = ("before", "after", "source", "op", "ts_ms", "transaction")
OBJECT_MEMBERS = ("before", "after", "transaction")
OPERATIONS = ("r", "c", "u", "d")
SOURCE_STRING_MEMBERS = (
    "version",
    "connector",
    "name",
    "db",
    "schema",
    "table",
    "sequence",
)
SOURCE_MEMBERS = (*SOURCE_STRING_MEMBERS, "ts_ms", "snapshot", "txId", "lsn")
DEFAULT_CONNECTOR = "postgresql"
DEFAULT_SNAPSHOT = "false"

OFFSET_COLUMNS = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("broker_ts", *OFFSET_COLUMNS)


def with_event_id(messages_df: DataFrame) -> DataFrame:
    """Add ``event_id`` as ``topic:partition:offset`` unless the column exists. A null partition or offset defaults to 0."""
    if "event_id" in messages_df.columns:
        return messages_df
    event_id_sql = (
        "concat_ws(':', topic, coalesce(partition_no, 0), coalesce(offset_no, 0))"
    )
    return with_expressions(messages_df, event_id=event_id_sql)


def envelope_field_sql(path: str, as_type: str = "variant") -> str:
    """Return SQL that extracts the value at ``path`` from a parsed message's envelope."""
    payload_sql = js.extract_path("document", f".payload{path}", as_type)
    top_level_sql = js.extract_path("document", path, as_type)
    return f"if(wrapped, {payload_sql}, {top_level_sql})"


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse ``msg_value`` and locate the envelope, either at the top level or nested under ``payload``.

    Adds ``event_id``, ``wrapped``, ``parse_error``, ``document`` (read by :func:`envelope_field_sql`) and
    ``members`` (the envelope's field names, or null if it is not a JSON object).
    """
    df = js.with_parsed_json(with_event_id(messages_df), "document", "msg_value")
    top_members_sql = js.extract_path("document", as_type=js.MEMBER_NAMES_TYPE)
    df = with_expressions(
        df, wrapped=f"map_contains_key({top_members_sql}, 'payload') IS TRUE"
    )
    df = with_pushdown_barrier(
        with_expressions(df, members=envelope_field_sql("", js.MEMBER_NAMES_TYPE)),
        "document",
        "wrapped",
        "members",
    )
    parse_error_sql = f"""CASE
        WHEN document IS NULL THEN '{JSON_DECODE_ERROR}'
        WHEN members IS NULL THEN '{INVALID_PAYLOAD_STRUCTURE}' END"""
    return with_expressions(df, parse_error=parse_error_sql)


def validate_envelopes(
    parsed_df: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Extract the envelope fields and record the first violated rule in ``failed_rule``.

    Adds ``op``, ``ts_ms``, the ``source`` struct with its ``source_ts_ms``, ``source_table``, ``tx_id`` and
    ``cdc_lsn``, and the ``image`` struct for the applicable row image, with its ``image_side`` and its field
    names in ``image_members``. Absent timestamps default to the broker timestamp.
    """
    has_deleted_row = f"op = 'd' AND cardinality({envelope_field_sql('.before', js.MEMBER_NAMES_TYPE)}) > 0"
    df = with_expressions(
        parsed_df,
        op=envelope_field_sql(".op", "string"),
        ts_value=envelope_field_sql(".ts_ms"),
        source=envelope_field_sql(".source", js.record_type_ddl(SOURCE_MEMBERS)),
    )
    df = with_expressions(df, image_side=f"if({has_deleted_row}, 'before', 'after')")
    df = with_expressions(
        df,
        image=_row_image_sql(
            js.record_type_ddl(
                name for entity in entities for name in entity.field_names
            )
        ),
        image_members=f"map_keys({_row_image_sql(js.MEMBER_NAMES_TYPE)})",
        ts_ms=_timestamp_or_broker_time("ts_value"),
        source_ts_ms=_timestamp_or_broker_time("source.ts_ms"),
        source_table=js.string("source.table"),
        tx_id=js.whole("source.txId"),
        cdc_lsn=lsn.decode("source.lsn"),
    )
    when_clauses = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{rule}'"
        for rule, predicate in _envelope_rules(entities).items()
    )
    return with_expressions(
        df,
        failed_rule=f"CASE WHEN parse_error IS NOT NULL THEN NULL {when_clauses} END",
    )


def _row_image_sql(sql_type: str) -> str:
    return f"if(image_side = 'before', {envelope_field_sql('.before', sql_type)}, {envelope_field_sql('.after', sql_type)})"


def _timestamp_or_broker_time(value: str) -> str:
    return f"if({value} IS NULL, unix_millis(broker_ts), {js.whole(value)})"


def _envelope_rules(entities: Sequence[Entity]) -> dict[str, str]:
    """Return the SQL predicates that an envelope must satisfy, keyed by rule name in evaluation order."""
    type_checks = [
        *[
            f"members['{name}'] IS NOT NULL OR {envelope_field_sql('.' + name, 'string')} IS NULL"
            for name in OBJECT_MEMBERS
        ],
        *[
            f"({js.has_type('source.' + name, 'STRING', 'VOID')}) IS NOT FALSE"
            for name in SOURCE_STRING_MEMBERS
        ],
        f"tx_id IS NOT NULL OR {js.is_missing('source.txId')}",
        f"cdc_lsn IS NOT NULL OR {js.has_type('source.lsn', 'STRING', 'BOOLEAN')}",
        f"({js.has_type('source.snapshot', 'STRING', 'BOOLEAN', 'VOID')}) IS NOT FALSE",
    ]
    table_names_sql = quote_all(entity.name for entity in entities)
    return {
        "extra_member": f"cardinality({exclude_known('map_keys(members)', ENVELOPE_MEMBERS)}) = 0",
        "op": f"op IN ({quote_all(OPERATIONS)})",
        "ts_ms": "ts_value IS NULL OR ts_ms > 0",
        "source": "source IS NOT NULL",
        "source_ts_ms": "source.ts_ms IS NULL OR source_ts_ms > 0",
        "member_type": " AND ".join(f"({check})" for check in type_checks),
        "source_table": f"source_table IS NULL OR lower(source_table) IN ('', {table_names_sql})",
        "image": "cardinality(image_members) > 0",
        "lsn": "cdc_lsn IS NOT NULL",
    }


def log_positions(parsed_df: DataFrame) -> DataFrame:
    """Return the decoded LSN and its original format for each message with a source block, valid or not."""
    df = with_expressions(
        filter_without_pushdown(parsed_df, "members['source'] IS NOT NULL"),
        lsn=envelope_field_sql(".source.lsn"),
    )
    df = with_expressions(df, cdc_lsn=lsn.decode("lsn"))
    return df.selectExpr(
        "event_id", f"{lsn.form('lsn', 'cdc_lsn')} AS lsn_form", "cdc_lsn"
    )


def _source_members() -> dict[str, str]:
    """Return SQL for each known field of a valid source block. Defaults apply to absent fields, not explicit nulls."""
    return {
        "version": js.string("source.version"),
        "connector": f"if(source.connector IS NULL, '{DEFAULT_CONNECTOR}', {js.string('source.connector')})",
        "name": js.string("source.name"),
        "ts_ms": "source_ts_ms",
        "snapshot": f"coalesce(source.snapshot, cast('{DEFAULT_SNAPSHOT}' AS variant))",
        "db": js.string("source.db"),
        "schema_": js.string("source.schema"),
        "table": "source_table",
        "txId": "tx_id",
        "lsn": "source.lsn",
        "sequence": js.string("source.sequence"),
    }


def source_json() -> str:
    """Return SQL that serializes a valid envelope's source block to the JSON stored in the changelog."""
    return (
        f"to_json({named_struct(_source_members())}, map('ignoreNullFields', 'false'))"
    )


def source_columns(valid_df: DataFrame) -> DataFrame:
    """Flatten the source block of valid envelopes into typed columns."""
    field_exprs = _source_members()
    return valid_df.selectExpr(
        "event_id",
        f"{field_exprs['version']} AS source_version",
        f"{field_exprs['connector']} AS connector",
        f"{field_exprs['name']} AS source_name",
        "source_ts_ms",
        f"try_cast({field_exprs['snapshot']} AS string) AS snapshot",
        f"{field_exprs['db']} AS source_db",
        f"{field_exprs['schema_']} AS source_schema",
        "source_table",
        "tx_id",
        "cdc_lsn",
        f"{field_exprs['sequence']} AS source_sequence",
    )
