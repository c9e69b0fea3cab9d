"""Group quarantined messages by their likely root cause.

A single fault, such as a column added at the source, rejects thousands of messages whose errors differ
only in values and positions. Masking those yields an error template, and the payload shape distinguishes
faults with the same template, such as truncated and binary messages. Causes that involve the same field
share a parent cause, which is usually what has to be fixed at the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.entities import ENTITIES, Entity
from changelake.functions import json_values as js
from changelake.functions.frames import with_expressions
from changelake.functions.sql_text import quote_all
from changelake.operators.classify import (
    ENVELOPE_VALIDATION_ERROR,
    SCHEMA_CONTRACT_VIOLATION,
)
from changelake.operators.envelopes import (
    ENVELOPE_MEMBERS,
    envelope_field_sql,
    parse_messages,
)
from changelake.operators.quarantine import UNREADABLE_LINE, read_lines

# (pattern, replacement) pairs that mask the variable parts of an error message, applied in order.
_MASKS = (
    (r'"[^"\\\n]*+(?:\\.[^"\\\n]*+)*+"?', "<text>"),
    (r"\{.*", "<object>"),
    (r"\[.*", "<list>"),
    (r"(?<![\w.])-[0-9]+(\.[0-9]+)?", "<negative>"),
    (r"(?<![\w.])[0-9]+\.[0-9]+", "<fraction>"),
    (r"(?<![\w.])[0-9]+", "<number>"),
    (r"\s+", " "),
)

# A short label describing the payload shape of a parsed message.
_PAYLOAD_SHAPE_SQL = rf"""CASE
    WHEN msg_value IS NULL THEN 'no payload'
    WHEN error_type = '{SCHEMA_CONTRACT_VIOLATION}' AND cardinality(added_columns) > 0
        THEN concat('envelope with added columns: ', array_join(added_columns, ', '))
    WHEN members IS NOT NULL THEN 'envelope'
    WHEN document IS NOT NULL THEN concat('JSON ', {js.type_name(envelope_field_sql(""))})
    WHEN msg_value NOT RLIKE r'\S' THEN 'blank text'
    WHEN msg_value RLIKE r'[\x00-\x08�]' THEN 'binary data'
    WHEN msg_value NOT RLIKE r'^\s*[\[{{]' THEN 'plain text'
    WHEN regexp_count(msg_value, r'[{{]') > regexp_count(msg_value, r'[}}]') THEN 'cut-off JSON'
    ELSE 'malformed JSON' END"""


def error_template(message: Column) -> Column:
    return F.trim(
        reduce(lambda text, mask: F.regexp_replace(text, *mask), _MASKS, message)
    )


def _failing_field_sql(entities: Sequence[Entity]) -> str:
    """Return SQL for a message's added columns, falling back to the first field named in its ``error_template``."""
    field_pattern = "|".join(
        [
            *ENVELOPE_MEMBERS,
            *(name for entity in entities for name in entity.field_names),
        ]
    )
    first_field_sql = (
        rf"regexp_substr(error_template, r'\b(source[._]\w+|lsn|{field_pattern})\b')"
    )
    return f"""CASE
        WHEN error_type = '{SCHEMA_CONTRACT_VIOLATION}' AND cardinality(added_columns) > 0
            THEN array_join(added_columns, ', ')
        WHEN error_type IN ('{SCHEMA_CONTRACT_VIOLATION}', '{ENVELOPE_VALIDATION_ERROR}') THEN {first_field_sql} END"""


def group_by_cause(
    lines_df: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return one row per cause with its counts, time range and an example message.

    Causes are ordered by ``parent_cause`` (the error type and failing field), most frequent first.
    ``cause_id`` depends only on the cause, so it can be tracked across runs.
    """
    entries_df = read_lines(
        lines_df,
        ["event_id", "raw_payload", "error_type", "error_message", "quarantined_at"],
    )
    declared_fields_sql = quote_all(
        name for entity in entities for name in entity.field_names
    )
    added_columns_sql = f"sort_array(array_except(map_keys({envelope_field_sql('.after', js.MEMBER_NAMES_TYPE)}), array({declared_fields_sql})))"
    parsed_df = parse_messages(entries_df.withColumnRenamed("raw_payload", "msg_value"))
    errors_df = with_expressions(parsed_df, added_columns=added_columns_sql).select(
        F.expr(f"if(readable, error_type, '{UNREADABLE_LINE}') AS error_type"),
        error_template(F.col("error_message")).alias("error_template"),
        F.expr(_PAYLOAD_SHAPE_SQL).alias("payload_shape"),
        F.col("quarantined_at").try_cast("timestamp").alias("seen_at"),
        "line_id",
        "event_id",
        "added_columns",
    )
    cause_keys = ["error_type", "error_template", "payload_shape"]
    parent_cause = F.expr(
        f"concat_ws(': ', error_type, {_failing_field_sql(entities)}) AS parent_cause"
    )
    causes_df = errors_df.groupBy(parent_cause, *cause_keys).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
        F.min("line_id").alias("example_line_id"),
        F.min_by("event_id", "line_id").alias("example_event_id"),
    )
    cause_id = F.lpad(
        F.hex(F.xxhash64(F.to_json(F.struct(*cause_keys)))), 16, "0"
    ).alias("cause_id")
    share_of_lines = (F.col("line_count") / lines_df.agg(F.count("*")).scalar()).alias(
        "share_of_lines"
    )
    parent_line_count = F.expr(
        "sum(line_count) OVER (PARTITION BY parent_cause) AS parent_line_count"
    )
    sort_order = [
        F.desc("parent_line_count"),
        "parent_cause",
        F.desc("line_count"),
        "cause_id",
    ]
    return causes_df.select(cause_id, "*", share_of_lines, parent_line_count).orderBy(
        sort_order
    )
