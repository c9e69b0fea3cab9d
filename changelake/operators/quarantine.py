"""The quarantine: entries for rejected messages, and the jobs that operators run on its files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.entities import ENTITIES, Entity
from changelake.functions import json_values as js
from changelake.functions.frames import filter_without_pushdown, with_expressions
from changelake.functions.sql_text import case_when, identifier, let, named_struct
from changelake.operators.classify import (
    ENVELOPE_VALIDATION_ERROR,
    SCHEMA_CONTRACT_VIOLATION,
    TOPIC_SOURCE_MISMATCH,
    UNKNOWN_ENTITY_TYPE,
    classify,
)
from changelake.operators.envelopes import INVALID_PAYLOAD_STRUCTURE, JSON_DECODE_ERROR
from changelake.operators.skew import lookup_join, materialize_if_large
from changelake.operators.timelines import Timelines, rows_before

UNREADABLE_LINE = "UNREADABLE_LINE"
MESSAGE_HEAD_LENGTH = 80

_INTEGER_MEMBERS = {"partition": "int", "offset": "bigint"}


def _format_violations(prefix: str, separator: str) -> str:
    lines = f"transform(sort_array(map_entries(violations)), it -> concat({prefix}, it.key, ': ', it.value))"
    return f"array_join({lines}, {separator})"


def quarantine_entry(entities: Sequence[Entity] = ENTITIES) -> str:
    """SQL for a classified message's quarantine line as a struct; null if the message was accepted.

    An entry says only as much about the message as the checks that it passed vouch for. In place of a
    call stack, ``stack_trace`` has the path to each failed rule.
    """
    messages = {
        JSON_DECODE_ERROR: "if(msg_value IS NULL, 'json: no message value', 'json: not exactly one JSON value')",
        INVALID_PAYLOAD_STRUCTURE: "'object: the envelope is no JSON object'",
        ENVELOPE_VALIDATION_ERROR: "concat(failed_rule, ': the envelope breaks this rule')",
        TOPIC_SOURCE_MISMATCH: "concat('route: a row of ', source_entity, ' on a topic of ', topic_entity)",
        UNKNOWN_ENTITY_TYPE: "'route: neither topic nor source table names an entity'",
        SCHEMA_CONTRACT_VIOLATION: _format_violations(prefix="''", separator="'; '"),
    }
    traces = {
        JSON_DECODE_ERROR: "'msg_value: json'",
        ENVELOPE_VALIDATION_ERROR: "concat('envelope: ', failed_rule)",
        SCHEMA_CONTRACT_VIOLATION: _format_violations(
            prefix="'envelope.', image_side, '.'", separator=r"'\n'"
        ),
    }
    keys = [js.text(f"image.{identifier(entity.key)}") for entity in entities]
    first_key = "coalesce(" + ", ".join(f"nullif({key}, '')" for key in keys) + ", '')"
    routed = (TOPIC_SOURCE_MISMATCH, SCHEMA_CONTRACT_VIOLATION)
    members = {
        "event_id": "event_id",
        "raw_payload": "msg_value",
        "error_type": "reason",
        "error_message": case_when("reason", messages),
        "topic": "topic",
        "partition": "coalesce(partition_no, 0)",
        "offset": "coalesce(offset_no, 0L)",
        "key": case_when("reason", {SCHEMA_CONTRACT_VIOLATION: first_key}),
        "entity": case_when(
            "reason",
            {
                TOPIC_SOURCE_MISMATCH: "source_entity",
                SCHEMA_CONTRACT_VIOLATION: "entity",
            },
        ),
        "operation": case_when(
            "reason", dict.fromkeys([*routed, UNKNOWN_ENTITY_TYPE], "op")
        ),
        "source_table": case_when("reason", dict.fromkeys(routed, "source_entity")),
        "stack_trace": case_when("reason", traces),
        "quarantined_at": "broker_ts",
    }
    # Rejections are rare, so they are described inside a lambda, for which no code is generated.
    return f"CASE WHEN reason IS NOT NULL THEN {let('reason', 'reason', named_struct(members))} END"


def read_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Decode quarantine ``line_text``. Adds ``readable`` and the named members, null where absent or ill-typed."""

    def reader(name: str) -> str:
        value = f"entry.{identifier(name)}"
        if name in _INTEGER_MEMBERS:
            return f"if({js.is_number(value)}, {js.whole(value, _INTEGER_MEMBERS[name])}, NULL)"
        # Older lines call the topic source_topic.
        return (
            f"coalesce({js.string(value)}, {reader('source_topic')})"
            if name == "topic"
            else js.string(value)
        )

    rows = js.with_json_struct(lines, "entry", "line_text", [*names, "source_topic"])
    return with_expressions(
        rows, readable="entry IS NOT NULL", **{name: reader(name) for name in names}
    ).drop("entry")


def list_entries(lines: DataFrame) -> DataFrame:
    """Number the lines of each file and show each one's error type, topic and the start of its message."""
    shown = ["readable", "error_type", "topic"]
    head = f"left(error_message, {MESSAGE_HEAD_LENGTH}) AS message_head"
    entries = read_lines(lines, ["error_type", "topic", "error_message"])
    in_files = Timelines.of(
        entries.selectExpr("file_name", "line_id", *shown, head),
        ["file_name"],
        ["line_id"],
    )
    return in_files.scan(earlier=rows_before()).rows.selectExpr(
        "file_name", "earlier + 1 AS line_no", *shown, "message_head"
    )


def count_reasons(lines: DataFrame) -> DataFrame:
    """Lines and distinct messages per file, topic and error type, with their share of the file."""
    counts = (
        read_lines(lines, ["event_id", "error_type", "topic"])
        .groupBy(
            "file_name",
            "topic",
            F.expr(f"if(readable, error_type, '{UNREADABLE_LINE}') AS error_type"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("event_id").alias("distinct_events"),
        )
    )
    file_lines = F.sum("line_count").over(Window.partitionBy("file_name"))
    return counts.withColumn("share_of_file", F.col("line_count") / file_lines)


def quarantined_messages(lines: DataFrame) -> DataFrame:
    """The raw messages behind quarantine lines, each once, ready to be classified again.

    They keep their ``event_id`` and have the first verdict as ``old_error_type``.
    """
    members = [
        "event_id",
        "topic",
        "partition",
        "offset",
        "raw_payload",
        "quarantined_at",
        "error_type",
    ]
    entries = filter_without_pushdown(
        read_lines(lines, members), "event_id IS NOT NULL AND topic IS NOT NULL"
    )
    message = """struct(
        topic, partition AS partition_no, offset AS offset_no, raw_payload AS msg_value, error_type AS old_error_type,
        coalesce(try_cast(quarantined_at AS timestamp), current_timestamp()) AS broker_ts)"""
    first = entries.groupBy("event_id").agg(
        F.expr(f"min_by({message}, line_id) AS message")
    )
    return first.select("event_id", "message.*")


def find_blocked_keys(
    lines: DataFrame, log: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """The keys with quarantined changes that stand above all that the changelog has for them.

    Their Silver rows are out of date until those messages are repaired. Only a message with a valid envelope
    can be traced to a key.
    """
    keys = ["entity", "row_key"]
    traced = classify(quarantined_messages(lines), entities, relaxed=True).where(
        "row_key IS NOT NULL"
    )
    logged = log.groupBy(keys).agg(F.max("cdc_lsn").alias("logged_lsn"))
    return (
        lookup_join(materialize_if_large(traced.select(*keys, "cdc_lsn")), logged, keys)
        .where("logged_lsn IS NULL OR cdc_lsn > logged_lsn")
        .groupBy(*keys, "logged_lsn")
        .agg(
            F.max("cdc_lsn").alias("quarantined_lsn"),
            F.count("*").alias("held_back_changes"),
        )
    )
