"""Reference implementations of the jobs that read quarantine files."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from tests.brute_force.messages import judge
from tests.brute_force.values import (
    EPOCH,
    as_integer,
    as_string,
    decode,
    group_by_columns,
    members,
    select_columns,
)


def entries(tables):
    def parse_line(line):
        record = members(line["line_text"])
        names = ("event_id", "raw_payload", "error_type", "error_message")
        string_fields = {name: as_string(record.get(name)) for name in names}
        integer_fields = {
            f"{name}_no": (
                as_integer(record[name], bits)
                if isinstance(record.get(name), Decimal)
                else None
            )
            for name, bits in (("partition", 32), ("offset", 64))
        }
        topics = [
            record[name]
            for name in ("topic", "source_topic")
            if isinstance(record.get(name), str)
        ]
        is_readable = isinstance(decode(line["line_text"]), dict)
        return (
            line
            | string_fields
            | integer_fields
            | {"topic": topics[0] if topics else None, "readable": is_readable}
        )

    return [
        parse_line(line)
        for line in sorted(tables["quarantine_lines"], key=lambda line: line["line_id"])
    ]


def quarantine_inspect(tables):
    return [
        select_columns(entry, "file_name", "readable", "error_type", "topic")
        | {
            "line_no": line_no,
            "message_head": entry["error_message"] and entry["error_message"][:80],
        }
        for _, group in group_by_columns(entries(tables), "file_name")
        for line_no, entry in enumerate(group, 1)
    ]


def quarantine_reason_counts(tables):
    lines = [
        entry if entry["readable"] else entry | {"error_type": "UNREADABLE_LINE"}
        for entry in entries(tables)
    ]
    line_count_by_file = Counter(line["file_name"] for line in lines)
    return [
        key
        | {
            "line_count": len(group),
            "distinct_events": len({line["event_id"] for line in group} - {None}),
        }
        | {"share_of_file": len(group) / line_count_by_file[key["file_name"]]}
        for key, group in group_by_columns(lines, "file_name", "topic", "error_type")
    ]


def _revalidate_quarantined(tables):
    replayable_entries = [
        entry
        for entry in entries(tables)
        if None not in (entry["event_id"], entry["topic"])
    ]
    return [
        judge(
            entry | {"msg_value": entry["raw_payload"], "broker_ts": EPOCH},
            relaxed=True,
        )
        for _, (entry, *_) in group_by_columns(replayable_entries, "event_id")
    ]


def quarantine_redrive(tables):
    return [
        {
            "event_id": message["event_id"],
            "old_error_type": message["error_type"],
            "recovered": not message["reason"],
        }
        | select_columns(
            {} if message["reason"] else message, "entity", "row_key", "op", "cdc_lsn"
        )
        for message in _revalidate_quarantined(tables)
    ]


def quarantine_impact(tables):
    changes_by_key = group_by_columns(tables["change_log"], "entity", "row_key")
    max_lsn_by_key = {
        tuple(key.values()): max(row["cdc_lsn"] for row in rows)
        for key, rows in changes_by_key
    }
    keyed_messages = [
        message
        for message in _revalidate_quarantined(tables)
        if message.get("row_key") is not None
    ]
    rows = []
    for key, group in group_by_columns(keyed_messages, "entity", "row_key"):
        logged_lsn = max_lsn_by_key.get(tuple(key.values()))
        if newer_lsns := [
            message["cdc_lsn"]
            for message in group
            if logged_lsn is None or message["cdc_lsn"] > logged_lsn
        ]:
            rows.append(
                key
                | {
                    "logged_lsn": logged_lsn,
                    "quarantined_lsn": max(newer_lsns),
                    "held_back_changes": len(newer_lsns),
                }
            )
    return rows
