"""Reference implementations of the changelog audits."""

from __future__ import annotations

from itertools import pairwise

from tests.brute_force.quarantine import entries
from tests.brute_force.values import (
    ENTITIES,
    FIELDS,
    as_integer,
    to_price_decimal,
    group_by_columns,
    join_sorted_names,
    members,
    to_epoch_ms,
    select_columns,
    position,
    read,
)


def _in_arrival_order(tables):
    return sorted(
        tables["change_log"], key=lambda row: (row["ingested_at"], row["event_id"])
    )


def _deduplicate_messages(tables):
    return [
        group[0] for _, group in group_by_columns(_in_arrival_order(tables), "event_id")
    ]


def deduplicate_changes(tables, entity):
    """Return the entity's deduplicated changes in log position order, each with its after-image fields."""
    latest = {
        (*position(row), row["row_key"]): row
        for row in _in_arrival_order(tables)
        if row["entity"] == entity
    }
    changes = [
        (latest[key], members(latest[key]["after_json"])) for key in sorted(latest)
    ]
    return [
        row | {name: read(after, entity, name) for name in FIELDS[entity]}
        for row, after in changes
    ]


def changes_with_lsn(tables, entity):
    return [
        change
        for change in deduplicate_changes(tables, entity)
        if change["cdc_lsn"] > 0
    ]


def column_diff(tables):
    def format_field(row, image_column, name):
        value = read(members(row[image_column]), row["entity"], name)
        value = to_price_decimal(value) if name == "total_price" else value
        return None if value is None else str(value)

    return [
        select_columns(row, "event_id", "entity", "row_key", "op")
        | {"column_name": name, "old_value": old, "new_value": new}
        for row in _deduplicate_messages(tables)
        if row["entity"] in ENTITIES
        for name in FIELDS[row["entity"]]
        if (old := format_field(row, "before_json", name))
        != (new := format_field(row, "after_json", name))
    ]


def image_chain_breaks(tables):
    rows = []
    for entity in ENTITIES:
        for key, changes in group_by_columns(
            changes_with_lsn(tables, entity), "entity", "row_key"
        ):
            for previous, current in pairwise(changes):
                prev_after, curr_before = members(previous["after_json"]), members(
                    current["before_json"]
                )
                common_fields = (
                    FIELDS[entity].keys() & prev_after.keys() & curr_before.keys()
                )
                mismatched = join_sorted_names(
                    name
                    for name in common_fields
                    if read(prev_after, entity, name) != read(curr_before, entity, name)
                )
                kind, fields = (
                    ("after_delete", None)
                    if previous["op"] == "d"
                    else ("mismatch", mismatched)
                )
                if current["op"] in ("u", "d") and (fields or kind == "after_delete"):
                    break_details = {
                        "previous_lsn": previous["cdc_lsn"],
                        "kind": kind,
                        "differing_fields": fields,
                    }
                    rows.append(
                        key
                        | select_columns(current, "cdc_lsn", "ts_ms")
                        | break_details
                    )
    return rows


def offset_gaps(tables):
    processed = [row | {"topic": row["source_topic"]} for row in tables["change_log"]]
    offset_columns = ("topic", "partition_no", "offset_no")
    processed += [
        entry
        for entry in entries(tables)
        if None not in select_columns(entry, *offset_columns).values()
    ]
    return [
        key
        | {"gap_start": low + 1, "gap_end": high - 1, "missing_offsets": high - low - 1}
        for key, group in group_by_columns(processed, "topic", "partition_no")
        for low, high in pairwise(sorted(row["offset_no"] for row in group))
        if high - low > 1
    ]


def transaction_summary(tables):
    def summarize(rows):
        lsns = [row["cdc_lsn"] for row in rows if row["cdc_lsn"] > 0]
        arrival_times = [to_epoch_ms(row["ingested_at"]) for row in rows]
        sequence_numbers = {
            as_integer(members(row["transaction_json"]).get("total_order"), 32) or 0
            for row in rows
        }
        sequence_numbers = {number for number in sequence_numbers if number > 0}
        return {
            "events": len(rows),
            "order_events": sum(row["entity"] == "orders" for row in rows),
            "inventory_events": sum(row["entity"] == "inventory" for row in rows),
            "keys_touched": len(group_by_columns(rows, "entity", "row_key")),
            "first_lsn": min(lsns, default=None),
            "last_lsn": max(lsns, default=None),
            "arrival_spread_ms": max(arrival_times) - min(arrival_times),
            "missing_changes": (
                max(sequence_numbers) - len(sequence_numbers)
                if sequence_numbers
                else None
            ),
        }

    rows = [
        row
        for row in _deduplicate_messages(tables)
        if row["tx_id"] != 0 and row["op"] != "r"
    ]
    return [key | summarize(group) for key, group in group_by_columns(rows, "tx_id")]


def replay_groups(tables):
    rows = [
        row for row in tables["change_log"] if row["tx_id"] != 0 and row["op"] != "r"
    ]
    groups = []
    for _, key_changes in group_by_columns(rows, "entity", "row_key"):
        tx_ids = {row["tx_id"] for row in key_changes}
        merged_group = tx_ids.union(*[group for group in groups if group & tx_ids])
        groups = [group for group in groups if not group & tx_ids] + [merged_group]
    labelled = [(group, min(group)) for group in groups]
    return [
        {"tx_id": tx, "group_id": group_id, "group_transactions": len(group)}
        for group, group_id in labelled
        for tx in group
    ]
