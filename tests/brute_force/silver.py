"""Reference implementations of the Silver merges, with each table modeled as a dict of rows by primary key."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from decimal import Decimal

from tests.brute_force.messages import present_values
from tests.brute_force.reports import live
from tests.brute_force.values import (
    ALL_VALUES,
    ENTITIES,
    FIELDS,
    KEYS,
    to_price_decimal,
    group_by_columns,
    join_sorted_names,
    members,
    to_epoch_ms,
    select_columns,
    position,
)

CHANGE = ("op", "cdc_lsn", "ts_ms")
APPLIED_OUTCOMES = ("inserted", "updated", "deleted", "revived")
TABLE_PREFIXES = {"orders": "order", "inventory": "inventory"}


def stored(tables, entity):
    rows = tables[f"{TABLE_PREFIXES[entity]}_state"]
    columns = [*FIELDS[entity], *CHANGE]
    return {
        row[KEYS[entity]]: select_columns(row, *columns)
        | {"is_deleted": bool(row["is_deleted"])}
        for row in rows
    }


def records(tables, entity):
    rows = sorted(
        tables[f"{TABLE_PREFIXES[entity]}_changes"], key=lambda row: row["change_id"]
    )
    defaults = {"op": "u", "cdc_lsn": 0, "ts_ms": 0}
    return [
        row | {name: value for name, value in defaults.items() if row[name] is None}
        for row in rows
    ]


def apply(table, key, change, values):
    """Apply one change to ``table`` in place and return its outcome and the previously stored row, if any."""
    existing_row = table.get(key)
    if key is None:
        return "no_key", None
    if existing_row is None and change["op"] == "d":
        return "orphan_delete", None
    if existing_row and position(change) < position(existing_row):
        return "stale", existing_row
    table[key] = (
        (existing_row or {})
        | values
        | select_columns(change, *CHANGE)
        | {"is_deleted": change["op"] == "d"}
    )
    if existing_row is None:
        return "inserted", None
    return (
        "deleted"
        if change["op"] == "d"
        else "revived" if existing_row["is_deleted"] else "updated"
    ), existing_row


def apply_each(table, changes, entity):
    return [
        (
            change,
            *apply(
                table,
                change[KEYS[entity]],
                change,
                select_columns(change, *FIELDS[entity]),
            ),
        )
        for change in changes
    ]


def merge_batch(table, changes, entity):
    """Compact each key's changes to the latest non-null values, apply them and return the action per key."""
    compacted = {}
    for change in sorted(
        changes, key=lambda change: (*position(change), change["change_id"])
    ):
        non_null_values = {
            name: value for name, value in change.items() if value is not None
        }
        compacted[change[KEYS[entity]]] = (
            compacted.get(change[KEYS[entity]], change) | non_null_values
        )
    action_by_outcome = {"revived": "updated", "stale": "ignored"}
    results = apply_each(table, compacted.values(), entity)
    return {
        change[KEYS[entity]]: action_by_outcome.get(outcome, outcome)
        for change, outcome, _ in results
    }


def merge_batches(table, changes, entity):
    """Merge batches into ``table`` in order and return each one's ID, size, actions and before/after snapshots."""
    merges = []
    for key, batch in sorted(
        group_by_columns(changes, "batch_id"), key=lambda pair: pair[0]["batch_id"]
    ):
        before = dict(table)
        actions = merge_batch(table, batch, entity)
        merges.append(
            key
            | {
                "records": len(batch),
                "actions": actions,
                "before": before,
                "after": dict(table),
            }
        )
    return merges


def silver_merge_inventory(tables):
    table = stored(tables, "inventory")
    merges = merge_batches(table, records(tables, "inventory"), "inventory")
    last_batch_by_key = {
        key: merge["batch_id"]
        for merge in merges
        for key, action in merge["actions"].items()
        if action in APPLIED_OUTCOMES
    }
    return [
        row | {"last_batch_id": last_batch_by_key.get(key)}
        for key, row in table.items()
    ]


def silver_merge_metrics(tables):
    rows = []
    for version, merge in enumerate(
        merge_batches(stored(tables, "orders"), records(tables, "orders"), "orders"), 1
    ):
        actions = list(merge["actions"].values())
        counts = {
            action: actions.count(action)
            for action in ("inserted", "updated", "deleted")
        }
        live_rows = len(live(merge["after"].values()))
        rows.append(
            select_columns(merge, "batch_id", "records")
            | {
                "version": version,
                **counts,
                "ignored": merge["records"] - sum(counts.values()),
            }
            | {"live_rows": live_rows, "tombstones": len(merge["after"]) - live_rows}
        )
    return rows


def silver_time_travel(tables):
    merges = merge_batches(
        stored(tables, "orders"), records(tables, "orders"), "orders"
    )[:3]
    table = merges[-1]["after"] if merges else stored(tables, "orders")
    return [row | {"version": len(merges)} for row in table.values()]


def silver_change_feed(tables):
    value_columns = list(FIELDS["inventory"])[1:]
    merges = merge_batches(
        stored(tables, "inventory"), records(tables, "inventory"), "inventory"
    )
    rows = []
    for version, merge in enumerate(merges, 1):
        old = {
            row["sku"]: select_columns(row, *value_columns)
            for row in live(merge["before"].values())
        }
        new = {
            row["sku"]: select_columns(row, *value_columns)
            for row in live(merge["after"].values())
        }
        rows += [
            {"version": version, "sku": sku}
            | {
                "change_type": (
                    "insert" if sku not in old else "update" if sku in new else "delete"
                )
            }
            | select_columns(new.get(sku, {}), *value_columns)
            | {f"old_{name}": old.get(sku, {}).get(name) for name in value_columns}
            for sku in old | new
            if old.get(sku) != new.get(sku)
        ]
    return rows


def revenue_incremental_refresh(tables):
    def aggregate_orders(table):
        return {
            tuple(key.values()): (
                len(group),
                sum(order["quantity"] or 0 for order in group),
                sum(
                    to_price_decimal(order["total_price"]) or Decimal(0)
                    for order in group
                ),
            )
            for key, group in group_by_columns(
                live(table.values()), "customer_id", "status"
            )
        }

    columns = [
        "batch_id",
        "customer_id",
        "status",
        "total_orders",
        "total_units_ordered",
        "total_revenue_eur",
    ]
    columns += ["orders_delta", "units_delta", "revenue_delta_eur"]
    rows = []
    for merge in merge_batches(
        stored(tables, "orders"), records(tables, "orders"), "orders"
    ):
        before = aggregate_orders(merge["before"])
        after = aggregate_orders(merge["after"])
        for group_key in before | after:
            old, new = before.get(group_key, (0, 0, 0)), after.get(group_key, (0, 0, 0))
            if old != new:
                rows.append(
                    dict(
                        zip(
                            columns,
                            [
                                merge["batch_id"],
                                *group_key,
                                *new,
                                *[b - a for a, b in zip(old, new)],
                            ],
                        )
                    )
                )
    return rows


def event_merge_outcomes(tables):
    return [
        select_columns(change, "change_id", "sku")
        | {
            "stored_lsn": existing_row and existing_row["cdc_lsn"],
            "stored_ts_ms": existing_row and existing_row["ts_ms"],
            "outcome": outcome,
        }
        for change, outcome, existing_row in apply_each(
            stored(tables, "inventory"), records(tables, "inventory"), "inventory"
        )
    ]


def ordering_case_counts(tables):
    def compare(incoming, existing):
        return (
            "same"
            if incoming == existing
            else "lower" if incoming < existing else "higher"
        )

    cases = [
        {
            "entity": entity,
            "lsn_relation": compare(change["cdc_lsn"], existing_row["cdc_lsn"]),
            "ts_relation": compare(change["ts_ms"], existing_row["ts_ms"]),
            "met_tombstone": existing_row["is_deleted"],
            "applied": outcome in APPLIED_OUTCOMES,
        }
        for entity in ENTITIES
        for change, outcome, existing_row in apply_each(
            stored(tables, entity), records(tables, entity), entity
        )
        if existing_row
    ]
    columns = ["entity", "lsn_relation", "ts_relation", "met_tombstone", "applied"]
    return [
        key | {"records": len(group)}
        for key, group in group_by_columns(cases, *columns)
    ]


def replay_idempotence_check(tables):
    first_pass = stored(tables, "orders")
    changes = records(tables, "orders")
    apply_each(first_pass, changes, "orders")
    second_pass = dict(first_pass)
    apply_each(second_pass, changes, "orders")

    def get_change_metadata(row, prefix):
        return {
            f"{prefix}_op": row["op"],
            f"{prefix}_lsn": row["cdc_lsn"],
            f"{prefix}_ts_ms": row["ts_ms"],
        }

    return [
        {"order_id": key, "unchanged": row == second_pass[key]}
        | get_change_metadata(row, "first")
        | get_change_metadata(second_pass[key], "second")
        for key, row in first_pass.items()
    ]


def _state_name(row):
    return "absent" if row is None else "tombstone" if row["is_deleted"] else "live"


def batch_event_divergence(tables):
    batch_table = stored(tables, "orders")
    event_table = stored(tables, "orders")
    changes = records(tables, "orders")
    merge_batch(batch_table, changes, "orders")
    apply_each(event_table, changes, "orders")
    rows = []
    for key in batch_table | event_table:
        batch_row, event_row = batch_table.get(key), event_table.get(key)
        columns = [*FIELDS["orders"], *CHANGE] if batch_row and event_row else []
        differing_columns = join_sorted_names(
            name for name in columns if repr(batch_row[name]) != repr(event_row[name])
        )
        states = {
            "batch_state": _state_name(batch_row),
            "event_state": _state_name(event_row),
        }
        if differing_columns or _state_name(batch_row) != _state_name(event_row):
            rows.append(
                {"order_id": key, **states, "differing_columns": differing_columns}
            )
    return rows


def _apply_log(silver, change_log, order=("ingested_at", "event_id")):
    """Apply a changelog to a dict of tables keyed by entity.

    Return the processed log rows, each with its ``outcome`` and the previously stored row under ``met``.
    """
    results = []
    for row in sorted(change_log, key=lambda row: [row[name] for name in order]):
        if row["entity"] in silver:
            image = (row["op"] == "d" and members(row["before_json"])) or members(
                row["after_json"]
            )
            outcome, existing_row = apply(
                silver[row["entity"]],
                row["row_key"],
                row,
                present_values(image, row["entity"]),
            )
            results.append(row | {"outcome": outcome, "met": existing_row})
    return results


def flatten_silver_tables(silver):
    return [
        {"entity": entity, "row_key": key}
        | select_columns(row, *ALL_VALUES, *CHANGE, "is_deleted")
        for entity, table in silver.items()
        for key, row in table.items()
    ]


def silver_rebuild(tables):
    silver = {entity: {} for entity in ENTITIES}
    _apply_log(silver, tables["change_log"])
    return flatten_silver_tables(silver)


def silver_as_of_position(tables):
    change_log = [row for row in tables["change_log"] if row["entity"] in ENTITIES]
    order_inserts = [
        row for row in change_log if (row["entity"], row["op"]) == ("orders", "c")
    ]
    as_of_lsn = max(
        (
            row["cdc_lsn"]
            for row in order_inserts
            if row["ingested_at"] < datetime(2025, 3, 31, tzinfo=UTC)
        ),
        default=0,
    )
    max_lsn_by_tx = {
        key["tx_id"]: max(row["cdc_lsn"] for row in group)
        for key, group in group_by_columns(change_log, "tx_id")
    }
    committed = [
        row
        for row in change_log
        if 0
        < (max_lsn_by_tx[row["tx_id"]] if row["tx_id"] else row["cdc_lsn"])
        <= as_of_lsn
    ]
    silver = {entity: {} for entity in ENTITIES}
    _apply_log(silver, committed, order=("cdc_lsn", "ts_ms", "ingested_at", "event_id"))
    return [row | {"as_of_lsn": as_of_lsn} for row in flatten_silver_tables(silver)]


def tombstone_expiry(tables):
    rows = []
    retention_cutoff = datetime(2025, 2, 24, tzinfo=UTC)
    for entity in ENTITIES:
        state, changes = tables[f"{TABLE_PREFIXES[entity]}_state"], records(
            tables, entity
        )
        expired = {
            row[KEYS[entity]]: row
            for row in state
            if row["is_deleted"] and row["last_synced_at"] < retention_cutoff
        }
        full_table = stored(tables, entity)
        pruned_table = {
            key: row for key, row in full_table.items() if key not in expired
        }
        result_pairs = zip(
            apply_each(full_table, changes, entity),
            apply_each(pruned_table, changes, entity),
        )
        resurrecting_changes = [
            change
            for (change, full_outcome, _), (_, pruned_outcome, _) in result_pairs
            if full_outcome == "stale" and pruned_outcome in ("inserted", "revived")
        ]
        rows += [
            {"entity": entity, "row_key": key, "change_id": change_id}
            | {
                "tombstone_lsn": tombstone["cdc_lsn"],
                "tombstone_ts_ms": tombstone["ts_ms"],
            }
            | {
                "state_if_kept": _state_name(full_table[key]),
                "state_if_dropped": _state_name(pruned_table.get(key)),
            }
            for key, tombstone in expired.items()
            for change_id in [
                change["change_id"]
                for change in resurrecting_changes
                if change[KEYS[entity]] == key
            ]
            or [None]
        ]
    return rows


def silver_catch_up(tables):
    silver = {entity: stored(tables, entity) for entity in ENTITIES}
    applied_changes = [
        result
        for result in _apply_log(silver, tables["change_log"])
        if result["outcome"] in APPLIED_OUTCOMES
    ]
    applied_counts = {
        tuple(key.values()): len(group)
        for key, group in group_by_columns(applied_changes, "entity", "row_key")
    }
    return [
        row | {"applied_rows": applied_counts.get((row["entity"], row["row_key"]), 0)}
        for row in flatten_silver_tables(silver)
    ]


def tombstone_audit(tables):
    silver = {entity: {} for entity in ENTITIES}
    rows = []
    for key, results in group_by_columns(
        _apply_log(silver, tables["change_log"]), "entity", "row_key"
    ):
        events = [
            (result["op"] == "d", result["outcome"], _state_name(result["met"]))
            for result in results
        ]
        counts = {
            "orphan_deletes": events.count((True, "orphan_delete", "absent")),
            "deletions": events.count((True, "deleted", "live")),
            "stale_deletes": events.count((True, "stale", "live"))
            + events.count((True, "stale", "tombstone")),
            "blocked_changes": events.count((False, "stale", "tombstone")),
            "revivals": events.count((False, "revived", "tombstone")),
        }
        if any(result["op"] == "d" for result in results):
            rows.append(
                key
                | counts
                | {
                    "final_state": _state_name(
                        silver[key["entity"]].get(key["row_key"])
                    )
                }
            )
    return rows


def stale_change_delays(tables):
    def percentile(delays, quantile):
        rank = Decimal(quantile) * (len(delays) - 1)
        lower = delays[math.floor(rank)]
        upper = delays[math.ceil(rank)]
        return float(lower + (upper - lower) * (rank % 1))

    last_applied_ms, stale_changes = {}, []
    for result in _apply_log({entity: {} for entity in ENTITIES}, tables["change_log"]):
        key = (result["entity"], result["row_key"])
        ingested_ms = to_epoch_ms(result["ingested_at"])
        if result["outcome"] in APPLIED_OUTCOMES:
            last_applied_ms[key] = ingested_ms
        elif result["outcome"] == "stale":
            stale_changes.append(
                result
                | {
                    "met_tombstone": result["met"]["is_deleted"],
                    "delay": ingested_ms - last_applied_ms[key],
                }
            )
    rows = []
    for key, group in group_by_columns(stale_changes, "entity", "met_tombstone"):
        delays = sorted(result["delay"] for result in group)
        delay_stats = {
            "p50_ms": percentile(delays, "0.5"),
            "p99_ms": percentile(delays, "0.99"),
            "max_ms": delays[-1],
        }
        rows.append(key | {"stale_changes": len(delays)} | delay_stats)
    return rows
