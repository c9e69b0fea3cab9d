"""Merge CDC records into a current-state table.

A change is applied if its position (``cdc_lsn``, ``ts_ms``) is at least that of the existing row.
A delete leaves a tombstone that retains its position, so a stale change can't resurrect the row.
There are two merge strategies. :func:`merge_batch` first aggregates each key's records into one, as a
bulk load does. :func:`merge_in_order` is equivalent to applying the records sequentially, so its
result doesn't depend on batch boundaries.

Both return one row for every key in either input: the new state (valid where ``has_row`` is true), the
key's change count in ``records``, and the audit columns described by :func:`merge_audit_schema`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from changelake import schemas
from changelake.functions.frames import find_first_column
from changelake.functions.sql_text import identifier, named_struct, quote, quote_all
from changelake.operators.changelog import POSITION_COLUMNS
from changelake.operators.skew import is_small
from changelake.operators.timelines import Timelines, max_before, rows_before
from changelake.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
IGNORED = "ignored"
UNTOUCHED = "untouched"
REVIVED = "revived"
STALE = "stale"
ORPHAN_DELETE = "orphan_delete"
NO_KEY = "no_key"

_CHANGE_COLUMNS = schemas.CHANGE.names
_METADATA_COLUMNS = schemas.silver(StructType()).names
_AUDIT_COLUMNS = ("action", "applied_rows", "previous", "records", "has_row")
_WORKING_COLUMNS = (
    "arrival",
    "absent",
    "is_change",
    "turn",
    "met",
    "outcome",
    "applied",
    "latest",
    "stored",
)
RESERVED_NAMES = frozenset(
    [*_METADATA_COLUMNS, *_AUDIT_COLUMNS, *_WORKING_COLUMNS, "_version"]
)


def merge_audit_schema(fields: StructType) -> StructType:
    """Return the per-key audit schema: ``action``, ``applied_rows``, and the ``previous`` row if it was replaced."""
    previous_schema = schemas.columns(fields, schemas.CHANGE, is_deleted=schemas.FLAG)
    return schemas.columns(
        action=schemas.TEXT, applied_rows=schemas.LONG, previous=previous_schema
    )


def content_columns(names: Sequence[str]) -> list[str]:
    """Return a state table's column names, excluding the sync timestamp and batch ID."""
    return [name for name in names if name not in ("last_synced_at", "last_batch_id")]


def standardize(
    records: DataFrame,
    fields: StructType,
    order_by: str | None = "change_id",
    time_column: str = "ts_ms",
) -> DataFrame:
    """Normalize flat change records from any producer to the schema that the merge functions expect.

    Legacy column names are accepted. A missing operation defaults to an update, and a missing or unparseable
    position to 0. Arrival order comes from the ``order_by`` column if present, otherwise from the row order.
    """

    def position_sql(*names: str) -> str:
        name = find_first_column(records, *names)
        if name is None:
            return "0L"
        is_string = records.schema[name].dataType == StringType()
        numeric_sql = (
            f"try_cast({identifier(name)} AS decimal(38, 9))"
            if is_string
            else identifier(name)
        )
        return f"coalesce(try_cast({numeric_sql} AS bigint), 0)"

    column_types = {
        identifier(field.name): field.dataType
        for field in fields
        if field.name in records.columns
    }
    return records.selectExpr(
        *[
            f"cast({name} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in column_types.items()
        ],
        f"coalesce({find_first_column(records, 'op', '_cdc_op') or 'NULL'}, 'u') AS op",
        f"{position_sql('_lsn', 'cdc_lsn')} AS cdc_lsn",
        f"{position_sql(time_column, '_cdc_ts_ms')} AS ts_ms",
        f"{identifier(order_by) if order_by in records.columns else 'monotonically_increasing_id()'} AS arrival",
    )


def _provided_value_columns(
    stored: DataFrame, changes: DataFrame, key: str
) -> list[str]:
    """Return the non-key, non-metadata columns of ``stored`` that are also present in ``changes``."""
    return [
        name
        for name in stored.columns
        if name in changes.columns and name not in (key, *_METADATA_COLUMNS)
    ]


def _struct(names: Sequence[str]) -> str:
    return f"struct({', '.join(map(identifier, names))})"


def merge_batch(
    stored: DataFrame,
    changes: DataFrame,
    key: str,
    whole_rows: bool = False,
    keep_orphan_deletes: bool = False,
) -> DataFrame:
    """Aggregate each key's changes in position order and merge the result into ``stored``.

    Each column takes its last non-null value, or the latest record's value if ``whole_rows`` is set. Columns
    missing from ``changes`` keep their stored values. A delete of an unknown key is dropped, unless
    ``keep_orphan_deletes`` stores it as a tombstone so that a late-arriving insert can't create the row.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = _provided_value_columns(stored, changes, key)
    sort_key = _struct([*POSITION_COLUMNS, "arrival"])
    if whole_rows:
        agg_exprs = {
            "latest": f"max_by({_struct([*_CHANGE_COLUMNS, *value_columns])}, {sort_key})"
        }
        value_exprs = {name: f"latest.{identifier(name)}" for name in value_columns}
    else:
        agg_exprs = {"latest": f"max({_struct([*POSITION_COLUMNS, 'arrival', 'op'])})"}
        value_exprs = {
            name: f"_value_{index}" for index, name in enumerate(value_columns)
        }
        for name, alias in value_exprs.items():
            agg_exprs[alias] = (
                f"max_by({identifier(name)}, if({identifier(name)} IS NULL, NULL, {sort_key}))"
            )
    applies = f"""records IS NOT NULL AND {identifier(key)} IS NOT NULL AND CASE
        WHEN stored IS NULL THEN latest.op != 'd' OR {keep_orphan_deletes}
        ELSE (latest.cdc_lsn, latest.ts_ms) >= (stored.cdc_lsn, stored.ts_ms) END"""
    joined = _aggregate_and_join_state(stored, changes, key, agg_exprs).selectExpr(
        "*", f"bigint({applies}) AS applied_rows"
    )
    return _new_state(joined, stored, key, value_exprs)


def replay(
    stored: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Determine the outcome of each change when applied sequentially in ``arrival`` order.

    Adds ``outcome``, the ``applied`` flag, ``turn`` (the sequence number within the key) and ``met``: the
    position, ``is_deleted`` flag and ``carry`` columns of the existing row at that point, or null if there is none.

    No iteration is needed. Once a key has a row, a change applies unless an earlier one has a higher position,
    so the existing row is a running maximum. For a large table, only the affected keys are sorted.
    """
    rows = changes.selectExpr("*", "true AS is_change", "op = 'd' AS is_deleted")
    if stored is not None:
        state_columns = map(identifier, [*keys, *POSITION_COLUMNS, *carry])
        initial_state = stored.selectExpr(
            *state_columns, "false AS is_change", "is_deleted IS TRUE AS is_deleted"
        )
        if not is_small(stored):
            # Materialize so that the join isn't recomputed on each pass of hot key detection.
            initial_state = materialize(
                initial_state.join(
                    changes.select(*keys).distinct(), list(keys), "left_semi"
                )
            )
        rows = rows.unionByName(initial_state, allowMissingColumns=True)
    creates_row = "NOT (is_change AND is_deleted)"
    state_struct = _struct([*POSITION_COLUMNS, "turn", "is_deleted", *carry])
    timelines = (
        Timelines.of(rows, keys, ["is_change", "arrival"])
        .scan(turn=rows_before(), has_row=max_before(creates_row))
        .scan(met=max_before(f"if({creates_row} OR has_row, {state_struct}, NULL)"))
    )
    has_key = " AND ".join(f"{identifier(name)} IS NOT NULL" for name in keys)
    outcome = f"""CASE
        WHEN NOT ({has_key}) THEN '{NO_KEY}'
        WHEN met IS NULL THEN if(op = 'd', '{ORPHAN_DELETE}', '{INSERTED}')
        WHEN (cdc_lsn, ts_ms) < (met.cdc_lsn, met.ts_ms) THEN '{STALE}'
        WHEN op = 'd' THEN '{DELETED}'
        ELSE if(met.is_deleted, '{REVIVED}', '{UPDATED}') END"""
    classified = timelines.rows.where("is_change").selectExpr(
        *map(identifier, changes.columns),
        "turn",
        f"if({has_key}, met, NULL) AS met",
        f"{outcome} AS outcome",
    )
    return classified.selectExpr(
        "*",
        f"outcome IN ({quote_all([INSERTED, UPDATED, DELETED, REVIVED])}) AS applied",
    )


def merge_in_order(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge changes as if they were applied sequentially in ``arrival`` order.

    An applied change overwrites every column it provides, including with nulls, except those listed in its
    optional ``absent`` array.
    """
    return merge_replayed(stored, replay(stored, changes, [key]), key)


def merge_replayed(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge changes already classified by :func:`replay`. This is the second step of :func:`merge_in_order`."""

    def last_applied_sql(names: Sequence[str], condition: str = "true") -> str:
        return f"max_by({_struct(names)}, if(applied AND {condition}, turn, NULL))"

    value_columns = _provided_value_columns(stored, changes, key)
    if "absent" in changes.columns:
        agg_exprs = {"latest": last_applied_sql(_CHANGE_COLUMNS)}
        value_exprs = {}
        for index, name in enumerate(value_columns):
            # Wrap each value in a struct to distinguish "set to null" from "never set".
            alias = f"_value_{index}"
            column = identifier(name)
            agg_exprs[alias] = last_applied_sql(
                [name], f"NOT array_contains(absent, {quote(name)})"
            )
            value_exprs[name] = (
                f"if({alias} IS NULL, stored.{column}, {alias}.{column})"
            )
    else:
        agg_exprs = {"latest": last_applied_sql([*_CHANGE_COLUMNS, *value_columns])}
        value_exprs = {name: f"latest.{identifier(name)}" for name in value_columns}
    agg_exprs["applied_rows"] = "count_if(applied)"
    return _new_state(
        _aggregate_and_join_state(stored, changes, key, agg_exprs),
        stored,
        key,
        value_exprs,
    )


def _aggregate_and_join_state(
    stored: DataFrame, changes: DataFrame, key: str, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate changes by key and full outer join them to ``stored``. With one row per key, the join has no skew."""
    aggregates = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"records": "count(*)", **agg_exprs}.items()
    ]
    changes_by_key = changes.groupBy(key).agg(*aggregates)
    return stored.selectExpr(identifier(key), "struct(*) AS stored").join(
        changes_by_key, key, "full_outer"
    )


def _new_state(
    joined: DataFrame, stored: DataFrame, key: str, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Build each key's row from ``value_exprs`` and the ``latest`` change, or keep the stored row if none applied."""
    old = {name: f"stored.{identifier(name)}" for name in stored.columns} | {
        "is_deleted": "stored.is_deleted IS TRUE"
    }
    new = {
        **value_exprs,
        **{name: f"latest.{name}" for name in _CHANGE_COLUMNS},
        "is_deleted": "latest.op = 'd'",
        "last_synced_at": "current_timestamp()",
    }
    row_exprs = {
        name: f"if(applied_rows > 0, {new.get(name, old_expr)}, {old_expr})"
        for name, old_expr in old.items()
    }
    row_exprs[key] = identifier(key)
    previous_exprs = {name: old[name] for name in content_columns(stored.columns)}
    action = f"""CASE
        WHEN records IS NULL THEN '{UNTOUCHED}'
        WHEN applied_rows = 0 THEN '{IGNORED}'
        WHEN stored IS NULL THEN '{INSERTED}'
        ELSE if(latest.op = 'd', '{DELETED}', '{UPDATED}') END"""
    return joined.selectExpr(
        *[f"{expr} AS {identifier(name)}" for name, expr in row_exprs.items()],
        f"{action} AS action",
        "coalesce(applied_rows, 0) AS applied_rows",
        f"if(applied_rows > 0 AND stored IS NOT NULL, {named_struct(previous_exprs)}, NULL) AS previous",
        "coalesce(records, 0) AS records",
        "stored IS NOT NULL OR applied_rows > 0 AS has_row",
    )


def drop_audit_columns(merged: DataFrame) -> DataFrame:
    """Return the state table from a merge result, dropping the audit columns and keys without a row."""
    return merged.where("has_row").drop(*_AUDIT_COLUMNS)
