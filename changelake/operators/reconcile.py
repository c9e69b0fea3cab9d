"""Reconcile Silver against the source database, its constraints and the changelog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.entities import ORDERS, Entity
from changelake.functions import json_values as js
from changelake.functions.columns import diff_field_names, round_price, is_live
from changelake.functions.frames import filter_without_pushdown
from changelake.functions.sql_text import identifier
from changelake.operators.changelog import POSITION_COLUMNS, filter_by_entities
from changelake.operators.envelopes import envelope_field_sql, parse_messages
from changelake.operators.skew import lookup_join

PROBE_TIMEOUT_MS = 30_000


def _compared_columns(entity: Entity) -> list[str]:
    """Return the value columns except time fields, which are timestamps in the source but raw text in Silver."""
    return [field.name for field in entity.value_fields if field.kind != "time"]


def _join_source_and_silver(
    source: DataFrame, state: DataFrame, entity: Entity
) -> DataFrame:
    """Full outer join the source and live Silver rows on the entity key.

    The compared columns are packed into ``source`` and ``silver`` structs, each null if that side has no live row.
    """

    def normalize_column(name: str) -> Column:
        return (
            round_price(name).alias(name)
            if entity.field(name).kind == "number"
            else F.col(name)
        )

    values = F.struct(*map(normalize_column, _compared_columns(entity)))
    silver = state.where(is_live()).select(entity.key, values.alias("silver"))
    return source.select(entity.key, values.alias("source")).join(
        silver, entity.key, "full_outer"
    )


def compare_with_source(
    source: DataFrame, state: DataFrame, entity: Entity
) -> DataFrame:
    """Compare live Silver rows with the source, rounding prices to cents.

    Each key gets a ``verdict``: match, differs, missing (from Silver) or extra (in Silver).
    """
    return _join_source_and_silver(source, state, entity).select(
        entity.key, *_comparison_result_columns("source", _compared_columns(entity))
    )


def compare_with_rebuild(
    rebuilt: DataFrame, state: DataFrame, entity: Entity
) -> DataFrame:
    """Return a ``verdict`` per key: match, differs, missing (from ``state``) or extra (in ``state``).

    Tombstones are included. All fields, including the last applied change's op and position, must match exactly.
    """
    compared_columns = [*entity.value_names, "op", *POSITION_COLUMNS]

    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(
            *map(identifier, compared_columns), (~is_live()).alias("is_deleted")
        )
        return df.select(
            F.col(identifier(entity.key)).cast("string").alias("row_key"),
            row.alias(name),
        )

    joined = to_keyed_struct(rebuilt, "rebuilt").join(
        to_keyed_struct(state, "silver"), "row_key", "full_outer"
    )
    return joined.select(
        F.lit(entity.name).alias("entity"),
        "row_key",
        *_comparison_result_columns("rebuilt", [*compared_columns, "is_deleted"]),
    )


def _comparison_result_columns(expected: str, columns: list[str]) -> list[Column]:
    """Build ``verdict`` and ``differing_columns`` by comparing the ``silver`` struct with the ``expected`` struct."""
    verdict = f"""CASE
        WHEN silver IS NULL THEN 'missing'
        WHEN {expected} IS NULL THEN 'extra'
        ELSE if({expected} = silver, 'match', 'differs') END"""
    return [
        F.expr(verdict).alias("verdict"),
        diff_field_names(expected, "silver", columns).alias("differing_columns"),
    ]


def find_missing_keys(source: DataFrame, state: DataFrame, entity: Entity) -> DataFrame:
    """Return source keys with no live Silver row, and whether each never arrived or was tombstoned."""
    silver_keys = state.select(entity.key, "cdc_lsn", is_live().alias("is_live"))
    return (
        source.select(entity.key)
        .join(silver_keys, entity.key, "left")
        .where("is_live IS NOT TRUE")
        .selectExpr(
            f"'{entity.name}' AS entity",
            f"{identifier(entity.key)} AS row_key",
            "if(is_live IS NULL, 'never_arrived', 'tombstoned') AS cause",
            "cdc_lsn AS tombstone_lsn",
        )
    )


def build_repair_records(
    source: DataFrame, state: DataFrame, entity: Entity
) -> DataFrame:
    """Build the change records that sync live Silver with the source, using an LSN higher than any in ``state``."""
    next_lsn = state.selectExpr("coalesce(max(cdc_lsn), 0) + 1").scalar()
    op = "CASE WHEN silver IS NULL THEN 'c' WHEN source IS NULL THEN 'd' ELSE 'u' END"
    return (
        _join_source_and_silver(source, state, entity)
        .where("NOT source <=> silver")
        .withColumn("wanted", F.coalesce("source", "silver"))
        .select(
            entity.key, F.expr(op).alias("op"), "wanted.*", next_lsn.alias("cdc_lsn")
        )
    )


def _violation_predicates(entity: Entity) -> dict[str, str]:
    """Map each rule name to a SQL predicate that is true for rows violating it."""
    predicates = {}
    for field in entity.fields:
        column = identifier(field.name)
        if not field.nullable:
            predicates[f"not_null_{field.name}"] = f"{column} IS NULL"
        limits = {"<=": field.above, "<": field.at_least}
        if out_of_range := [
            f"{column} {operator} {limit}"
            for operator, limit in limits.items()
            if limit is not None
        ]:
            predicates[f"range_{field.name}"] = " OR ".join(out_of_range)
    return predicates


def count_constraint_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Count the rows violating each not-null, range and unique key constraint. Nulls only violate not-null."""
    predicates = _violation_predicates(entity)
    by_key = df.groupBy(entity.key).agg(
        F.expr("count(*) AS copies"),
        *[F.expr(f"count_if({sql}) AS {rule}") for rule, sql in predicates.items()],
    )
    duplicate_count = (
        f"if(copies > 1 AND {identifier(entity.key)} IS NOT NULL, copies, 0)"
    )
    sums = {
        "rows_checked": "copies",
        **{rule: rule for rule in predicates},
        "unique_key": duplicate_count,
    }
    totals = by_key.selectExpr(
        *[f"coalesce(sum({value}), 0) AS {name}" for name, value in sums.items()]
    )
    return totals.unpivot("rows_checked", None, "rule", "violations").select(
        "rule", "rows_checked", "violations"
    )


def compute_changelog_lag(
    changelog: DataFrame, state: DataFrame, entity: Entity
) -> DataFrame:
    """Return one row with the state's lag behind its changelog, in WAL bytes and in keys with pending changes."""
    changes = filter_by_entities(changelog, entity).select(
        "row_key", "op", *POSITION_COLUMNS, "ingested_at"
    )
    stored = state.selectExpr(
        f"string({identifier(entity.key)}) AS row_key",
        "struct(cdc_lsn, ts_ms) AS stored",
    )
    is_pending = "if(stored IS NULL, op != 'd', struct(cdc_lsn, ts_ms) > stored)"
    by_key = (
        lookup_join(changes, stored, ["row_key"])
        .groupBy("row_key")
        .agg(
            F.expr("max(cdc_lsn) AS head_lsn"),
            F.expr(f"min(ingested_at) FILTER (WHERE {is_pending}) AS pending_since"),
        )
    )
    combined = by_key.unionByName(
        state.selectExpr("cdc_lsn AS applied_lsn", "true AS is_stored"),
        allowMissingColumns=True,
    )
    head = "max(head_lsn) FILTER (WHERE head_lsn > 0)"
    applied = "max(applied_lsn) FILTER (WHERE applied_lsn > 0)"
    return combined.selectExpr(
        f"'{entity.name}' AS entity",
        "count(is_stored) > 0 AS silver_exists",
        f"{head} AS head_lsn",
        f"{applied} AS applied_lsn",
        f"{head} - {applied} AS lag_bytes",
        "count(pending_since) AS pending_keys",
        "min(pending_since) AS oldest_pending_at",
    )


def _first_messages(changelog: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the earliest stored message, accepted or quarantined, for each order ID found in an ``after`` image."""
    # Accepted inserts and updates are already keyed by their after image, so only deletes need parsing.
    accepted = js.with_json_struct(
        changelog, "after", "if(op = 'd', after_json, NULL)", [ORDERS.key]
    ).selectExpr(
        f"if(op = 'd', {js.string('after.order_id')}, row_key) AS order_id",
        "struct(ingested_at AS broker_ts, partition_no, offset_no, event_id, true AS accepted) AS message",
    )
    rejected = parse_messages(
        quarantine.withColumnRenamed("raw_payload", "msg_value")
    ).selectExpr(
        f"{js.string(envelope_field_sql('.after.order_id'))} AS order_id",
        """struct(quarantined_at AS broker_ts, partition AS partition_no, offset AS offset_no, event_id,
                  false AS accepted) AS message""",
    )
    messages = filter_without_pushdown(
        accepted.unionByName(rejected), "order_id IS NOT NULL"
    )
    return messages.groupBy("order_id").agg(F.min("message").alias("message"))


def verify_probes(
    probes: DataFrame,
    changelog: DataFrame,
    quarantine: DataFrame,
    live_orders: DataFrame,
    timeout_ms: int = PROBE_TIMEOUT_MS,
) -> DataFrame:
    """Trace probe inserts recorded at the source through the stored messages of the orders topic into Silver."""
    stored = F.struct(
        "customer_id", "quantity", round_price("total_price").alias("total_price")
    ).alias("stored")
    traces = _first_messages(changelog, quarantine).join(
        live_orders.select(ORDERS.key, stored), ORDERS.key, "left"
    )
    delay = "unix_millis(message.broker_ts) - unix_millis(committed_at)"
    verdict = f"""CASE
        WHEN message IS NULL THEN 'NOT_RECEIVED'
        WHEN {delay} > {timeout_ms} THEN 'TIMED_OUT'
        WHEN NOT message.accepted THEN 'QUARANTINED'
        WHEN stored IS NULL THEN 'NOT_IN_SILVER'
        WHEN stored != struct(customer_id, quantity, total_price) THEN 'DIFFERS'
        ELSE 'VERIFIED' END"""
    return lookup_join(probes, traces, [ORDERS.key]).selectExpr(
        "probe_id",
        "order_id",
        "message.event_id",
        f"{delay} AS delay_ms",
        f"{verdict} AS verdict",
    )
