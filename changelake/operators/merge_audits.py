"""Merge audits: analyze arrival order and check whether redelivery or batching changes the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.columns import diff_field_names
from changelake.functions.frames import union_all
from changelake.functions.sql_text import quote_all
from changelake.operators import merge
from changelake.operators.changelog import LOG_ARRIVAL_COLUMNS, POSITION_COLUMNS
from changelake.operators.percentiles import exact_percentiles
from changelake.operators.skew import lookup_join
from changelake.operators.timelines import Timelines, rows_before
from changelake.scratch import materialize


def count_ordering_cases(replayed: DataFrame) -> DataFrame:
    """Count replayed changes by how their LSN and timestamp compare with those of the existing row."""

    def compare_to_existing(name: str) -> Column:
        return F.expr(
            f"if({name} = met.{name}, 'same', if({name} < met.{name}, 'lower', 'higher'))"
        )

    return (
        replayed.where("met IS NOT NULL")
        .groupBy(
            compare_to_existing("cdc_lsn").alias("lsn_relation"),
            compare_to_existing("ts_ms").alias("ts_relation"),
            F.col("met.is_deleted").alias("met_tombstone"),
        )
        .agg(F.count("*").alias("records"), F.bool_and("applied").alias("applied"))
    )


def check_idempotency(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge ``changes`` twice and report each key's last change after each merge, and whether its row is unchanged."""
    merged_once = materialize(
        merge.drop_audit_columns(merge.merge_in_order(stored, changes, key))
    )
    merged_twice = merge.merge_in_order(merged_once, changes, key).where("has_row")
    row_struct = F.struct(merge.content_columns(stored.columns))
    compared = merged_twice.select(
        key,
        F.coalesce("previous", row_struct).alias("first"),
        row_struct.alias("second"),
    )
    last_change_exprs = [
        f"{delivery}.{column} AS {delivery}_{suffix}"
        for delivery in ("first", "second")
        for column, suffix in (("op", "op"), ("cdc_lsn", "lsn"), ("ts_ms", "ts_ms"))
    ]
    return compared.selectExpr(key, *last_change_exprs, "first <=> second AS unchanged")


def find_batch_divergence(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Find the keys for which batch and sequential merges of ``changes`` produce different rows."""
    columns = merge.content_columns(stored.columns)

    def select_affected_rows(merged: DataFrame, alias: str) -> DataFrame:
        return merged.where("has_row AND records > 0").select(
            key, F.struct(columns).alias(alias)
        )

    batch_result = select_affected_rows(
        merge.merge_batch(stored, changes, key), "batch"
    )
    sequential_result = select_affected_rows(
        merge.merge_in_order(stored, changes, key), "event"
    )
    value_columns = [name for name in columns if name != "is_deleted"]
    compared = batch_result.join(sequential_result, key, "full_outer").select(
        key,
        _state_name("batch.is_deleted").alias("batch_state"),
        _state_name("event.is_deleted").alias("event_state"),
        diff_field_names("batch", "event", value_columns).alias("differing_columns"),
    )
    return compared.where("batch_state != event_state OR differing_columns IS NOT NULL")


def _state_name(is_deleted: str) -> Column:
    return F.expr(
        f"CASE {is_deleted} WHEN true THEN 'tombstone' WHEN false THEN 'live' ELSE 'absent' END"
    )


def _replayed_log(log: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Replay a changelog against empty tables and return each change's outcome; see :func:`merge.replay`."""
    keys = ["entity", "row_key"]
    changes = log.select(
        *keys,
        "op",
        *POSITION_COLUMNS,
        *carry,
        F.struct(*LOG_ARRIVAL_COLUMNS).alias("arrival"),
    )
    return merge.replay(None, changes, keys, carry)


def stale_delays(log: DataFrame) -> DataFrame:
    """Summarize how long stale changes arrived after the last applied change, by entity and tombstone status."""
    stale = _replayed_log(log, carry=["ingested_at"]).where(
        f"outcome = '{merge.STALE}'"
    )
    delay = "cast(unix_millis(ingested_at) - unix_millis(met.ingested_at) AS decimal(20, 0))"
    delays = stale.selectExpr(
        "entity", "met.is_deleted AS met_tombstone", f"{delay} AS delay"
    )
    return exact_percentiles(
        delays, ["entity", "met_tombstone"], "delay", {"p50": 0.5, "p99": 0.99}
    ).selectExpr(
        "entity",
        "met_tombstone",
        "count AS stale_changes",
        "double(p50) AS p50_ms",
        "double(p99) AS p99_ms",
        "bigint(max) AS max_ms",
    )


def tombstone_outcomes(log: DataFrame) -> DataFrame:
    """For each key with a delete, report delete outcomes, changes blocked by tombstones, revivals and final state."""
    count_conditions = {
        "orphan_deletes": f"outcome = '{merge.ORPHAN_DELETE}'",
        "deletions": f"outcome = '{merge.DELETED}' AND NOT met.is_deleted",
        "stale_deletes": f"outcome = '{merge.STALE}' AND op = 'd'",
        "blocked_changes": f"outcome = '{merge.STALE}' AND op != 'd' AND met.is_deleted",
        "revivals": f"outcome = '{merge.REVIVED}'",
    }
    outcomes_by_key = (
        _replayed_log(log)
        .groupBy("entity", "row_key")
        .agg(
            *[
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            ],
            _state_name("max_by(op = 'd', if(applied, turn, NULL))").alias(
                "final_state"
            ),
            F.bool_or(F.col("op") == "d").alias("ever_deleted"),
        )
    )
    return outcomes_by_key.where("ever_deleted").drop("ever_deleted")


def find_resurrected_rows(
    expired: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Find the stale changes that would resurrect deleted rows if the ``expired`` tombstones were dropped.

    Returns one row per tombstone and resurrecting ``change_id``, or a single row with a null ``change_id``
    if there are none. Each row includes the key's final state with and without the tombstone.
    """
    matched = materialize(
        changes.join(expired, key, "left_semi").select(
            key, "op", *POSITION_COLUMNS, "arrival"
        )
    )
    scenario_changes = matched.withColumn(
        "is_kept", F.expr("explode(array(true, false))")
    )
    replayed = merge.replay(
        expired.withColumn("is_kept", F.lit(True)), scenario_changes, [key, "is_kept"]
    )
    is_false_revival = f"if(is_kept, outcome = '{merge.STALE}', outcome IN ('{merge.INSERTED}', '{merge.REVIVED}'))"
    compared = materialize(
        replayed.groupBy(key, "arrival", "op").agg(
            F.expr(f"bool_and({is_false_revival}) AS is_false"),
            F.expr("bool_or(applied AND is_kept) AS if_kept"),
            F.expr("bool_or(applied AND NOT is_kept) AS if_dropped"),
        )
    )
    ends_deleted = [
        f"max_by(op = 'd', if({flag}, arrival, NULL)) AS {flag}"
        for flag in ("if_kept", "if_dropped")
    ]
    outcomes_by_key = compared.groupBy(key).agg(
        F.expr("bool_or(is_false) AS has_revivals"), *map(F.expr, ends_deleted)
    )
    states = expired.join(outcomes_by_key, key, "left").select(
        key,
        "has_revivals",
        F.col("cdc_lsn").alias("tombstone_lsn"),
        F.col("ts_ms").alias("tombstone_ts_ms"),
        _state_name("coalesce(if_kept, true)").alias("state_if_kept"),
        _state_name("if_dropped").alias("state_if_dropped"),
    )
    revivals = lookup_join(
        compared.where("is_false").select(key, F.col("arrival").alias("change_id")),
        states,
        [key],
    )
    return union_all([revivals, states.where("has_revivals IS NOT TRUE")]).drop(
        "has_revivals"
    )


def message_results(outcomes: DataFrame) -> DataFrame:
    """Return the ``status`` of each message delivery, with a 0/1 indicator per merge action for accepted messages.

    Each row of ``outcomes`` has an ``event_id`` and either a rejection ``reason`` or the replayed change.
    """
    outcomes_by_action = {
        merge.INSERTED: [merge.INSERTED],
        merge.UPDATED: [merge.UPDATED, merge.REVIVED],
        merge.DELETED: [merge.DELETED],
        merge.IGNORED: [merge.NO_KEY, merge.ORPHAN_DELETE, merge.STALE],
    }
    return (
        Timelines.of(outcomes, ["event_id"], ["turn"])
        .scan(earlier=rows_before())
        .rows.selectExpr(
            "event_id",
            "earlier + 1 AS delivery_no",
            "if(reason IS NULL, 'success', 'quarantined') AS status",
            "reason",
            "entity",
            "op",
            "row_key",
            *[
                f"bigint(outcome IN ({quote_all(names)})) AS {action}"
                for action, names in outcomes_by_action.items()
            ],
        )
    )


def net_changes(
    merged: DataFrame, keys: list[str], value_columns: list[str]
) -> DataFrame:
    """Derive net inserts, updates and deletes of live rows by comparing merged rows with their ``previous`` versions.

    Position-only updates and tombstone-to-tombstone updates don't count as changes.
    """
    images = merged.select(
        *keys,
        F.when(F.expr("is_deleted IS NOT TRUE"), F.struct(*value_columns)).alias("new"),
        F.when(
            F.expr("previous IS NOT NULL AND previous.is_deleted IS NOT TRUE"),
            F.struct(*[f"previous.{name}" for name in value_columns]),
        ).alias("old"),
    )
    return images.where("NOT new <=> old").selectExpr(
        *keys,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        "new.*",
        *[f"old.{name} AS old_{name}" for name in value_columns],
    )
