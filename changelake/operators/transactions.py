"""Completeness and dependency analysis of the source transactions in the changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.entities import INVENTORY, ORDERS
from changelake.functions import json_values as js
from changelake.functions.frames import with_expressions
from changelake.operators.changelog import (
    LOG_ARRIVAL_COLUMNS,
    POSITION_COLUMNS,
    deduplicate_messages,
)
from changelake.operators.graphs import connected_components
from changelake.operators.skew import lookup_join, materialize_if_large
from changelake.scratch import materialize


def summarize_transactions(changelog: DataFrame) -> DataFrame:
    """Summarise each source transaction across entities: event counts, arrival time spread and missing changes."""
    df = js.with_json_struct(changelog, "details", "transaction_json", ["total_order"])
    df = with_expressions(df, change_no=js.whole("details.total_order", "int"))
    df = deduplicate_messages(
        df.select(
            *LOG_ARRIVAL_COLUMNS,
            "tx_id",
            "entity",
            "row_key",
            "op",
            "cdc_lsn",
            "change_no",
        )
    )
    known_lsn = "if(cdc_lsn > 0, cdc_lsn, NULL)"
    change_no = "if(change_no > 0, change_no, NULL)"
    return (
        df.where("tx_id != 0 AND op != 'r'")
        .groupBy("tx_id")
        .agg(
            F.expr("count(*) AS events"),
            F.expr(f"count_if(entity = '{ORDERS.name}') AS order_events"),
            F.expr(f"count_if(entity = '{INVENTORY.name}') AS inventory_events"),
            F.expr("count(DISTINCT entity, row_key) AS keys_touched"),
            F.expr(f"min({known_lsn}) AS first_lsn"),
            F.expr(f"max({known_lsn}) AS last_lsn"),
            F.expr(
                "unix_millis(max(ingested_at)) - unix_millis(min(ingested_at)) AS arrival_spread_ms"
            ),
            F.expr(
                f"max({change_no}) - count(DISTINCT {change_no}) AS missing_changes"
            ),
        )
    )


def coverage_by_day(changelog: DataFrame) -> DataFrame:
    """Count rows with non-null transaction columns per entity and ingest date. Older appends lack these columns."""
    return changelog.groupBy("entity", "partition_date").agg(
        F.count("*").alias("total_rows"),
        F.count("tx_id").alias("rows_with_tx_id"),
        F.count("transaction_json").alias("rows_with_transaction"),
        F.max("tx_id").alias("max_tx_id"),
    )


def group_connected_transactions(changelog: DataFrame) -> DataFrame:
    """Assign each transaction to a connected component, linking transactions that changed the same row.

    Most transactions change a single row, so the graph uses rows as nodes. Each row in a transaction has an
    edge to the transaction's anchor (its minimum entity and key), so single-row transactions add no edges.
    """
    changed_rows = changelog.where("tx_id != 0 AND op != 'r'").selectExpr(
        "tx_id", "struct(entity, row_key) AS row"
    )
    anchors = materialize(changed_rows.groupBy("tx_id").agg(F.min("row").alias("node")))
    edges = lookup_join(changed_rows, anchors, ["tx_id"]).selectExpr(
        "row AS a", "node AS b"
    )
    anchor_stats = materialize_if_large(
        anchors.groupBy("node")
        .agg(F.min("tx_id").alias("first_tx"), F.count("*").alias("transactions"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = anchor_stats.groupBy("component").agg(
        F.min("first_tx").alias("group_id"),
        F.sum("transactions").alias("group_transactions"),
    )
    anchor_groups = lookup_join(anchor_stats, groups, ["component"]).select(
        "node", "group_id", "group_transactions"
    )
    return lookup_join(anchors, anchor_groups, ["node"]).select(
        "tx_id", "group_id", "group_transactions"
    )


def committed_as_of(changelog: DataFrame, lsn: int) -> DataFrame:
    """Return the changes committed at or before ``lsn``, with an ``arrival`` sort key for log order.

    The commit LSN is the transaction's max LSN, or the row's own if it has no transaction. Unknown ones are excluded.
    """
    commit_lsns = (
        changelog.where("tx_id != 0")
        .groupBy("tx_id")
        .agg(F.max("cdc_lsn").alias("commit_lsn"))
    )
    non_transactional = changelog.where("coalesce(tx_id, 0) = 0").withColumn(
        "commit_lsn", F.col("cdc_lsn")
    )
    changes = lookup_join(
        changelog.where("tx_id != 0"), commit_lsns, ["tx_id"]
    ).unionByName(non_transactional)
    committed = changes.where(F.col("commit_lsn").between(1, lsn)).drop("commit_lsn")
    return committed.withColumn(
        "arrival", F.struct(*POSITION_COLUMNS, *LOG_ARRIVAL_COLUMNS)
    )
