"""Historical analysis of the changelog: order versions, status transitions, stock levels and key lineage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.entities import INVENTORY, ORDERS, Entity
from changelake.functions.clock import (
    DAY_MS,
    to_epoch_day,
    epoch_day_from_ms,
    start_of_day_ms,
    utc_date_from_ms,
)
from changelake.functions.columns import round_price
from changelake.functions.frames import with_expressions
from changelake.operators.changelog import (
    LOG_ARRIVAL_COLUMNS,
    POSITION_COLUMNS,
    change_timelines,
    deduplicate_changes,
    filter_by_entities,
    decode_changes,
)
from changelake.operators.graphs import resolve_chains
from changelake.operators.percentiles import exact_percentiles
from changelake.operators.skew import materialize_if_large
from changelake.operators.stock import REORDER_THRESHOLD
from changelake.operators.timelines import Timelines, lead_value, previous, sum_before
from changelake.scratch import materialize


def row_versions(log: DataFrame, entity: Entity) -> DataFrame:
    """Build the SCD Type 2 history. Each version is valid from its log position until the key's next change."""
    timelines = change_timelines(decode_changes(log, entity, entity.value_names))
    changes = timelines.scan(
        next=lead_value("struct(op, cdc_lsn, ts_ms)"), earlier=sum_before("op != 'd'")
    ).rows
    return changes.where("op != 'd'").selectExpr(
        f"row_key AS {entity.key}",
        "earlier + 1 AS version_no",
        *entity.value_names,
        "cdc_lsn AS valid_from_lsn",
        "ts_ms AS valid_from_ms",
        "next.cdc_lsn AS valid_to_lsn",
        "next.ts_ms AS valid_to_ms",
        "next IS NULL AS is_current",
        "next.op <=> 'd' AS ended_by_delete",
    )


def status_transitions(log: DataFrame) -> DataFrame:
    """Count order status transitions and summarize the time spent in the preceding status."""
    changes = decode_changes(log.where("cdc_lsn > 0"), ORDERS, ["status"])
    status_changes = (
        change_timelines(
            with_expressions(changes, status="if(op = 'd', 'DELETED', upper(status))")
        )
        .where("status IS NOT NULL")
        .scan(from_status=previous("status"))
        .where("NOT status <=> from_status")
        .scan(since_ms=previous("ts_ms"))
    )
    transitions = materialize(
        status_changes.rows.where("from_status IS NOT NULL").selectExpr(
            "row_key",
            "from_status",
            "status AS to_status",
            "ts_ms - since_ms AS duration",
        )
    )
    group_keys = ["from_status", "to_status"]
    durations = exact_percentiles(
        transitions, group_keys, "cast(duration AS decimal(20, 0))", {"median": 0.5}
    )
    order_counts = transitions.groupBy(group_keys).agg(
        F.count_distinct("row_key").alias("distinct_orders")
    )
    return durations.join(order_counts, group_keys).selectExpr(
        *group_keys,
        "count AS transitions",
        "distinct_orders",
        "double(total) / count AS mean_ms",
        "double(median) AS median_ms",
        "bigint(max) AS max_ms",
    )


def order_inserts(log: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return the deduplicated order inserts with the requested fields.

    Other operations aren't decoded but are included in deduplication: a later one at the same position wins.
    """
    insert_images = with_expressions(log, after_json="if(op = 'c', after_json, NULL)")
    return deduplicate_changes(
        decode_changes(insert_images, ORDERS, field_names)
    ).where("op = 'c'")


def first_order_inserts(log: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return the first insert of each order, with ``order_id``, ``ts_ms`` and the requested fields."""
    return (
        order_inserts(log, field_names)
        .groupBy(F.col("row_key").alias("order_id"))
        .agg(
            F.min_by(
                F.struct("ts_ms", *field_names), F.struct(*POSITION_COLUMNS)
            ).alias("insert")
        )
        .select("order_id", "insert.*")
    )


def order_velocity(log: DataFrame) -> DataFrame:
    """Compute the count and value of new orders per customer and UTC day, with rolling 7-day totals."""
    daily_totals = (
        first_order_inserts(log, ["customer_id", "total_price"])
        .groupBy("customer_id", utc_date_from_ms(F.col("ts_ms")).alias("order_date"))
        .agg(
            F.count("*").alias("orders_placed"),
            F.coalesce(F.sum(round_price("total_price")), F.lit(0)).alias("value"),
        )
    )
    # Window partitions stay small: a customer has at most one row per day, regardless of order volume.
    window_7d = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.select(
        "customer_id",
        "order_date",
        "orders_placed",
        F.col("value").cast("double").alias("value_eur"),
        F.sum("orders_placed").over(window_7d).alias("orders_7d"),
        F.sum("value").over(window_7d).cast("double").alias("value_7d_eur"),
    )


def daily_stock_levels(
    log: DataFrame, first_day: date, last_day: date, threshold: int = REORDER_THRESHOLD
) -> DataFrame:
    """Compute end-of-day (UTC) SKU counts and stock levels per warehouse from ``first_day`` to ``last_day``."""
    value_columns = ["warehouse_id", "available_stock", "reserved_stock"]
    changes = decode_changes(
        log.where(F.col("ts_ms") < start_of_day_ms(last_day) + DAY_MS),
        INVENTORY,
        value_columns,
    )
    effective_day = F.greatest(
        epoch_day_from_ms(F.col("ts_ms")), F.lit(to_epoch_day(first_day))
    ).cast("int")
    daily_states = changes.groupBy("row_key", effective_day.alias("first_day")).agg(
        F.max(
            F.struct(*POSITION_COLUMNS, *LOG_ARRIVAL_COLUMNS, "op", *value_columns)
        ).alias("state")
    )
    # Window partitions are bounded by the date range: a key has at most one row per day.
    key_window = Window.partitionBy("row_key").orderBy("first_day")
    intervals = daily_states.select(
        "first_day",
        (
            F.lead("first_day", default=to_epoch_day(last_day) + 1).over(key_window) - 1
        ).alias("last_day"),
        F.max("state")
        .over(key_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("state"),
    )
    measures = {
        "skus": "count(*)",
        "available_units": "sum(coalesce(state.available_stock, 0))",
        "reserved_units": "sum(coalesce(state.reserved_stock, 0))",
        "critical_skus": f"count_if(state.available_stock < {threshold})",
    }
    # Pre-aggregate SKUs with the same validity interval before exploding it into one row per day.
    interval_totals = (
        intervals.where("state.op != 'd'")
        .groupBy("state.warehouse_id", "first_day", "last_day")
        .agg(*[F.expr(measure).alias(name) for name, measure in measures.items()])
    )
    return (
        interval_totals.withColumn(
            "day", F.explode(F.sequence("first_day", "last_day"))
        )
        .groupBy(F.date_from_unix_date("day").alias("stock_date"), "warehouse_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def low_stock_runs(log: DataFrame, threshold: int = REORDER_THRESHOLD) -> DataFrame:
    """Find each run of consecutive changes that left a SKU below the threshold, and when and how it ended."""
    changes = decode_changes(log.where("cdc_lsn > 0"), INVENTORY, ["available_stock"])
    is_run_start = "is_low AND was_low IS NOT TRUE"
    low_stock = (
        change_timelines(
            with_expressions(
                changes, is_low=f"op != 'd' AND available_stock < {threshold}"
            )
        )
        .where("is_low IS NOT NULL")
        .scan(was_low=previous("is_low"), next=lead_value("struct(op, ts_ms, is_low)"))
        .where("is_low")
        .scan(earlier=sum_before(is_run_start))
    )
    ends_by_delete = "bool_or(next.op = 'd') FILTER (WHERE NOT next.is_low)"
    return low_stock.rows.groupBy(
        F.expr("row_key AS sku"), F.expr(f"earlier + int({is_run_start}) AS episode_no")
    ).agg(
        F.expr(f"max(ts_ms) FILTER (WHERE {is_run_start}) AS started_ms"),
        F.expr("max(next.ts_ms) FILTER (WHERE NOT next.is_low) AS ended_ms"),
        F.expr(
            f"CASE {ends_by_delete} WHEN true THEN 'delete' WHEN false THEN 'recovery' END AS ended_by"
        ),
        F.expr("count(*) AS low_changes"),
        F.expr("min(available_stock) AS lowest_stock"),
    )


def stock_as_of_orders(log: DataFrame) -> DataFrame:
    """Join each order insert to the latest preceding stock change for its product.

    This as-of join unions orders and stock changes into one timeline per product, avoiding a many-to-many join.
    """
    log = log.where("cdc_lsn > 0")
    orders = materialize_if_large(
        order_inserts(log, ["product_id", "quantity"])
    ).selectExpr(
        "product_id",
        *POSITION_COLUMNS,
        *LOG_ARRIVAL_COLUMNS,
        "false AS is_stock",
        "row_key AS order_id",
        "quantity",
    )
    stock = decode_changes(log, INVENTORY, ["available_stock"]).selectExpr(
        "row_key AS product_id",
        *POSITION_COLUMNS,
        *LOG_ARRIVAL_COLUMNS,
        "true AS is_stock",
        "struct(cdc_lsn AS stock_lsn, if(op = 'd', NULL, available_stock) AS available_stock) AS stock",
    )
    # Orders sort before stock changes with the same LSN, so an order's own reservation is excluded.
    sort_columns = ["cdc_lsn", "is_stock", "ts_ms", *LOG_ARRIVAL_COLUMNS]
    timelines = Timelines.of(
        orders.unionByName(stock, allowMissingColumns=True),
        ["product_id"],
        sort_columns,
    )
    orders_with_stock = timelines.scan(seen=previous("stock")).rows.where(
        "NOT is_stock"
    )
    return orders_with_stock.selectExpr(
        "order_id",
        *POSITION_COLUMNS,
        "product_id",
        "quantity",
        "seen.*",
        "seen.available_stock >= quantity AS covered",
    )


def key_lineage(log: DataFrame) -> DataFrame:
    """Resolve the next and final key of each order whose primary key changed.

    A primary key change is a transaction that deletes exactly one order and inserts exactly one other.
    """

    def single_key_sql(op: str) -> str:
        min_key, max_key = (
            f"{agg_func}(row_key) FILTER (WHERE op = '{op}')"
            for agg_func in ("min", "max")
        )
        return f"if({min_key} = {max_key}, {min_key}, NULL)"

    edges = (
        filter_by_entities(log, ORDERS)
        .where("tx_id != 0 AND op IN ('c', 'd')")
        .groupBy("tx_id")
        .agg(
            F.expr(f"{single_key_sql('d')} AS node"),
            F.expr(f"{single_key_sql('c')} AS target"),
        )
        .where("node != target")
        .groupBy("node")
        .agg(F.max_by("target", "tx_id").alias("target"), F.max("tx_id").alias("time"))
    )
    return resolve_chains(edges).selectExpr(
        "node AS order_id",
        "target AS next_order_id",
        "time AS tx_id",
        "last AS final_order_id",
        "hops",
    )
