"""Match order inserts with stock updates from the same transaction.

A bulk transaction can contain any number of orders and updates for one SKU, so joining the two would be
quadratic. Instead, the bounds of each insert's time window are merged into the SKU's timeline of updates,
and counts and minimum LSNs are derived from running aggregates at those bounds.

An update that was logged again with a different timestamp or SKU is *restamped*, and must still count only once;
all other updates are *stable*. A restamped update's timestamps are sessionized into *chains*, separated by gaps
large enough that no window overlaps two of them, and the running totals count chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake import schemas
from changelake.entities import INVENTORY, ORDERS
from changelake.functions.clock import HOUR_MS
from changelake.operators.changelog import filter_by_entities, with_fields
from changelake.operators.skew import lookup_join, materialize_if_large
from changelake.operators.timelines import (
    Timelines,
    lead_value,
    max_after,
    max_before,
    previous,
    sum_before,
)
from changelake.scratch import materialize

# Inserts have an order_id; stock updates have an event_id and a cdc_lsn.
EVENT_SCHEMA = schemas.columns(
    tx_id=schemas.LONG,
    sku=schemas.TEXT,
    ts_ms=schemas.LONG,
    order_id=schemas.TEXT,
    event_id=schemas.TEXT,
    cdc_lsn=schemas.LONG,
)
MATCH_SCHEMA = schemas.columns(
    tx_id=schemas.LONG,
    order_id=schemas.TEXT,
    placed_ms=schemas.LONG,
    reservation_events=schemas.LONG,
    is_reserved=schemas.FLAG,
    first_reservation_lsn=schemas.LONG,
)

# Timestamp ties sort as window start, update, window end, which makes both bounds inclusive.
_OPENS, _UPDATE, _CLOSES = -1, 0, 1


def order_inserts(changelog: DataFrame) -> DataFrame:
    inserts = with_fields(
        filter_by_entities(changelog, ORDERS).where("op = 'c' AND tx_id != 0"),
        ORDERS,
        ["product_id"],
    )
    return inserts.selectExpr(
        "tx_id", "product_id AS sku", "ts_ms", "row_key AS order_id"
    )


def stock_updates(changelog: DataFrame) -> DataFrame:
    updates = filter_by_entities(changelog, INVENTORY).where("op = 'u' AND tx_id != 0")
    return updates.selectExpr("tx_id", "row_key AS sku", "ts_ms", "event_id", "cdc_lsn")


def match_reservations(events: DataFrame, tolerance_ms: int = HOUR_MS) -> DataFrame:
    """For each transaction and order, count distinct updates to its SKU within ``tolerance_ms`` of any insert."""
    inserts = (
        events.where("order_id IS NOT NULL")
        .select("tx_id", "order_id", "sku", "ts_ms")
        .distinct()
    )
    updates = materialize_if_large(
        _classify_update_times(events.where("order_id IS NULL"), tolerance_ms)
    )
    bounds = inserts.selectExpr(
        "*", f"explode(array({_OPENS}, {_CLOSES})) AS side"
    ).selectExpr(
        "tx_id",
        "order_id",
        "sku",
        "side",
        "ts_ms AS placed_ms",
        f"ts_ms + side * {tolerance_ms}L AS ts_ms",
    )
    bound_stats = materialize(
        _scan_window_bounds(
            bounds, updates.drop("event_id"), window_ms=2 * tolerance_ms + 1
        )
    )
    restamped_counts = _count_restamped_events(
        bound_stats, updates.where("NOT is_steady"), tolerance_ms
    )
    partial_aggs = _stable_partial_aggregates(bound_stats).unionByName(
        restamped_counts, allowMissingColumns=True
    )
    return partial_aggs.groupBy("tx_id", "order_id").agg(
        F.min("placed_ms").alias("placed_ms"),
        F.sum("events").alias("reservation_events"),
        (F.sum("events") > 0).alias("is_reserved"),
        F.min("cdc_lsn").alias("first_reservation_lsn"),
    )


def _classify_update_times(updates: DataFrame, tolerance_ms: int) -> DataFrame:
    """Deduplicate each update by SKU and timestamp, and add ``is_steady``, ``starts_chain`` and ``ends_chain``.

    ``is_steady`` marks stable updates. The chain flags are only set on restamped updates.
    """
    occurrences = updates.groupBy("tx_id", "event_id", "sku", "ts_ms").agg(
        F.min("cdc_lsn").alias("cdc_lsn")
    )
    timelines = Timelines.of(
        materialize_if_large(occurrences), ["tx_id", "event_id"], ["sku", "ts_ms"]
    )
    with_neighbors = timelines.scan(
        earlier=previous("struct(sku, ts_ms)"), later=lead_value("struct(sku, ts_ms)")
    ).rows

    def is_chain_boundary(neighbor: str) -> str:
        return f"({neighbor}.sku = sku AND abs({neighbor}.ts_ms - ts_ms) <= {2 * tolerance_ms}) IS NOT TRUE"

    return with_neighbors.withColumn(
        "is_steady", F.expr("earlier IS NULL AND later IS NULL")
    ).selectExpr(
        *occurrences.columns,
        "is_steady",
        f"NOT is_steady AND {is_chain_boundary('earlier')} AS starts_chain",
        f"NOT is_steady AND {is_chain_boundary('later')} AS ends_chain",
    )


def _stable_partial_aggregates(bound_stats: DataFrame) -> DataFrame:
    """Return partial aggregates for each order's placement time, minimum LSN and count of stable updates."""
    # Merge an order's overlapping windows by counting only the outermost bounds.
    nested = Timelines.of(
        bound_stats, ["tx_id", "order_id", "sku"], ["ts_ms", "side"]
    ).scan(depth=sum_before("-side"))
    return nested.rows.selectExpr(
        "tx_id",
        "order_id",
        "placed_ms",
        "if(depth = 0 OR depth = side, side * passed, 0) AS events",
        "cdc_lsn",
    )


def _scan_window_bounds(
    bounds: DataFrame, updates: DataFrame, window_ms: int
) -> DataFrame:
    """Annotate each window bound with running counts of preceding stable updates (``passed``) and chains
    (``started``, ``ended``), and with the minimum ``cdc_lsn`` in its part of the window.

    Time buckets are one window long, so a window spans a suffix of one bucket and a prefix of the next.
    Bitwise NOT (``~``) reverses integer order, which lets a running maximum find the nearest bucket's minimum LSN.
    """
    points = bounds.unionByName(
        updates.withColumn("side", F.lit(_UPDATE)), allowMissingColumns=True
    )
    points = points.selectExpr("*", f"{_time_bucket('ts_ms', window_ms)} AS block")
    scanned = Timelines.of(
        materialize_if_large(points), ["tx_id", "sku"], ["ts_ms", "side"]
    ).scan(
        passed=sum_before("is_steady"),
        started=sum_before("starts_chain"),
        ended=sum_before("ends_chain"),
        behind=max_before(
            f"if(side = {_UPDATE}, struct(block, ~cdc_lsn AS lsn), NULL)"
        ),
        ahead=max_after(
            f"if(side = {_UPDATE}, struct(~block AS block, ~cdc_lsn AS lsn), NULL)"
        ),
    )
    min_lsn = f"""CASE
        WHEN side = {_OPENS} AND ~ahead.block = block THEN ~ahead.lsn
        WHEN side = {_CLOSES} AND behind.block = block THEN ~behind.lsn END"""
    aggregates = ["passed", "started", "ended", f"{min_lsn} AS cdc_lsn"]
    return scanned.rows.where(f"side != {_UPDATE}").selectExpr(
        *bounds.columns, *aggregates
    )


def _count_restamped_events(
    bound_stats: DataFrame, restamped: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Count the restamped ``events`` for each order.

    A window overlaps the chains that started before it closes, minus those that ended before it opens. Event IDs
    are only needed when an order's inserts overlap different ranges of chains. Orders with the same set of ranges
    share one distinct count.
    """
    order_keys = ["tx_id", "order_id"]
    windows = bound_stats.groupBy(*order_keys, "sku", "placed_ms").agg(
        F.max("started").alias("started"), F.min("ended").alias("ended")
    )
    by_chain_range = windows.where("started > ended").groupBy(
        *order_keys, "sku", "started", "ended"
    )
    chain_ranges = materialize(
        by_chain_range.agg(F.min("placed_ms").alias("placed_ms"))
    )
    # The kind column is a 128-bit fingerprint of the order's set of chain ranges.
    hash_parts = (f"bit_xor(xxhash64({seed}, sku, started, ended))" for seed in (0, 1))
    orders = chain_ranges.groupBy(order_keys).agg(
        F.expr("count(*) AS reaches"),
        F.expr("max(started - ended) AS events"),
        F.array(*map(F.expr, hash_parts)).alias("kind"),
    )
    single_range = orders.where("reaches = 1").select(*order_keys, "events")
    multi_range = orders.where("reaches > 1").drop("events")
    if multi_range.isEmpty():
        return single_range
    representatives = (
        multi_range.groupBy("tx_id", "kind")
        .agg(F.min("order_id").alias("order_id"))
        .join(chain_ranges, order_keys)
    )
    matches = _join_within_tolerance(representatives, restamped, tolerance_ms)
    counts = matches.groupBy("tx_id", "kind").agg(
        F.count_distinct("event_id").alias("events")
    )
    return single_range.union(
        lookup_join(
            materialize_if_large(multi_range), counts, ["tx_id", "kind"]
        ).select(single_range.columns)
    )


def _join_within_tolerance(
    inserts: DataFrame, updates: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Range join each insert to the updates in its window, checking only the one or two time buckets it spans."""
    window_ms = 2 * tolerance_ms + 1
    buckets = ", ".join(
        _time_bucket(f"placed_ms + {side * tolerance_ms}L", window_ms)
        for side in (_OPENS, _CLOSES)
    )
    bucketed_inserts = inserts.selectExpr(
        "*", f"explode(array_distinct(array({buckets}))) AS block"
    )
    bucketed_updates = updates.selectExpr(
        "*", f"{_time_bucket('ts_ms', window_ms)} AS block"
    )
    return bucketed_inserts.join(bucketed_updates, ["tx_id", "sku", "block"]).where(
        f"abs(ts_ms - placed_ms) <= {tolerance_ms}"
    )


def _time_bucket(time_ms: str, window_ms: int) -> str:
    return f"{time_ms} - pmod({time_ms}, {window_ms}L)"
