"""Streaming jobs that keep their state in lakehouse tables.

Spark's state store sends all rows for a key to a single task. These jobs instead run the skew-aware batch
operators on each micro-batch, and their state can be queried like any other table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.entities import INVENTORY, ORDERS, Entity
from changelake.functions.clock import DAY_MS, to_utc_date
from changelake.functions.frames import union_all
from changelake.functions.sql_text import quote_all
from changelake.operators import merge, reservations, slots, stock
from changelake.operators.changelog import filter_by_entities, with_fields
from changelake.operators.envelopes import OFFSET_COLUMNS
from changelake.operators.pruning import build_range_filter
from changelake.operators.skew import lookup_join, materialize_if_large
from changelake.schemas import DAY, INPUT_TABLES, LONG, MESSAGES, TEXT, columns
from changelake.scratch import materialize
from changelake.session import cached, run_concurrently
from changelake.store.gold import FulfilmentQueue, RevenueTable
from changelake.store.lakehouse import Lakehouse
from changelake.streaming.backlog import Slicing
from changelake.streaming.runner import StreamJob

SETTLED_STATUSES = ("CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")


class Deduplicate(StreamJob):
    """Appends each broker message exactly once, no matter how late it is redelivered.

    The output table doubles as the deduplication state. A redelivered message keeps its broker timestamp, so a
    batch is checked only against stored messages with the same days and offset ranges. Only those two columns
    are cached, because the payloads would take many times their on-disk size.
    """

    caches_batch = False

    def __init__(self, store: Lakehouse):
        super().__init__(store, "messages")
        self.table = store.append_table(self.name, columns(MESSAGES, day=DAY), "day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("day", to_utc_date("broker_ts"))

    def handle(self, batch: DataFrame, tag: str) -> None:
        new_messages = batch.dropDuplicates(list(OFFSET_COLUMNS))
        if self.table.exists():
            with cached(batch.select("day", "offset_no")) as batch_offsets:
                new_messages = new_messages.join(
                    self.stored_near(batch_offsets), list(OFFSET_COLUMNS), "left_anti"
                )
        self.table.append(new_messages, tag)

    def stored_near(self, batch: DataFrame) -> DataFrame:
        """Return the stored messages that the batch could duplicate, pruned by day and offset range."""
        days = [day for (day,) in batch.select(F.unix_date("day")).distinct().collect()]
        partition_filter = F.unix_date("day").isin(days) | F.isnull("day")
        return self.table.read().where(
            partition_filter & build_range_filter(batch, "offset_no")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


class StockAlerts(StreamJob):
    """Applies inventory change records to Silver and logs each one that raises, changes or clears an alert."""

    slicing = Slicing("arrival")

    def __init__(self, store: Lakehouse, threshold: int = stock.REORDER_THRESHOLD):
        super().__init__(store, "stock_alerts")
        self.inventory = store.silver(INVENTORY.name)
        self.alerts = store.append_table(self.name, stock.ALERT_CHANGE_SCHEMA)
        self.threshold = threshold

    def prepare(self, stream: DataFrame) -> DataFrame:
        return merge.standardize(stream, INVENTORY.schema)

    def handle(self, batch: DataFrame, tag: str) -> None:
        def log_alerts(replayed_changes: DataFrame) -> None:
            self.alerts.append(
                stock.alert_changes(replayed_changes, self.threshold), tag
            )

        self.inventory.apply_and_report(
            batch, log_alerts, tag, carry=stock.STOCK_LEVELS
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveRevenue(StreamJob):
    """Applies order change records to Silver and incrementally updates the revenue totals after each batch."""

    slicing = Slicing("arrival")

    def __init__(self, store: Lakehouse):
        super().__init__(store, "revenue")
        self.orders = store.silver(ORDERS.name)
        self.revenue = RevenueTable(store)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return merge.standardize(stream, ORDERS.schema)

    def handle(self, batch: DataFrame, tag: str) -> None:
        self.orders.apply(batch, tag)
        self.revenue.refresh()

    def result(self) -> DataFrame:
        self.revenue.refresh()
        return self.revenue.report()


class LiveFulfilment(StreamJob):
    """Applies order and inventory change records to Silver, then refreshes the fulfilment queue."""

    slicing = Slicing("arrival")

    def __init__(self, store: Lakehouse):
        super().__init__(store, "fulfilment")
        self.queue = FulfilmentQueue(store)

    @staticmethod
    def both(orders: DataFrame, inventory: DataFrame) -> DataFrame:
        """Union the two change streams into the job's input. Each source keeps its own progress and ordering."""
        return union_all(
            merge.standardize(records, entity.schema).withColumn(
                "entity", F.lit(entity.name)
            )
            for entity, records in ((ORDERS, orders), (INVENTORY, inventory))
        )

    def handle(self, batch: DataFrame, tag: str) -> None:
        def apply_changes(entity: Entity) -> None:
            self.store.silver(entity.name).apply(filter_by_entities(batch, entity), tag)

        run_concurrently(
            self.store.spark,
            [partial(apply_changes, entity) for entity in (ORDERS, INVENTORY)],
        )
        self.queue.refresh()

    def result(self) -> DataFrame:
        self.queue.refresh()
        return self.queue.table.read()


class ReservationMatch(StreamJob):
    """Matches order inserts with their stock updates, regardless of arrival order or lateness.

    Events from both sides are stored, and each batch recomputes the matches for the transactions it touches.
    """

    def __init__(self, store: Lakehouse):
        super().__init__(store, "reservations")
        self.events = store.append_table(
            "reservation_events", reservations.EVENT_SCHEMA
        )
        self.matches = store.keyed_table(
            self.name, reservations.MATCH_SCHEMA, ["tx_id", "order_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        inserts = reservations.order_inserts(stream)
        updates = reservations.stock_updates(stream)
        return inserts.unionByName(updates, allowMissingColumns=True)

    def handle(self, batch: DataFrame, tag: str) -> None:
        # Duplicate events don't affect matching, so it is safe if a retried batch is already among the stored events.
        events = (
            batch.unionByName(self._earlier_events(batch))
            if self.events.exists()
            else batch
        )
        self.events.append(batch.sortWithinPartitions("tx_id"), tag)
        with cached(reservations.match_reservations(events)) as matches:
            self.matches.upsert(matches, tag)

    def stored_near(self, batch: DataFrame) -> DataFrame:
        """Return stored events in the batch's ``tx_id`` ranges. IDs increase over time, so most files are skipped."""
        return self.events.read().where(build_range_filter(batch, "tx_id"))

    def _earlier_events(self, batch: DataFrame) -> DataFrame:
        batch_tx_ids = batch.selectExpr("tx_id", "true AS is_touched").distinct()
        flagged_events = lookup_join(self.stored_near(batch), batch_tx_ids, ["tx_id"])
        return materialize_if_large(
            flagged_events.where("is_touched").drop("is_touched")
        )

    def result(self) -> DataFrame:
        return self.matches.read()


class UnconfirmedOrders(StreamJob):
    """Flags orders that were not settled by their deadline. The clock is the maximum event time seen so far.

    Each batch evaluates only its own orders and those whose deadline has just expired. To find the latter,
    pending deadlines are appended to a table, whose files are therefore ordered by time.
    """

    TIMES = columns(order_id=TEXT, placed_ms=LONG, settled_ms=LONG)
    FLAGS = columns(order_id=TEXT, placed_ms=LONG, deadline_ms=LONG, settled_ms=LONG)

    def __init__(self, store: Lakehouse, timeout_ms: int = DAY_MS):
        super().__init__(store, "unconfirmed_orders")
        self.times = store.keyed_table("order_times", self.TIMES, ["order_id"])
        self.flags = store.keyed_table(self.name, self.FLAGS, ["order_id"])
        self.deadlines = store.append_table(
            "order_deadlines", columns(order_id=TEXT, deadline_ms=LONG)
        )
        self.clock = store.keyed_table(
            "order_clock", columns(latest_ms=LONG), ["latest_ms"]
        )
        self.within_ms = timeout_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_fields(
            filter_by_entities(stream, ORDERS), ORDERS, ["status"]
        ).selectExpr(
            "row_key AS order_id",
            "if(op = 'c', ts_ms, NULL) AS placed_ms",
            f"if(op = 'd' OR upper(status) IN ({quote_all(SETTLED_STATUSES)}), ts_ms, NULL) AS settled_ms",
            "ts_ms AS latest_ms",
        )

    def handle(self, batch: DataFrame, tag: str) -> None:
        # The clock is committed last, so until it has this tag it holds the event time from before the batch.
        (previous_ms,) = self.clock.read().agg(F.max("latest_ms")).first()
        event_times = self.clock.read().union(batch.select("latest_ms"))
        max_event_time = materialize(
            event_times.selectExpr("max(latest_ms) AS latest_ms")
        )
        (current_ms,) = max_event_time.first()
        if current_ms is None or self.clock.version_tagged(tag) is not None:
            return

        def merge_order_times(existing: DataFrame) -> DataFrame:
            min_exprs = [
                F.min(name).alias(name) for name in ("placed_ms", "settled_ms")
            ]
            return (
                existing.unionByName(batch.drop("latest_ms"))
                .groupBy("order_id")
                .agg(*min_exprs)
            )

        self.times.update(batch, merge_order_times, tag)
        affected_ids = materialize(
            batch.select("order_id")
            .union(self.due_between(previous_ms, current_ms))
            .distinct()
        )
        times = self.times.read_touched(affected_ids).join(
            affected_ids, "order_id", "left_semi"
        )
        orders = times.withColumn(
            "deadline_ms", F.try_add("placed_ms", F.lit(self.within_ms))
        ).select(self.FLAGS.names)
        unsettled = materialize(
            orders.where("settled_ms IS NULL OR settled_ms > deadline_ms")
        )
        self.flags.upsert(
            unsettled.where(F.col("deadline_ms") < current_ms),
            tag,
            removed=affected_ids,
        )
        pending_deadlines = unsettled.where(F.col("deadline_ms") >= current_ms).select(
            self.deadlines.schema.names
        )
        self.deadlines.append(
            pending_deadlines.sortWithinPartitions("deadline_ms"), tag
        )
        self.clock.replace(max_event_time, tag)

    def due_between(self, start_ms: int | None, end_ms: int) -> DataFrame:
        """Return the IDs of orders whose deadline falls in ``[start_ms, end_ms)``."""
        return (
            self.deadlines.read()
            .where(F.col("deadline_ms").between(start_ms, end_ms - 1))
            .select("order_id")
        )

    def result(self) -> DataFrame:
        return self.flags.read()


class SlotStalls(StreamJob):
    """Detects periods when a replication slot stalled while the WAL kept advancing.

    Each batch extends one open run per slot. Only slots with a late sample are recomputed from their full history.
    """

    slicing = Slicing("sampled_at")

    def __init__(self, store: Lakehouse):
        super().__init__(store, "slot_stalls")
        self.readings = store.append_table(
            "slot_readings", INPUT_TABLES["slot_samples"]
        )
        self.open_runs = store.keyed_table("slot_runs", slots.RUN_SCHEMA, ["slot_name"])
        self.ended_stalls = store.keyed_table(
            self.name, slots.RUN_SCHEMA, ["first_sample_id"]
        )

    def handle(self, batch: DataFrame, tag: str) -> None:
        # Open runs are committed last, so until that table has this tag it holds the state from before the batch.
        if self.open_runs.version_tagged(tag) is not None:
            return
        self.readings.append(batch.drop("published_tables"), tag)
        open_runs = self.open_runs.read()
        stale_stalls = None
        with_last_seen = lookup_join(
            batch, open_runs.select("slot_name", "last_seen_at"), ["slot_name"]
        )
        late_slots = (
            with_last_seen.where("sampled_at <= last_seen_at")
            .select("slot_name")
            .distinct()
        )
        if not late_slots.isEmpty():
            late_slots = materialize(late_slots)
            full_history = self.readings.read().join(
                late_slots, "slot_name", "left_semi"
            )
            batch = batch.join(late_slots, "slot_name", "left_anti").unionByName(
                full_history
            )
            open_runs = open_runs.join(late_slots, "slot_name", "left_anti")
            stale_stalls = self.ended_stalls.read().join(
                late_slots, "slot_name", "left_semi"
            )
        with cached(slots.extend_runs(open_runs, batch)) as runs:
            self.ended_stalls.upsert(
                slots.filter_stalls(runs.where("ended_at IS NOT NULL")),
                tag,
                removed=stale_stalls,
            )
            self.open_runs.replace(runs.where("ended_at IS NULL"), tag)

    def result(self) -> DataFrame:
        stalls = self.ended_stalls.read().unionByName(
            slots.filter_stalls(self.open_runs.read())
        )
        return stalls.drop("first_current_lsn", "last_current_lsn")
