"""Streaming aggregates over time windows, kept current in a table.

They have no watermark: a change can be months late and still has to correct its own window. Their state
grows with the calendar, not with the traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.entities import get_topic_names
from changelake.functions.clock import HOUR_MS
from changelake.operators.classify import SCHEMA_CONTRACT_VIOLATION, classify
from changelake.schemas import LONG, NUMBER, TEXT, TIME, columns
from changelake.store.lakehouse import Lakehouse
from changelake.streaming.runner import StreamJob

LATE_AFTER_MS = 60_000
# A timestamp is a 64-bit count of microseconds.
_LAST_HOUR_MS = 2**63 // 1000 - HOUR_MS


class _AggregateJob(StreamJob):
    """Upserts the groups that each batch of a streaming aggregate has changed."""

    output_mode = "update"

    def __init__(
        self, store: Lakehouse, name: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(store, name)
        self.table = store.keyed_table(name, schema, keys)

    def handle(self, batch: DataFrame, tag: str) -> None:
        # Reading the whole batch is what saves the aggregate's state, so a repeated batch is read too.
        if batch.count():
            self.table.upsert(batch, tag)

    def result(self) -> DataFrame:
        return self.table.read()


class ChangeVelocity(_AggregateJob):
    """Counts changelog rows per hour of the source's clock, entity and operation, and how many came late.

    Rows whose clock is beyond any timestamp, as one in nanoseconds is, count under a null hour.
    """

    COUNTS = columns(
        window_start=TIME,
        entity=TEXT,
        op=TEXT,
        event_count=LONG,
        late_events=LONG,
        max_lsn=LONG,
        latest_seen_at=TIME,
    )

    def __init__(self, store: Lakehouse):
        super().__init__(
            store, "change_velocity", self.COUNTS, ["window_start", "entity", "op"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_ms = f"if(ts_ms BETWEEN -{_LAST_HOUR_MS} AND {_LAST_HOUR_MS}, ts_ms - pmod(ts_ms, {HOUR_MS}), NULL)"
        return stream.groupBy(
            F.expr(f"timestamp_millis({hour_ms}) AS window_start"), "entity", "op"
        ).agg(
            F.expr("count(*) AS event_count"),
            F.expr(
                f"count_if(ts_ms < unix_millis(ingested_at) - {LATE_AFTER_MS}) AS late_events"
            ),
            F.expr("max(cdc_lsn) AS max_lsn"),
            F.expr("max(ingested_at) AS latest_seen_at"),
        )


class QuarantineRate(_AggregateJob):
    """Counts accepted and rejected messages per subscribed topic, over an hour that slides by 15 minutes."""

    RATES = columns(
        window_start=TIME,
        topic=TEXT,
        processed_events=LONG,
        accepted_events=LONG,
        quarantined_errors=LONG,
        contract_violations=LONG,
        error_rate=NUMBER,
    )

    def __init__(self, store: Lakehouse, topic_prefix: str):
        super().__init__(
            store, "quarantine_rate", self.RATES, ["window_start", "topic"]
        )
        self.topics = get_topic_names(topic_prefix, store.entities)

    def prepare(self, stream: DataFrame) -> DataFrame:
        classified = classify(
            stream.where(F.col("topic").isin(self.topics)), self.store.entities
        )
        rates = classified.groupBy(
            F.window("broker_ts", "1 hour", "15 minutes"), "topic"
        ).agg(
            F.expr("count(*) AS processed_events"),
            F.expr("count(*) - count(reason) AS accepted_events"),
            F.expr("count(reason) AS quarantined_errors"),
            F.expr(
                f"count_if(reason = '{SCHEMA_CONTRACT_VIOLATION}') AS contract_violations"
            ),
            F.expr("count(reason) / count(*) AS error_rate"),
        )
        return rates.selectExpr("window.start AS window_start", "* EXCEPT (window)")
