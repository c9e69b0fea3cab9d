"""Long-running ingestion service."""

from __future__ import annotations

import logging
import signal
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import ENTITIES, Entity
from changelake.sources.streams import file_stream, kafka_stream
from changelake.store.lakehouse import Lakehouse
from changelake.streaming.ingest import Ingest, IngestCounts
from changelake.streaming.runner import StreamRun

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServiceConfig:
    """Configuration for the ingestion service.

    ``broker`` is a list of Kafka ``host:port`` addresses, or a path to Parquet message files to read instead.
    Each consumer ``group`` has its own checkpoint in the storage directory.
    """

    broker: str
    topic_prefix: str
    store_dir: str | None
    group: str = "changelake"
    interval: str = "30 seconds"
    batch_messages: int | None = 10_000_000
    entities: Sequence[Entity] = ENTITIES


class IngestService:
    """Continuously ingests the configured entities' topics into the lakehouse."""

    def __init__(self, spark: SparkSession, config: ServiceConfig):
        self.config = config
        self.store = Lakehouse(spark, config.store_dir, config.entities)
        self.ingest = Ingest(self.store, config.topic_prefix)

    def _messages(self) -> DataFrame:
        spark, config = self.store.spark, self.config
        if "/" in config.broker:
            return file_stream(spark, config.broker)
        return kafka_stream(
            spark,
            config.broker,
            config.group,
            self.ingest.topics,
            config.batch_messages,
        )

    def start(self, stopping: threading.Event | None = None) -> StreamRun:
        """Start polling. The query runs until it is stopped, ``stopping`` is set, or a write fails."""
        return self.ingest.start(
            self._messages(), self.config.group, self.config.interval, stopping
        )

    def serve(self) -> IngestCounts:
        """Run until SIGINT or SIGTERM, finish the current batch, and return the run's counts."""
        stop_event = threading.Event()
        old_handlers = {
            sig: signal.signal(sig, lambda *_: stop_event.set())
            for sig in (signal.SIGINT, signal.SIGTERM)
        }
        try:
            self.start(stop_event).wait()
        finally:
            for stop_signal, handler in old_handlers.items():
                signal.signal(stop_signal, handler)
            log.info("ingest ended: %s", self.ingest.counts)
        return self.ingest.counts
