"""Run a handler on each micro-batch of a stream, with exactly-once restarts and graceful shutdown."""

from __future__ import annotations

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from changelake.folders import Folder
from changelake.scratch import scratch_scope
from changelake.session import cached
from changelake.store.lakehouse import Lakehouse
from changelake.streaming.backlog import Slicing

BatchHandler = Callable[[DataFrame, str], object]

_POLL_SECONDS = 0.05


class StopRequested(Exception):
    """Raised to abort a batch that started after a stop request. The next run resumes from that batch."""


class StreamRun:
    """A single run of a streaming query that passes each micro-batch to ``handler`` with an idempotency tag.

    Spark commits a batch only after the handler returns, and retries it after a failure. The retry gets the
    same tag, so a handler that tags its writes applies each of them exactly once.

    Without an ``interval``, the run ends once it has processed the data available at its start. Setting the
    ``stopping`` event is equivalent to calling :meth:`request_stop`. With ``slicing``, a large batch is split
    into slices that are passed to the handler in order, each with its own tag.
    """

    def __init__(
        self,
        stream: DataFrame,
        checkpoint_dir: str,
        handler: BatchHandler,
        interval: str | None = None,
        output_mode: str = "append",
        stopping: threading.Event | None = None,
        slicing: Slicing | None = None,
    ):
        self._handle = handler
        self._slicing = slicing
        self._slice_progress = Folder(stream.sparkSession, checkpoint_dir) / "slices"
        self._stopping = stopping or threading.Event()
        self._turned_down = False
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self.query = (
            stream.writeStream.foreachBatch(self._on_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._turn_down_if_stopping()
        # Batch IDs reset with a new checkpoint, but the query ID changes too, so tags stay unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tag = f"{query_id}-{batch_id}"
        slices = (
            self._slicing.slices(batch, self._slice_progress / tag)
            if self._slicing
            else [(0, batch)]
        )
        with scratch_scope():
            for slice_index, batch_slice in slices:
                self._turn_down_if_stopping()
                with scratch_scope():
                    self._handle(
                        batch_slice, f"{tag}-{slice_index}" if slice_index else tag
                    )

    def _turn_down_if_stopping(self) -> None:
        if self._stopping.is_set():
            self._turned_down = True
            raise StopRequested("the rest is left to the next run")

    def request_stop(self) -> None:
        """Signal the run to stop after the current batch."""
        self._stopping.set()

    def wait(self) -> None:
        """Block until the query terminates, and re-raise its error if it failed."""
        while self.query.isActive:
            if self._stopping.is_set() and not self.query.status["isTriggerActive"]:
                self.query.stop()
            else:
                time.sleep(_POLL_SECONDS)
        try:
            self.query.awaitTermination()
        except StreamingQueryException:
            if not self._turned_down:
                raise

    def stop(self) -> None:
        """Wait for the current batch to finish and commit, then stop the query."""
        self.request_stop()
        self.wait()


class StreamJob(ABC):
    """Base class for jobs that update lakehouse tables from a stream. The checkpoint lives in the lakehouse too.

    Jobs that need ordered input set ``slicing`` and take a stream that delivers the whole backlog as one batch.
    Each batch is cached during processing. Jobs that read the full rows only once can disable ``caches_batch``.
    """

    output_mode = "append"
    caches_batch = True
    slicing: Slicing | None = None

    def __init__(self, store: Lakehouse, name: str):
        self.store = store
        self.name = name

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Data pruned here is never read."""
        return stream

    @abstractmethod
    def handle(self, batch: DataFrame, tag: str) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables, tagging every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamRun:
        """Start the job, resuming from its checkpoint in this store. See :class:`StreamRun` for ``interval``."""
        prepared = self.prepare(stream)
        checkpoint_dir = self.store.checkpoint(self.name)
        handler = self._handle_cached if self.caches_batch else self.handle
        return StreamRun(
            prepared,
            checkpoint_dir,
            handler,
            interval,
            self.output_mode,
            slicing=self.slicing,
        )

    def catch_up(self, streams: Iterable[DataFrame]) -> DataFrame:
        """Drain the streams in order, as successive stages of the same source, and return the result."""
        for stream in streams:
            self.start(stream).wait()
        return self.result()

    def _handle_cached(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            self.handle(batch, tag)
