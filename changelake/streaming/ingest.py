"""Ingestion pipeline: quarantine invalid messages, append valid ones to Bronze and merge them into Silver."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import partial
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake import schemas
from changelake.entities import Entity, get_topic_name, get_topic_names
from changelake.functions import json_values as js
from changelake.functions.frames import (
    create_empty_df,
    repartition_for_parsing,
    union_all,
    with_expressions,
)
from changelake.functions.sql_text import identifier, quote
from changelake.operators.changelog import (
    build_change_records,
    filter_by_entities,
    to_sort_key,
    with_bronze_columns,
)
from changelake.operators.classify import validate_messages, typed_fields
from changelake.operators.envelopes import ARRIVAL_ORDER, parse_messages, with_event_id
from changelake.operators.merge_audits import message_results
from changelake.operators.quarantine import quarantine_entry
from changelake.operators.skew import held
from changelake.scratch import materialize
from changelake.session import run_concurrently
from changelake.store.lakehouse import Lakehouse
from changelake.store.silver import MergeStats
from changelake.streaming.backlog import Slicing
from changelake.streaming.runner import StreamRun

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = schemas.columns(
    **dict.fromkeys(
        ["event_id", "reason", "entity", "op", "row_key", "outcome"], schemas.TEXT
    ),
    turn=schemas.LONG,
)


@dataclass(frozen=True)
class IngestCounts:
    """Counts of messages processed, accepted, submitted to the merge (applied or not) and rejected."""

    processed_events: int = 0
    bronze_appended: int = 0
    silver_upserts: int = 0
    quarantined_errors: int = 0

    def __add__(self, other: IngestCounts) -> IngestCounts:
        return IngestCounts(*map(sum, zip(astuple(self), astuple(other), strict=True)))


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one batch: message counts, merge stats by entity and ``seconds`` from start to Silver commit."""

    counts: IngestCounts
    merges: dict[str, MergeStats]
    seconds: float


class Ingest:
    """Ingests raw messages for the store's entities in streaming or batch mode.

    Invalid messages are quarantined without stopping ingestion. A storage error fails the run before the
    batch is checkpointed, so the next run retries it and skips the writes that already succeeded. Silver
    is written only after Bronze, so it can always be rebuilt from Bronze.
    """

    def __init__(
        self,
        store: Lakehouse,
        topic_prefix: str,
        on_batch: Callable[[BatchReport], object] | None = None,
    ):
        self.store = store
        self.topic_prefix = topic_prefix
        self.on_batch = on_batch
        self.counts = IngestCounts()

    @property
    def topics(self) -> list[str]:
        return get_topic_names(self.topic_prefix, self.store.entities)

    def start(
        self,
        messages: DataFrame,
        name: str = "ingest",
        interval: str | None = None,
        stopping: Event | None = None,
        min_batches: int = 1,
    ) -> StreamRun:
        """Consume the subscribed topics from a message stream, resuming from the checkpoint for ``name``.

        A backlog is processed in arrival order in ``min_batches`` batches, or more if it is large. See
        :class:`StreamRun` for ``interval`` and ``stopping``.
        """
        subscribed_df = messages.where(F.col("topic").isin(self.topics)).drop("msg_key")
        checkpoint = self.store.checkpoint(name)
        slicing = Slicing("broker_ts", min_batches)
        return StreamRun(
            subscribed_df,
            checkpoint,
            self.process,
            interval,
            stopping=stopping,
            slicing=slicing,
        )

    def drain(
        self, messages: DataFrame, name: str = "ingest", min_batches: int = 1
    ) -> IngestCounts:
        """Consume all currently available messages, stop gracefully and return this instance's cumulative counts."""
        self.start(messages, name, min_batches=min_batches).wait()
        log.info("caught up: %s", self.counts)
        return self.counts

    def process(self, messages: DataFrame, tag: str | None = None) -> BatchReport:
        """Ingest a batch without filtering by topic. Writes already committed with this ``tag`` are skipped."""
        return self._ingest(_parse_with_arrival_order(messages), tag)

    def process_with_results(self, messages: DataFrame) -> DataFrame:
        """Ingest a batch and return the quarantine reason or merge outcome for each message."""
        outcome_dfs = [create_empty_df(self.store.spark, _OUTCOME_SCHEMA)]
        self._ingest(
            _parse_with_arrival_order(messages), on_outcomes=outcome_dfs.append
        )
        return message_results(union_all(outcome_dfs))

    def retry_quarantined(self) -> BatchReport:
        """Reprocess quarantined messages that now pass validation, e.g. after a field is added to an entity.

        Messages keep their topic, partition, offset and timestamp, and merge as late data. The quarantine is
        unchanged, and no message is recovered twice. If a retry fails after the Bronze write, a catch-up completes it.
        """
        pending_df = (
            self.store.quarantine()
            .read()
            .join(self.store.changelog(), "event_id", "left_anti")
        )
        messages = pending_df.selectExpr(
            "topic",
            "partition AS partition_no",
            "offset AS offset_no",
            "quarantined_at AS broker_ts",
            "raw_payload AS msg_value",
        )
        return self._ingest(
            _parse_with_arrival_order(materialize(messages.distinct())),
            quarantines=False,
        )

    def replay_saved(self, envelopes: DataFrame) -> BatchReport:
        """Ingest saved envelopes (``msg_value``, ``broker_ts``, ``arrival``) that lack a topic, partition and offset.

        Each is assigned partition 0, offset 0 and the topic of the table named in its ``payload``, falling back
        to the first entity's topic.
        """
        raw_df = with_expressions(
            repartition_for_parsing(envelopes),
            topic="''",
            partition_no="0",
            offset_no="0L",
        )
        parsed_df = parse_messages(raw_df).drop("event_id")
        source_table_expr = js.string(
            js.extract_path("document", ".payload.source.table")
        )
        table_expr = f"coalesce({source_table_expr}, '{self.store.entities[0].name}')"
        routed_df = with_expressions(
            parsed_df,
            topic=f"concat({quote(get_topic_name(self.topic_prefix, ''))}, {table_expr})",
        )
        replay_df = with_event_id(routed_df).withColumn(
            "replay_order", to_sort_key(envelopes, "arrival")
        )
        return self._ingest(replay_df)

    def _ingest(
        self,
        parsed_df: DataFrame,
        tag: str | None = None,
        quarantines: bool = True,
        on_outcomes: Callable[[DataFrame], object] | None = None,
    ) -> BatchReport:
        store, start_time = self.store, time.monotonic()
        with held(self._outcomes(parsed_df), "entity") as batch_df:
            counts_by_entity = dict(batch_df.groupBy("entity").count().collect())
            rejected_count = counts_by_entity.pop(None, 0)
            entities = [
                entity for entity in store.entities if entity.name in counts_by_entity
            ]
            append_tasks = [
                partial(self._append_bronze, batch_df, entity, tag)
                for entity in entities
            ]
            if rejected_count and quarantines:
                append_tasks.append(partial(self._append_quarantine, batch_df, tag))
            run_concurrently(store.spark, append_tasks)
            merge_tasks = [
                partial(self._merge, batch_df, entity, tag, on_outcomes)
                for entity in entities
            ]
            merge_results = run_concurrently(store.spark, merge_tasks)
            if on_outcomes:
                reasons_df = batch_df.where("entity IS NULL").selectExpr(
                    "event_id", "rejection.error_type AS reason"
                )
                on_outcomes(materialize(reasons_df))

        accepted_count = sum(counts_by_entity.values())
        counts = IngestCounts(
            accepted_count + rejected_count,
            accepted_count,
            accepted_count,
            rejected_count,
        )
        report = BatchReport(counts, dict(merge_results), time.monotonic() - start_time)
        self.counts += counts
        log.info("ingested a batch in %.1f s: %s", report.seconds, counts)
        if self.on_batch:
            self.on_batch(report)
        return report

    def _outcomes(self, parsed_df: DataFrame) -> DataFrame:
        """Validate messages into Bronze rows with typed values. Invalid ones get a ``rejection`` and a null entity."""
        entities = self.store.entities
        return with_bronze_columns(validate_messages(parsed_df, entities)).selectExpr(
            *[name for name in schemas.BRONZE.names if name != "entity"],
            "if(reason IS NULL, entity, NULL) AS entity",
            *map(typed_fields, entities),
            "image_members AS present",
            f"{quarantine_entry(entities)} AS rejection",
            "arrival",
            *_replay_order_columns(parsed_df),
        )

    def _append_bronze(
        self, batch_df: DataFrame, entity: Entity, tag: str | None
    ) -> None:
        df = filter_by_entities(batch_df, entity).selectExpr(
            *schemas.BRONZE.names, *_replay_order_columns(batch_df)
        )
        self.store.bronze(entity.name).append(df, tag)

    def _append_quarantine(self, batch_df: DataFrame, tag: str | None) -> None:
        self.store.append_quarantine(
            batch_df.where("entity IS NULL").select("rejection.*"), tag
        )

    def _merge(
        self,
        batch_df: DataFrame,
        entity: Entity,
        tag: str | None,
        on_outcomes: Callable[[DataFrame], object] | None,
    ) -> tuple[str, MergeStats]:
        value_exprs = [
            f"{typed_fields(entity)}.{identifier(name)}" for name in entity.value_names
        ]
        changes = build_change_records(
            filter_by_entities(batch_df, entity), entity, value_exprs, "arrival"
        )
        table = self.store.silver(entity.name)

        def report(replayed_df: DataFrame) -> None:
            key_exprs = [
                f"'{entity.name}' AS entity",
                f"string({identifier(entity.key)}) AS row_key",
            ]
            on_outcomes(
                with_event_id(
                    replayed_df.selectExpr(
                        "arrival.*", *key_exprs, "op", "outcome", "turn"
                    )
                )
            )

        return entity.name, (
            table.apply_and_report(changes, report, tag)
            if on_outcomes
            else table.apply(changes, tag)
        )


def _parse_with_arrival_order(messages: DataFrame) -> DataFrame:
    return parse_messages(
        repartition_for_parsing(messages).withColumn(
            "arrival", F.struct(*ARRIVAL_ORDER)
        )
    )


def _replay_order_columns(df: DataFrame) -> list[str]:
    """Return the replay order columns present in ``df``. Only replayed messages have them."""
    return [name for name in schemas.REPLAY_ORDER.names if name in df.columns]
