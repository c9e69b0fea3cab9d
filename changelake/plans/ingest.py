"""Jobs that ingest raw broker messages into the lakehouse."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import schemas
from changelake.entities import (
    ENTITIES,
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    Entity,
    get_topic_name,
)
from changelake.functions.frames import create_counters_df
from changelake.operators import classify, deliveries, reconcile, traffic
from changelake.operators.changelog import with_bronze_columns
from changelake.operators.envelopes import ARRIVAL_ORDER
from changelake.operators.quarantine import quarantine_entry
from changelake.operators.skew import held
from changelake.plans.silver import restored
from changelake.session import run_concurrently
from changelake.sources.streams import table_backlog
from changelake.sources.tables import read_for_parsing, read_table, table_folder
from changelake.store.gold import GoldReports
from changelake.store.lakehouse import Lakehouse
from changelake.store.maintenance import verify_rebuild
from changelake.streaming.ingest import BatchReport, Ingest
from changelake.streaming.service import IngestService, ServiceConfig

TOPIC_PREFIX = "depot"


def stream_stored_messages(ingest: Ingest, data_dir: str, batches: int = 1) -> None:
    """Ingest unprocessed message files in arrival order, using at least ``batches`` micro-batches."""
    ingest.drain(
        table_backlog(ingest.store.spark, data_dir, "cdc_messages"), min_batches=batches
    )


def _ingest_topic(
    store: Lakehouse, data_dir: str, entity: Entity, topic_prefix: str
) -> Lakehouse:
    """Ingest one entity's topic. No other subscribed topic can write to that entity's tables."""
    messages = read_table(store.spark, data_dir, "cdc_messages")
    Ingest(store, topic_prefix).process(
        messages.where(F.col("topic") == get_topic_name(topic_prefix, entity.name))
    )
    return store


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Ingest the message stream into quarantine, Bronze and Silver, and return Silver including tombstones."""
    store = Lakehouse(spark, store_dir)
    stream_stored_messages(Ingest(store, topic_prefix), data_dir)
    return store.current_state()


def broker_live_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
    broker: str | None = None,
    group: str = ServiceConfig.group,
) -> DataFrame:
    """Start the ingest service, stop it gracefully once it has caught up, and return its progress per partition.

    If no ``broker`` address is given, the stored messages are used as the source.
    """
    source = broker or table_folder(spark, data_dir, "cdc_messages").path
    service = IngestService(
        spark,
        ServiceConfig(
            source, topic_prefix, store_dir, group, interval="200 milliseconds"
        ),
    )
    run = service.start()
    try:
        run.query.processAllAvailable()
    finally:
        run.stop()
    return deliveries.partition_progress(
        service.store.changelog(), service.store.quarantine().read()
    )


def ingest_throughput(
    spark: SparkSession,
    data_dir: str,
    topic_prefix: str = TOPIC_PREFIX,
    batches: int = 3,
) -> DataFrame:
    """Benchmark ingestion on this cluster: accepted events per second and per-event latency to the Silver commit.

    Messages are streamed into a scratch store using the configured batch size and at least ``batches``
    micro-batches. Latency is measured from the start of a message's batch and excludes staging the stream's input.
    """
    reports: list[BatchReport] = []
    stream_stored_messages(
        Ingest(Lakehouse(spark), topic_prefix, reports.append), data_dir, batches
    )
    timings = create_counters_df(
        spark,
        [
            (report.counts.silver_upserts, 1000 * report.seconds)
            for report in reports
            if report.counts.silver_upserts
        ],
        schemas.columns(events=schemas.LONG, latency_ms=schemas.NUMBER),
    )
    elapsed_seconds = F.lit(sum(report.seconds for report in reports))
    metrics = traffic.latency_stats(
        timings, "latency_ms", elapsed_seconds, weight="events"
    )
    return metrics.withColumn("batches", F.lit(len(reports)).cast("bigint"))


def offline_replay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Replay saved payloads without their topic, partition or offset, save the Gold reports, and return the counts."""
    store = Lakehouse(spark, store_dir)
    messages = read_table(spark, data_dir, "cdc_messages").where(
        "msg_value IS NOT NULL"
    )
    envelopes = messages.select(
        "msg_value", "broker_ts", F.struct(*ARRIVAL_ORDER).alias("arrival")
    )
    counts = Ingest(store, topic_prefix).replay_saved(envelopes).counts
    GoldReports(store).save()
    return store.current_state().selectExpr(
        *[f"{count}L AS {name}" for name, count in asdict(counts).items()],
        *[
            f"count_if(entity = '{entity.name}' AND NOT is_deleted) AS live_{entity.name}"
            for entity in store.entities
        ],
        "count_if(is_deleted) AS tombstones",
    )


def messages_to_revenue_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Ingest raw messages into Bronze and Silver, and return revenue by customer and status."""
    store = _ingest_topic(Lakehouse(spark, store_dir), data_dir, ORDERS, topic_prefix)
    return GoldReports(store).revenue_summary()


def messages_to_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Ingest raw messages into Bronze and Silver, and return the items that need reordering."""
    store = _ingest_topic(
        Lakehouse(spark, store_dir), data_dir, INVENTORY, topic_prefix
    )
    return GoldReports(store).low_stock_alerts()


def end_to_end_verify(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Ingest the orders topic and verify that each probe insert reached Silver on time with the expected values."""
    store = _ingest_topic(Lakehouse(spark, store_dir), data_dir, ORDERS, topic_prefix)
    topic = get_topic_name(topic_prefix, ORDERS.name)
    return reconcile.verify_probes(
        read_table(spark, data_dir, "order_probes"),
        store.bronze(ORDERS.name).read().where(F.col("source_topic") == topic),
        store.quarantine().read().where(F.col("topic") == topic),
        store.silver(ORDERS.name).live(),
    )


def silver_rebuild_check(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Ingest the message stream, then verify for each key that Silver can be rebuilt from the same store's Bronze."""
    store = Lakehouse(spark, store_dir)
    stream_stored_messages(Ingest(store, topic_prefix), data_dir)
    return verify_rebuild(store)


def entity_onboarding(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    topic_prefix: str = TOPIC_PREFIX,
    entity: Entity = SHIPMENTS,
) -> DataFrame:
    """Onboard an entity using only its declaration, ingest its topic and return its Silver table."""
    store = _ingest_topic(
        Lakehouse(spark, store_dir, [*ENTITIES, entity]), data_dir, entity, topic_prefix
    )
    return store.silver(entity.name).read().drop("last_synced_at", "last_batch_id")


def message_merge_results(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge messages from all topics into existing Silver tables, and return the result for each delivery."""
    store = Lakehouse(spark, store_dir)
    run_concurrently(
        spark, [partial(restored, store, data_dir, entity) for entity in store.entities]
    )
    return Ingest(store, TOPIC_PREFIX).process_with_results(
        read_table(spark, data_dir, "cdc_messages")
    )


def bronze_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append accepted messages from all topics to Bronze, and read them back."""
    store = Lakehouse(spark, store_dir)
    accepted = classify.filter_accepted(
        classify.classify(read_for_parsing(spark, data_dir, "cdc_messages"))
    )
    with held(
        with_bronze_columns(accepted).selectExpr(*schemas.BRONZE.names), "entity"
    ) as bronze_rows:
        store.append_changelog(bronze_rows)
    return store.changelog()


def quarantine_write(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append rejected messages from all topics to the quarantine files, and read them back."""
    store = Lakehouse(spark, store_dir)
    rejected = classify.rejected(
        classify.classify(read_for_parsing(spark, data_dir, "cdc_messages"))
    )
    store.append_quarantine(
        rejected.selectExpr(f"{quarantine_entry()} AS entry").select("entry.*")
    )
    entries = store.quarantine().read().drop("day")
    return entries.withColumnsRenamed(
        {"partition": "partition_no", "offset": "offset_no", "key": "row_key"}
    )
