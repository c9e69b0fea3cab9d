"""Traffic metrics: operation counts, latency, changed keys, hot keys and payload field profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.entities import ENTITIES, Entity
from changelake.functions import json_values as js
from changelake.functions.frames import find_first_column, with_expressions
from changelake.functions.sql_text import case_when, quote, quote_all
from changelake.operators.changelog import migrate_legacy_columns
from changelake.operators.classify import case_by_entity, entity_from_topic
from changelake.operators.envelopes import envelope_field_sql
from changelake.operators.percentiles import exact_percentiles

# Display names for the CDC operation codes.
OPERATION_NAMES = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT_READ"}

LATENCY_LEVELS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_LATENCY_MS = "unix_millis(ingested_at) - ts_ms"

# Sketch sizes. Respective errors: 0.1% in rank, about 0.8% of a distinct count and 0.02% of a topic's messages.
_PERCENTILE_ACCURACY = 1_000
_HLL_LOG_BUCKETS = 14
_TRACKED_KEYS = 10_000
# Pre-aggregate each topic's sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 64


def velocity_audit(changelog: DataFrame) -> DataFrame:
    """Return the event count and the first and latest ingest time for each operation type.

    Legacy column names are supported. The result is empty if the operation column is missing, and its
    timestamps are null if the timestamp column is missing.
    """
    changelog = migrate_legacy_columns(changelog)
    op_col = find_first_column(changelog, "op")
    time_col = find_first_column(changelog, "ingested_at")
    events = (changelog if op_col else changelog.limit(0)).selectExpr(
        f"string({op_col or 'NULL'}) AS operation_type",
        f"try_cast({time_col or 'NULL'} AS timestamp) AS seen_at",
    )
    return events.groupBy("operation_type").agg(*_velocity_aggregates())


def velocity_by_entity(changelog: DataFrame) -> DataFrame:
    """Return :func:`velocity_audit` metrics per Bronze entity, plus each operation's count of distinct ingest dates."""
    events = changelog.withColumnsRenamed(
        {"op": "operation_type", "ingested_at": "seen_at"}
    )
    date_count = F.count_distinct("partition_date").alias("partition_dates")
    return events.groupBy("entity", "operation_type").agg(
        *_velocity_aggregates(), date_count
    )


def _velocity_aggregates() -> tuple[Column, ...]:
    name_sql = case_when(
        "operation_type",
        {code: quote(name) for code, name in OPERATION_NAMES.items()},
        "'UNKNOWN'",
    )
    return (
        F.expr(f"{name_sql} AS operation_name"),
        F.expr("count(*) AS event_count"),
        F.expr("min(seen_at) AS first_seen_at"),
        F.expr("max(seen_at) AS latest_seen_at"),
    )


def latency_stats(
    df: DataFrame, latency_ms: str, elapsed_seconds: Column, weight: str = "1"
) -> DataFrame:
    """Return one row with the event count, throughput and exact latency statistics (rounded to two decimals)."""
    statistics = exact_percentiles(
        df, [], f"cast({latency_ms} AS decimal(23, 3))", LATENCY_LEVELS, weight
    )
    mean = "cast(total AS decimal(28, 3)) / count"
    metrics = {
        "min": "min",
        "mean": mean,
        **{name: name for name in LATENCY_LEVELS},
        "max": "max",
    }
    return statistics.withColumn(
        "total_time_sec", elapsed_seconds.cast("double")
    ).selectExpr(
        "count AS events_processed",
        "total_time_sec",
        "if(total_time_sec = 0, 0D, count / total_time_sec) AS throughput_eps",
        *[f"double(round({expr}, 2)) AS {name}_ms" for name, expr in metrics.items()],
    )


def ingest_latency(changelog: DataFrame) -> DataFrame:
    """Compute changelog throughput and exact latency from the source timestamp to ingestion."""
    duration = changelog.selectExpr(
        "(unix_millis(max(ingested_at)) - unix_millis(min(ingested_at))) / 1000"
    ).scalar()
    return latency_stats(changelog, _LATENCY_MS, duration)


def daily_latency_estimates(changelog: DataFrame) -> DataFrame:
    """Summarise latency per entity and ingest date, approximating percentiles with a fixed-size sketch."""
    latency = F.expr(_LATENCY_MS)
    estimates = F.percentile_approx(
        latency, list(LATENCY_LEVELS.values()), _PERCENTILE_ACCURACY
    )
    return changelog.groupBy("entity", "partition_date").agg(
        F.count("*").alias("events"),
        F.min(latency).alias("min_ms"),
        F.max(latency).alias("max_ms"),
        *[
            estimates[index].cast("double").alias(f"{name}_ms")
            for index, name in enumerate(LATENCY_LEVELS)
        ],
    )


def changed_key_estimates(changelog: DataFrame) -> DataFrame:
    """Estimate distinct keys per entity for each ingest date and its trailing 7-day window, from daily HLL sketches."""
    # Hash the keys first so that empty strings are counted; the sketch would otherwise skip them.
    daily_sketches = changelog.groupBy("entity", "partition_date").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(F.xxhash64("row_key"), _HLL_LOG_BUCKETS).alias("keys"),
    )
    rolling_estimates = (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("entity", F.date_add("partition_date", "age").alias("partition_date"))
        .agg(
            F.expr("max(events) FILTER (WHERE age = 0) AS events"),
            F.expr("max(hll_sketch_estimate(keys)) FILTER (WHERE age = 0) AS keys_day"),
            F.expr("hll_sketch_estimate(hll_union_agg(keys)) AS keys_7d"),
        )
    )
    return rolling_estimates.where("events IS NOT NULL")


def hot_key_estimates(
    messages: DataFrame, min_share: float = 0.002, min_messages: int = 10
) -> DataFrame:
    """Find keys with at least ``min_messages`` messages and at least ``min_share`` of their topic's keyed messages.

    Frequent-item sketches are built in a single pass, so only sketches are shuffled, not keys. They never
    underestimate, so there are no false negatives, but keys just below the threshold may be included.
    """
    max_tracked = max(_TRACKED_KEYS, int(20 / min_share))
    partial_sketches = (
        messages.where("msg_key IS NOT NULL")
        .groupBy("topic", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"approx_top_k_accumulate(msg_key, {max_tracked}) AS sketch"),
        )
    )
    topic_sketches = partial_sketches.groupBy("topic").agg(
        F.sum("messages").alias("topic_messages"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_keys = topic_sketches.selectExpr(
        "topic",
        "topic_messages",
        f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)})) AS (msg_key, estimated_messages)",
    )
    is_hot_key = f"estimated_messages >= greatest({min_share}BD * topic_messages, {min_messages})"
    return top_keys.where(is_hot_key).select(
        "topic", "msg_key", "topic_messages", "estimated_messages"
    )


def field_profile(
    parsed: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count ``after`` fields by topic and JSON type, with first and last seen times, and flag the declared ones."""
    fields = f"explode({envelope_field_sql('.after', js.MEMBERS_TYPE)}) AS (field_name, member)"
    profile = (
        parsed.selectExpr("topic", "broker_ts", fields)
        .groupBy(
            "topic", "field_name", F.expr(f"{js.type_name('member')} AS json_type")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen_at"),
            F.max("broker_ts").alias("last_seen_at"),
        )
    )
    is_declared = case_by_entity(
        entities, lambda entity: f"field_name IN ({quote_all(entity.field_names)})"
    )
    entity_profile = with_expressions(profile, entity=entity_from_topic(entities))
    return with_expressions(
        entity_profile, is_declared=f"({is_declared}) IS TRUE"
    ).drop("entity")
