"""Audit broker deliveries to the changelog: key history, duplicates, offset gaps and partition progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.frames import filter_without_pushdown
from changelake.operators.changelog import LOG_ARRIVAL_COLUMNS, POSITION_COLUMNS
from changelake.operators.quarantine import read_lines
from changelake.operators.skew import materialize_if_large
from changelake.operators.timelines import Timelines, previous, rows_before

_PARTITION_KEYS = ("topic", "partition_no")
_ENTITY_DAY_KEYS = ["entity", "partition_date"]

# Offsets are dense, so pack them into 64-bit bitmaps to reduce shuffle size.
_BITMAP_BASE_SQL = "offset_no & -64 AS base"
_BITMAP_BITS_SQL = "bit_or(shiftleft(1L, int(offset_no & 63))) AS bits"


def get_key_history(log_df: DataFrame, entity: str, key: str) -> DataFrame:
    """Return all logged changes for one key, numbered in arrival order."""
    output_columns = [
        "event_id",
        "op",
        *POSITION_COLUMNS,
        "ingested_at",
        "before_json",
        "after_json",
    ]
    changes_df = log_df.where(
        (F.col("entity") == entity) & (F.col("row_key") == key)
    ).select("row_key", *output_columns)
    numbered_df = (
        Timelines.of(changes_df, ["row_key"], LOG_ARRIVAL_COLUMNS)
        .scan(earlier=rows_before())
        .rows
    )
    return numbered_df.selectExpr("earlier + 1 AS arrival_no", *output_columns)


def find_duplicate_deliveries(log_df: DataFrame) -> DataFrame:
    """Return the messages that were appended more than once."""
    deliveries_df = log_df.groupBy("event_id").agg(
        F.min_by(F.struct("entity", "row_key"), "ingested_at").alias("first"),
        F.count("*").alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        # collect_set avoids the second shuffle of a distinct count, and the number of dates bounds its size.
        F.size(F.collect_set("partition_date")).cast("bigint").alias("partition_dates"),
    )
    return deliveries_df.where("deliveries > 1").select(
        "event_id", "first.*", *deliveries_df.columns[2:]
    )


def find_multi_partition_keys(log_df: DataFrame) -> DataFrame:
    """Return keys whose changes span multiple topic partitions, across which the broker does not guarantee order."""
    partition_counts_df = log_df.groupBy(
        "entity", "row_key", "source_topic", "partition_no"
    ).count()
    key_counts_df = partition_counts_df.groupBy("entity", "row_key").agg(
        F.count("*").alias("partitions"),
        F.sum("count").alias("events"),
        (F.sum("count") - F.max("count")).alias("events_off_main_partition"),
    )
    return key_counts_df.where("partitions > 1")


def daily_activity(log_df: DataFrame) -> DataFrame:
    """Count rows, distinct messages and distinct keys per entity, ingest date and operation."""
    return log_df.groupBy(*_ENTITY_DAY_KEYS, "op").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("row_key").alias("distinct_keys"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("latest_seen_at"),
    )


def compaction_report(log_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Report row counts before and after compaction, and the compacted LSN range, per entity and ingest date."""
    before_df = log_df.selectExpr(*_ENTITY_DAY_KEYS, "false AS is_copy")
    after_df = compacted_df.selectExpr(*_ENTITY_DAY_KEYS, "true AS is_copy", "cdc_lsn")
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(_ENTITY_DAY_KEYS)
        .agg(
            F.expr("count_if(NOT is_copy) AS rows_before"),
            F.expr("count_if(is_copy) AS rows_after"),
            F.expr("count_if(NOT is_copy) - count_if(is_copy) AS rows_removed"),
            F.expr("min(cdc_lsn) AS min_lsn"),
            F.expr("max(cdc_lsn) AS max_lsn"),
        )
    )


def _union_message_offsets(log_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Union the topic, partition and offset of all Bronze and quarantine rows, with an ``accepted`` flag."""
    accepted_df = log_df.selectExpr(
        "source_topic AS topic", "partition_no", "offset_no", "true AS accepted"
    )
    return accepted_df.union(
        quarantine_df.selectExpr("topic", "partition", "offset", "false")
    )


def find_offset_gaps(log_df: DataFrame, quarantine_lines_df: DataFrame) -> DataFrame:
    """Return the ranges between processed broker offsets that are missing from both Bronze and the quarantine."""
    entries_df = read_lines(quarantine_lines_df, ["topic", "partition", "offset"])
    quarantine_offsets_df = filter_without_pushdown(
        entries_df, "topic IS NOT NULL AND partition IS NOT NULL AND offset IS NOT NULL"
    )
    bitmaps_df = (
        _union_message_offsets(log_df, quarantine_offsets_df)
        .groupBy(*_PARTITION_KEYS, F.expr(_BITMAP_BASE_SQL))
        .agg(F.expr(_BITMAP_BITS_SQL))
    )

    def decode_offsets(bitmap_sql: str) -> str:
        return f"transform(filter(sequence(0, 63), bit -> getbit({bitmap_sql}, bit) = 1), bit -> base + bit)"

    starts_sql = decode_offsets("bits & ~shiftleft(bits, 1)")
    ends_sql = decode_offsets("bits & ~shiftrightunsigned(bits, 1)")
    ranges_df = bitmaps_df.selectExpr(
        *_PARTITION_KEYS,
        f"inline(arrays_zip({starts_sql}, {ends_sql})) AS (run_start, run_end)",
    )
    timelines = Timelines.of(
        materialize_if_large(ranges_df), _PARTITION_KEYS, ["run_start"]
    )
    gaps_df = timelines.scan(handled_to=previous("run_end")).rows.where(
        "run_start - 1 > handled_to"
    )
    return gaps_df.selectExpr(
        *_PARTITION_KEYS,
        "handled_to + 1 AS gap_start",
        "run_start - 1 AS gap_end",
        "run_start - 1 - handled_to AS missing_offsets",
    )


def partition_progress(log_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return the Bronze and quarantine row counts and the offset range for each topic partition."""
    bitmaps_df = (
        _union_message_offsets(log_df, quarantine_df)
        .groupBy(*_PARTITION_KEYS, F.expr(_BITMAP_BASE_SQL))
        .agg(
            F.expr(_BITMAP_BITS_SQL),
            F.expr("count_if(accepted) AS accepted"),
            F.expr("count_if(NOT accepted) AS rejected"),
            F.expr("min(offset_no) AS least"),
            F.expr("max(offset_no) AS greatest"),
        )
    )
    return bitmaps_df.groupBy(*_PARTITION_KEYS).agg(
        F.expr("sum(accepted + rejected) AS processed"),
        F.expr("sum(accepted) AS bronze_rows"),
        F.expr("sum(rejected) AS quarantine_rows"),
        F.expr("sum(bit_count(bits)) AS distinct_events"),
        F.expr("min(least) AS first_offset"),
        F.expr("max(greatest) + 1 AS next_offset"),
    )


def state_with_log_counts(state_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Join each Silver row's latest change with the Bronze message and row counts for its key."""
    join_keys = ["entity", "row_key"]
    count_exprs = {
        "bronze_events": F.count_distinct("event_id"),
        "bronze_rows": F.count("*"),
    }
    counts_df = log_df.groupBy(join_keys).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return (
        state_df.select(*join_keys, "op", *POSITION_COLUMNS, "is_deleted")
        .join(counts_df, join_keys, "left")
        .fillna(0, list(count_exprs))
    )
