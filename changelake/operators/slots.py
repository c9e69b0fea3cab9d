"""Replication slot health metrics, computed from monitoring samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake import schemas
from changelake.entities import ENTITIES, Entity
from changelake.functions import lsn
from changelake.functions.columns import matching_condition_names
from changelake.functions.frames import filter_without_pushdown, with_expressions
from changelake.operators.skew import materialize_if_large
from changelake.operators.timelines import Timelines, lead_value, previous, sum_before

SAMPLE_ORDER = ("sampled_at", "sample_id")

# A slot has stalled if its confirmed flush LSN is the same for this many consecutive samples while the WAL advances.
MIN_STALL_SAMPLES = 3

# A run is a sequence of consecutive samples of one slot with the same confirmed flush LSN.
RUN_SCHEMA = schemas.columns(
    slot_name=schemas.TEXT,
    first_sample_id=schemas.LONG,
    started_at=schemas.TIME,
    last_seen_at=schemas.TIME,
    ended_at=schemas.TIME,
    flushed_lsn=schemas.LONG,
    samples=schemas.LONG,
    max_lag_bytes=schemas.LONG,
    first_current_lsn=schemas.LONG,
    last_current_lsn=schemas.LONG,
)


def with_positions(samples: DataFrame) -> DataFrame:
    """Add numeric current and flushed LSNs (null if unparseable) and their difference as ``lag_bytes``."""
    parsed = with_expressions(
        samples,
        current_lsn=lsn.from_hex("current_wal_lsn"),
        flushed_lsn=lsn.from_hex("confirmed_flush_lsn"),
    )
    return with_expressions(parsed, lag_bytes="current_lsn - flushed_lsn")


def filter_known_lag(samples: DataFrame) -> DataFrame:
    return filter_without_pushdown(with_positions(samples), "lag_bytes IS NOT NULL")


def latest_status(
    samples: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return each slot's latest status: activity, lag, retained WAL and the entities missing from its publication."""
    latest = samples.groupBy("slot_name").agg(
        F.max_by(F.struct("*"), F.struct(*SAMPLE_ORDER)).alias("reading")
    )
    unpublished = {
        entity.name: f"array_contains(published_tables, '{entity.name}') IS NOT TRUE"
        for entity in entities
    }
    return with_positions(latest.select("reading.*")).select(
        "slot_name",
        "sampled_at",
        F.expr("is_active IS TRUE AS is_active"),
        "current_lsn",
        "flushed_lsn",
        "lag_bytes",
        F.expr(f"current_lsn - {lsn.from_hex('restart_lsn')} AS retained_bytes"),
        matching_condition_names(unpublished).alias("missing_tables"),
    )


def movements(samples: DataFrame) -> DataFrame:
    """Return the samples where a slot's confirmed flush LSN differs from its previous valid value."""
    parsed = with_positions(samples).select(
        "slot_name", *SAMPLE_ORDER, "flushed_lsn", "lag_bytes"
    )
    valid_sample = "if(flushed_lsn IS NULL, NULL, struct(flushed_lsn, sampled_at))"
    with_previous = (
        Timelines.of(parsed, ["slot_name"], SAMPLE_ORDER)
        .scan(earlier=previous(valid_sample))
        .rows
    )
    return with_previous.where("flushed_lsn != earlier.flushed_lsn").selectExpr(
        "sample_id",
        "slot_name",
        "sampled_at",
        "earlier.flushed_lsn AS previous_lsn",
        "flushed_lsn",
        "flushed_lsn - earlier.flushed_lsn AS advanced_bytes",
        "unix_millis(sampled_at) - unix_millis(earlier.sampled_at) AS elapsed_ms",
        "lag_bytes",
    )


def extend_runs(open_runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Extend each slot's open run with later samples. Only a slot's last resulting run has a null ``ended_at``."""
    single_sample_runs = filter_known_lag(samples).selectExpr(
        "slot_name",
        "sample_id AS first_sample_id",
        "sampled_at AS started_at",
        "sampled_at AS last_seen_at",
        "flushed_lsn",
        "1L AS samples",
        "lag_bytes AS max_lag_bytes",
        "current_lsn AS first_current_lsn",
        "current_lsn AS last_current_lsn",
    )
    partial_runs = materialize_if_large(
        single_sample_runs.unionByName(open_runs.drop("ended_at"))
    )
    is_run_start = "NOT flushed_lsn <=> earlier_lsn"
    is_run_end = "NOT flushed_lsn <=> next.flushed_lsn"
    numbered = (
        Timelines.of(partial_runs, ["slot_name"], ["started_at", "first_sample_id"])
        .scan(
            earlier_lsn=previous("flushed_lsn"),
            next=lead_value("struct(flushed_lsn, started_at)"),
        )
        .scan(run_no=sum_before(is_run_end))
    )
    runs = numbered.rows.groupBy("slot_name", "run_no", "flushed_lsn").agg(
        F.expr(
            f"max(first_sample_id) FILTER (WHERE {is_run_start}) AS first_sample_id"
        ),
        F.expr(
            f"max(first_current_lsn) FILTER (WHERE {is_run_start}) AS first_current_lsn"
        ),
        F.expr(
            f"max(last_current_lsn) FILTER (WHERE {is_run_end}) AS last_current_lsn"
        ),
        F.expr(f"max(next.started_at) FILTER (WHERE {is_run_end}) AS ended_at"),
        F.expr("min(started_at) AS started_at"),
        F.expr("max(last_seen_at) AS last_seen_at"),
        F.expr("sum(samples) AS samples"),
        F.expr("max(max_lag_bytes) AS max_lag_bytes"),
    )
    return runs.select(RUN_SCHEMA.names)


def filter_stalls(runs: DataFrame) -> DataFrame:
    return runs.where(
        f"samples >= {MIN_STALL_SAMPLES} AND last_current_lsn > first_current_lsn"
    )
