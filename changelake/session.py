"""Spark session setup and helpers for caching, input split sizing and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this timestamp encoding has statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One ingest batch generates more classes than the default cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results don't depend on any of the settings."""
    builder = SparkSession.builder.appName("changelake").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def splits_of_at_most(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size at ``stored_bytes``, unless the session's limit is already lower."""
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= stored_bytes
    ):
        yield
        return
    previous_limit = spark.conf.get(_SPLIT_BYTES)
    spark.conf.set(_SPLIT_BYTES, str(stored_bytes))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_BYTES, previous_limit)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all of them before returning or raising."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
