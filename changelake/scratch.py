"""Scratch space for intermediate results, under the directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from changelake.folders import Folder, TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maximum concurrent file writers per task before Spark falls back to sorting rows by partition.
OPEN_FILES = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open writer buffers one row group, which is also the smallest unit that a task can read.
_ROW_GROUP_BYTES = 8 << 20

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a new folder shared by all executors, kept until its :func:`scratch_scope` or the application ends."""
    folder = TemporaryFolder(Folder(spark, _checkpoint_root(spark)), label)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changelake-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so that long-running jobs don't leak them."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps accurate
    size statistics and column pruning.
    """
    spark = rows.sparkSession
    path = (scratch_folder(spark, "stage") / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_partitioned(rows: DataFrame, folder: Folder, partition_col: str) -> None:
    """Write ``rows`` as Parquet, partitioned by the low-cardinality ``partition_col``, without sorting first.

    By default each task buffers and sorts all its rows before writing. Concurrent writers can only be enabled
    per session, so if no limit is configured, this sets it to :data:`OPEN_FILES` for the rest of the session.
    """
    conf = rows.sparkSession.conf
    if conf.get(_OPEN_FILES_SETTING, None) is None:
        conf.set(_OPEN_FILES_SETTING, str(OPEN_FILES))
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        folder.path, partitionBy=partition_col
    )
