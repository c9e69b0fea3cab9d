"""Helpers for passing text to Python workers in size-limited Arrow batches."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from changelake.functions.frames import repartition_for_parsing

# Byte limits for each Arrow batch a task receives, and for each slice it converts to Python objects.
BATCH_BYTES = 8 << 20
SLICE_BYTES = 2 << 20

# The JMX equivalent of ``jcmd <pid> System.trim_native_heap``, and the errors thrown by JVMs that don't support it.
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"
_TRIM_COMMAND = "systemTrimNativeHeap"
_COMMAND_NOT_FOUND_ERRORS = (
    "javax.management.InstanceNotFoundException",
    "javax.management.ReflectionException",
)


def prepare_text_input(rows: DataFrame) -> DataFrame:
    """Repartition small input across cores and set the session's Arrow batch size limit if it is unset.

    Executors never release the buffers allocated for their largest batch, in either the JVM or the Python workers.
    """
    conf = rows.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, str(BATCH_BYTES))
    return repartition_for_parsing(rows)


def release_memory() -> None:
    """Release this process's freed memory to the OS, since the allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def release_executor_memory(spark: SparkSession) -> None:
    """Request garbage collection in each executor JVM so it releases unused heap to the OS.

    Otherwise the heap stays large after joins and sorts, even when nearly empty, leaving too little memory for
    the Python workers in later stages.
    """
    cores = spark.sparkContext.defaultParallelism
    spark.range(cores, numPartitions=cores).selectExpr(
        "java_method('java.lang.System', 'gc')"
    ).collect()


def release_session_memory(spark: SparkSession) -> None:
    """Release memory left over from completed jobs in the driver's Python process and JVM to the OS.

    The JVM's allocator retains native memory, such as that used for compilation, so it accumulates across jobs.
    Garbage collection doesn't release it. JVMs without the trim command only run garbage collection.
    """
    # Collect in Python first, since unreachable Python objects keep plans and broadcasts alive in the JVM.
    gc.collect()
    release_memory()
    spark._jvm.java.lang.System.gc()
    try:
        _run_jvm_command(spark, _TRIM_COMMAND)
    except Py4JJavaError as error:
        if not any(name in str(error) for name in _COMMAND_NOT_FOUND_ERRORS):
            raise


def _run_jvm_command(spark: SparkSession, command: str) -> None:
    java_lang = spark._jvm.java.lang
    args = spark.sparkContext._gateway.new_array(java_lang.Object, 4)
    args[0], args[1] = spark._jvm.javax.management.ObjectName(_JVM_COMMANDS), command
    # Py4J can't access methods of JVM-internal classes, so look this one up on the public interface.
    methods = java_lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        java_lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )


def sanitize_text(column: Column | str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, applying :func:`sanitize_text` to the text."""
    return docs.select("doc_id", sanitize_text("text").alias("text"))


def build_output_schema(
    rows: DataFrame, passthrough_cols: list[str], new_cols_ddl: str
) -> StructType:
    """Build a schema from the ``passthrough_cols`` of ``rows``, followed by the columns in ``new_cols_ddl``."""
    return StructType(
        [
            *(rows.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(new_cols_ddl),
        ]
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def map_texts(
    text: Column | str,
    func: Callable[[list[str]], pa.Array],
    return_type: DataType | str,
) -> Column:
    """Map each :func:`sanitize_text` result to one value, passing ``func`` a few megabytes of text at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in slice_by_bytes(texts)]
        )
        release_memory()
        return values

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into a filter and evaluate it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )
