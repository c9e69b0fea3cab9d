"""DataFrame helpers shared across jobs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.sql_text import identifier

# Parsing this much compressed JSON on one core takes about as long as starting a shuffle.
_BYTES_PER_PARSING_TASK = 512 << 10
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def with_expressions(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` past this point. These columns are always computed.

    Spark pushes a filter down to the scan by inlining the expressions it references. Across several decoding
    stages, this multiplies the plan size and reparses each string once per reference. Spark doesn't inline
    generator output, so a single-row generator acts as a barrier.
    """
    column_list = ", ".join(map(identifier, columns))
    return rows.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive decoded columns using a zero-or-one-row generator; see :func:`with_pushdown_barrier`."""
    return rows.selectExpr(
        "*", f"explode(CASE WHEN {condition} THEN array(true) END) AS _kept"
    ).drop("_kept")


def find_first_column(rows: DataFrame, *candidates: str) -> str | None:
    """Return the first candidate column name present in ``rows``, or None."""
    return next((name for name in candidates if name in rows.columns), None)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions involving it."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def create_counters_df(
    spark: SparkSession, rows: Sequence[Sequence[float]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from numeric literals, so reading it doesn't require a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total source size from plan statistics, without running a job. Very large if unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def repartition_for_parsing(
    rows: DataFrame, input_bytes: int | None = None
) -> DataFrame:
    """Repartition input that has too few file splits to use all cores. Larger input is not shuffled.

    Streaming DataFrames have no size estimate, so callers must pass ``input_bytes`` for them.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = input_bytes or estimate_input_bytes(rows)
    num_partitions = min(cores, math.ceil(size / _BYTES_PER_PARSING_TASK))
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size < cores * _MIN_SPLIT_BYTES
        else rows
    )
