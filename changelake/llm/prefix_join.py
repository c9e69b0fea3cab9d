"""Sort-merge range join of keys to their matching prefixes, using only DataFrame operations.

In sorted order, the keys that start with a prefix form an interval, and any two intervals are nested or disjoint.
A sweep over the endpoints therefore only needs a stack. Each key reads the stack at its position in the sweep.

The key space is range-partitioned, with a bounded share of the prefixes per range. To handle skewed keys and prefixes,
each range is salted into buckets in proportion to its key count, and its sweep is replicated to every bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.columns import count_below
from changelake.scratch import materialize

PREFIXES_PER_RANGE = 1024
# Caps the range boundaries and the broadcast table of bucket counts. With more prefixes, the ranges grow instead.
MAX_CUTS = 8192
_LANES_PER_PARTITION = 16


def find_matching_prefixes(
    points: DataFrame, prefixes: DataFrame, prefixes_per_range: int = PREFIXES_PER_RANGE
) -> DataFrame:
    """Return each ``point`` with ``stack``, the ``value`` of every prefix matching its key, shortest prefix first.

    ``points`` has columns ``key`` and ``point``, and is scanned twice. ``prefixes`` has a unique ``key`` and a ``value``.
    Keys must be non-null, valid UTF-8. Each range holds about ``prefixes_per_range`` prefixes.
    """
    prefixes = materialize(prefixes.selectExpr("cast(key AS binary) AS key", "value"))
    stride = max(prefixes_per_range, 2 * prefixes.count() // MAX_CUTS)
    boundaries = sorted(
        row.key
        for row in prefixes.where(f"pmod(xxhash64(key), {stride}) = 0").take(MAX_CUTS)
    )
    boundaries_col = F.lit(boundaries).cast("array<binary>")

    def get_range(key: str):
        return count_below(boundaries_col, len(boundaries), F.col(key))

    # Byte FF never occurs in UTF-8, so an interval's end sorts after all keys in it and equals no other key.
    intervals = prefixes.withColumn("end", F.expr("concat(key, X'FF')"))
    events = _sweep_intervals(
        intervals.withColumn(
            "range", F.explode(F.sequence(get_range("key"), get_range("end")))
        )
    )
    points = points.selectExpr("cast(key AS binary) AS key", "point").withColumn(
        "range", get_range("key")
    )
    return _merge(points, events)


def _sweep_intervals(intervals: DataFrame) -> DataFrame:
    """Compute the ``stack`` of open intervals after each endpoint ``key``, within each ``range``."""
    endpoints_sql = (
        "inline(array(struct(key, 1 AS step), struct(end AS key, -1 AS step)))"
    )
    endpoints = intervals.selectExpr("range", "value", endpoints_sql)
    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_depth = endpoints.withColumn("depth", F.sum("step").over(window).cast("int"))
    max_depth = with_depth.agg(F.max("depth")).first()[0] or 1
    # Each stack level holds the last value pushed at that depth; levels above the current depth have been popped.
    levels = [
        F.last(
            F.when(F.expr(f"step = 1 AND depth = {level}"), F.col("value")),
            ignorenulls=True,
        ).over(window)
        for level in range(1, max_depth + 1)
    ]
    return with_depth.select(
        "range", "key", F.slice(F.array(*levels), 1, F.col("depth")).alias("stack")
    )


def _merge(points: DataFrame, events: DataFrame) -> DataFrame:
    total_buckets = _LANES_PER_PARTITION * int(
        points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = materialize(points.groupBy("range").count())
    fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    buckets = F.broadcast(
        counts.select("range", F.ceil(fraction * total_buckets).alias("lanes"))
    )

    salted = points.join(buckets, "range").selectExpr(
        "*", "pmod(xxhash64(point), lanes) AS lane", "true AS is_point"
    )
    replicated = events.join(buckets, "range").selectExpr(
        "*", "explode(sequence(0L, lanes - 1)) AS lane", "false AS is_point"
    )
    window = Window.partitionBy("range", "lane").orderBy("key", "is_point")
    stack = F.last("stack", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = salted.unionByName(replicated, allowMissingColumns=True).withColumn(
        "stack", stack
    )
    return merged.where("is_point").selectExpr(
        "point", "coalesce(stack, array()) AS stack"
    )
