"""Data-skipping filters that prune stored rows unaffected by a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
_GROUPS_PER_DOUBLING = 8


def build_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate on the integer ``column`` that matches all its values in ``batch`` with few false positives.

    It has up to :data:`MAX_RANGES` ranges, which can be checked against Parquet statistics, so an outlier adds a
    narrow range instead of widening the main one. Values are bucketed by the logarithm of their distance from the
    median, which gives at most about a thousand buckets, and the widest gaps between buckets are excluded.
    """
    median = batch.agg(F.percentile_approx(column, 0.5, 100)).first()[0]
    if median is None:
        return F.lit(False)
    distance = F.col(column).cast("double") - median
    bucket = F.signum(distance) * F.ceil(
        _GROUPS_PER_DOUBLING * F.log2(1 + F.abs(distance))
    )
    bucket_bounds = (
        batch.dropna(subset=column).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    mins, maxes = zip(*sorted(row[1:] for row in bucket_bounds.collect()))
    gap_indices = sorted(
        range(1, len(mins)), key=lambda index: maxes[index - 1] - mins[index]
    )[: MAX_RANGES - 1]
    splits = [
        0,
        *sorted(index for index in gap_indices if mins[index] > maxes[index - 1] + 1),
        len(mins),
    ]
    ranges = [
        f"{column} BETWEEN {mins[start]}L AND {maxes[end - 1]}L"
        for start, end in zip(splits, splits[1:])
    ]
    return F.expr(" OR ".join(ranges))
