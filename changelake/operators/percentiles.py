"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module builds a histogram
first and ranks it using timelines, which distribute a large group across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.operators.skew import materialize_if_large
from changelake.operators.timelines import Timelines, sum_after, sum_before


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with ``count``, ``min``, ``max``, ``total`` and a column for each of ``percentiles``.

    Percentile p is the value at zero-based rank p * (count - 1), with linear interpolation. ``value`` and
    ``weight`` (the row's frequency) are SQL expressions. Nulls are ignored, and decimals stay exact.
    """
    histogram = df.groupBy(*keys, F.expr(f"{value} AS value")).agg(
        F.expr(f"sum({weight}) AS times")
    )
    timelines = Timelines.of(
        materialize_if_large(histogram.where("value IS NOT NULL")), keys, ["value"]
    )
    ranked = timelines.scan(below=sum_before("times"), above=sum_after("times")).rows
    return ranked.groupBy(*keys).agg(
        F.expr("coalesce(sum(times), 0) AS count"),
        F.expr("min(value) AS min"),
        F.expr("max(value) AS max"),
        F.expr("sum(value * times) AS total"),
        *[
            F.expr(_percentile(quantile)).alias(name)
            for name, quantile in percentiles.items()
        ],
    )


def _percentile(quantile: float) -> str:
    rank = f"({quantile}BD * (below + times + above - 1))"
    lower, upper = (
        f"max(if(below <= {round_func}({rank}), value, NULL))"
        for round_func in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({rank} % 1)"
