"""Skew-aware window functions that stay parallel when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.frames import with_expressions
from changelake.functions.sql_text import identifier, named_struct
from changelake.operators.skew import find_hot_keys
from changelake.scratch import materialize

_PRECEDING_ROWS_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


@dataclass(frozen=True)
class Scan:
    """SQL templates for a window calculation over the ``value`` of the other rows in a timeline.

    ``across`` is the window function, which must exclude the current row. ``summary`` reduces a bucket of
    a timeline to a partial aggregate that ``across`` can treat as a row value. ``combined`` merges the result
    from a row's own bucket with the result from the other buckets.
    """

    value: str
    across: str
    summary: str
    combined: str
    backwards: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return the window function's SQL for the given partition and sort columns."""
        partition = (
            f"PARTITION BY {', '.join(map(identifier, partition_by))}"
            if partition_by
            else ""
        )
        ordering = ", ".join(
            identifier(name) + (" DESC" if self.backwards else "") for name in order_by
        )
        return self.across.format(
            value=self.value, window=f"{partition} ORDER BY {ordering}"
        )


def previous(value: str) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    summary = "max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return Scan(
        value,
        "last({value}, true) " + _PRECEDING_ROWS_FRAME,
        summary,
        "coalesce({own}, {others})",
    )


def lead_value(value: str) -> Scan:
    """Build a scan for the next row's value (null for the last row). Wrap nullable values in a struct."""
    return Scan(
        value,
        "lead({value}) OVER ({window})",
        "min_by({value}, {order})",
        "coalesce({own}, {others})",
    )


def max_before(value: str) -> Scan:
    """Build a scan for the maximum value over the preceding rows."""
    return Scan(
        value,
        "max({value}) " + _PRECEDING_ROWS_FRAME,
        "max({value})",
        "greatest({own}, {others})",
    )


def max_after(value: str) -> Scan:
    """Build a scan for the maximum value over the following rows."""
    return replace(max_before(value), backwards=True)


def sum_before(value: str) -> Scan:
    """Build a scan that sums an integer or boolean value over the preceding rows (0 for the first row)."""
    window_sql = "coalesce(sum({value}) " + _PRECEDING_ROWS_FRAME + ", 0)"
    return Scan(f"bigint({value})", window_sql, "sum({value})", "{own} + {others}")


def sum_after(value: str) -> Scan:
    """Build a scan that sums an integer or boolean value over the following rows (0 for the last row)."""
    return replace(sum_before(value), backwards=True)


def rows_before() -> Scan:
    return sum_before("1")


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned by key and sorted into one timeline per key.

    ``whole`` holds the rows of non-skewed keys, which are shuffled once and scanned with plain window functions.
    ``cut`` holds the rows of hot keys, range-partitioned into buckets at sampled boundaries. For those, a scan
    combines a window within each bucket with a second window over one summary row per bucket.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    cut: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timelines:
        """Create timelines from ``df``, partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

        Rows that tie on all of these columns must be interchangeable.
        """
        hot_keys = find_hot_keys(df, keys, order_by)
        if hot_keys is None:
            return cls(tuple(keys), tuple(order_by), df)
        bucketed = materialize(
            df.where(hot_keys.holds).withColumn("_piece", hot_keys.piece)
        )
        return cls(tuple(keys), tuple(order_by), df.where(~hot_keys.holds), bucketed)

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut.drop("_piece"))
        )

    def where(self, condition: str) -> Timelines:
        """Filter rows by a SQL condition. Subsequent scans use only the matching rows."""
        bucketed = None if self.cut is None else self.cut.where(condition)
        return replace(self, whole=self.whole.where(condition), cut=bucketed)

    def scan(self, **scans: Scan) -> Timelines:
        """Add one column for each scan."""
        windows = {
            name: scan.over(self.keys, self.order) for name, scan in scans.items()
        }
        bucketed = None if self.cut is None else self._scan_in_pieces(self.cut, scans)
        return replace(
            self, whole=with_expressions(self.whole, **windows), cut=bucketed
        )

    def _scan_in_pieces(self, df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        bucket_keys = [*self.keys, "_piece"]
        sort_key = f"struct({', '.join(map(identifier, self.order))})"
        summaries = df.groupBy(bucket_keys).agg(
            *[
                F.expr(scan.summary.format(value=scan.value, order=sort_key)).alias(
                    name
                )
                for name, scan in scans.items()
            ]
        )
        windows = {
            name: replace(scan, value=name).over(self.keys, ["_piece"])
            for name, scan in scans.items()
        }
        # Safe to broadcast: one row per bucket, and the bucket count is bounded. The struct makes the join null-safe.
        cross_bucket = materialize(
            summaries.select(
                F.struct(bucket_keys).alias("_of"),
                F.expr(f"{named_struct(windows)} AS _others"),
            )
        )

        in_bucket = with_expressions(
            df,
            **{
                name: scan.over(bucket_keys, self.order) for name, scan in scans.items()
            },
        )
        joined = in_bucket.join(
            F.broadcast(cross_bucket), F.struct(bucket_keys) == F.col("_of")
        )
        merge_exprs = {
            name: scan.combined.format(own=name, others=f"_others.{name}")
            for name, scan in scans.items()
        }
        return with_expressions(joined, **merge_exprs).drop("_of", "_others")
