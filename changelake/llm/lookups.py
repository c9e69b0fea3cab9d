"""Join documents to small lookup tables without shuffling the document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.operators.skew import lookup_join
from changelake.scratch import materialize

# Broadcast threshold, measured in numeric values. Larger tables use a shuffle join.
BROADCAST_VALUES = 4_000_000


def stored_for_joins(
    rows: DataFrame, values_per_row: str = "1", limit: int = BROADCAST_VALUES
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the SQL ``values_per_row`` sums to at most ``limit``."""
    rows = materialize(rows)
    return F.broadcast(rows) if _count_values(rows, values_per_row) <= limit else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, values_per_row: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per ``key``, broadcasting it if it is small enough.

    Larger tables use a skew-aware join: rows with hot keys are not shuffled, but the remaining rows are.
    """
    lookup = materialize(lookup)
    if _count_values(lookup, values_per_row) <= BROADCAST_VALUES:
        return rows.join(F.broadcast(lookup), key, "left")
    return lookup_join(rows, lookup, [key])


def prefilter_by_ids(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ``doc_id`` values in ``included_ids``, or return all rows if that would need a shuffle."""
    ids = materialize(included_ids.select("doc_id"))
    return (
        docs.join(F.broadcast(ids), "doc_id", "left_semi")
        if ids.count() <= BROADCAST_VALUES
        else docs
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_ids`` on ``doc_id``, preserving the schema and rows with a null id."""
    ids = stored_for_joins(excluded_ids.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def _count_values(rows: DataFrame, values_per_row: str) -> int:
    return rows.agg(F.expr(f"sum({values_per_row})")).first()[0] or 0
