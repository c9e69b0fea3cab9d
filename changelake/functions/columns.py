"""Column expressions shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelake.functions.sql_text import identifier, quote


def round_price(price_col: str) -> Column:
    """Round a price to the source's two decimal places, half away from zero. Return null on overflow.

    Decimal sums are exact, so they don't depend on the order in which tasks aggregate them.
    """
    return F.col(price_col).try_cast("decimal(12,2)")


def is_live(is_deleted_col: str = "is_deleted") -> Column:
    """Return whether a state row is not a tombstone. The flag is null for rows that predate it; these are live."""
    return F.expr(f"{is_deleted_col} IS NOT TRUE")


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated names of the SQL conditions that are true, or null if none are."""
    name_exprs = ", ".join(
        f"if({conditions[name]}, {quote(name)}, NULL)" for name in sorted(conditions)
    )
    return F.expr(f"nullif(concat_ws(',', {name_exprs}), '')")


def diff_field_names(left: str, right: str, field_names: Iterable[str]) -> Column:
    """List the fields that differ between two structs via :func:`matching_condition_names`; null if either is null."""
    both_not_null = f"{left} IS NOT NULL AND {right} IS NOT NULL"
    diff_conditions = {
        name: f"NOT {left}.{identifier(name)} <=> {right}.{identifier(name)}"
        for name in field_names
    }
    return F.when(F.expr(both_not_null), matching_condition_names(diff_conditions))


def count_below(sorted_values: Column, length: int, target: Column) -> Column:
    """Count the elements less than ``target`` in a sorted array of the given ``length``, using binary search."""

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, acc + step - 1) < target, acc + step
        ).otherwise(acc)

    step_sizes = [1 << bit for bit in reversed(range(max(length, 1).bit_length()))]
    return F.aggregate(F.lit(step_sizes), F.lit(0), advance)
