"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from changelake.schemas import INPUT_TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return [
        row if len(columns) > 1 else row[0]
        for row in sorted(rows, key=lambda row: [(v is None, v) for v in row])
    ]


@cache
def load_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()


def _normalize_value(value, digits: int):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(value[name], digits)) for name in sorted(value)
        )
    if isinstance(value, list):
        return tuple(_normalize_value(element, digits) for element in value)
    if isinstance(value, bool):
        return ("flag", value)
    if isinstance(value, float):
        return Decimal(f"{value:.{digits}g}") if math.isfinite(value) else repr(value)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict], digits: int = 15
) -> None:
    """Assert that rows and duplicate counts match in any order, rounding floats to ``digits`` significant digits."""
    row_lists = [
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_counts, expected_counts = (
        Counter(_normalize_value(row, digits) for row in rows) for rows in row_lists
    )
    extra, missing = (
        sorted(map(dict, diff.elements()), key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    message = f"{len(extra)} rows too many, such as {extra[:3]}\n{len(missing)} rows missing, such as {missing[:3]}"
    assert not extra and not missing, message
