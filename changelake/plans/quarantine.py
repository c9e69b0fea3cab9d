"""Jobs that inspect and redrive the entries in the quarantine files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.operators import causes, quarantine
from changelake.sources.tables import read_for_parsing, read_table
from changelake.store.lakehouse import Lakehouse
from changelake.store.maintenance import redrive


def quarantine_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quarantine entries with their error type, topic and a message preview."""
    return quarantine.list_entries(read_table(spark, data_dir, "quarantine_lines"))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined messages by daily file, topic and reason."""
    return quarantine.count_reasons(
        read_for_parsing(spark, data_dir, "quarantine_lines")
    )


def quarantine_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quarantined messages by likely root cause, so that operators fix each cause once."""
    return causes.group_by_cause(read_for_parsing(spark, data_dir, "quarantine_lines"))


def quarantine_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose Silver rows are stale because their latest change is quarantined."""
    lines = read_table(spark, data_dir, "quarantine_lines")
    changelog = read_table(spark, data_dir, "change_log")
    return quarantine.find_blocked_keys(lines, changelog)


def quarantine_redrive(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Revalidate quarantined messages, allowing extra columns and topic mismatches, and redrive those that pass."""
    return redrive(
        Lakehouse(spark, store_dir),
        read_for_parsing(spark, data_dir, "quarantine_lines"),
    )
