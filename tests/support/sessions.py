"""Spark sessions configured so that small inputs exercise the code paths for large datasets."""

from __future__ import annotations

from pyspark.sql import SparkSession

from changelake import settings


def create_session_with_conf(
    spark: SparkSession, overrides: dict[settings.Setting, int]
) -> SparkSession:
    session = spark.newSession()
    for setting, value in overrides.items():
        session.conf.set(setting.name, str(value))
    return session


def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session that treats keys with a few dozen rows as hot keys and writes updates as patches."""
    return create_session_with_conf(
        spark, {settings.TASK_ROWS: 12, settings.REWRITE_BYTES: 0}
    )
