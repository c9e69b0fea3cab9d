"""Batch readers for input tables (``<table>.parquet`` files or folders in a data directory) and saved envelopes."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.entities import Entity
from changelake.folders import Folder
from changelake.functions.frames import create_empty_df, repartition_for_parsing
from changelake.schemas import INPUT_TABLES


class EntityTables(NamedTuple):
    """Input table names for an entity's state, flattened change records and source snapshot."""

    state: str
    records: str
    source: str


ENTITY_TABLES = {
    "orders": EntityTables("order_state", "order_changes", "source_orders"),
    "inventory": EntityTables(
        "inventory_state", "inventory_changes", "source_inventory"
    ),
}


def table_folder(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    return Folder(spark, data_dir) / f"{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_folder(spark, data_dir, table_name).path
    )


def read_or_empty(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it doesn't exist. Other read errors propagate."""
    exists = table_folder(spark, data_dir, table_name).exists()
    return (
        read_table(spark, data_dir, table_name)
        if exists
        else create_empty_df(spark, INPUT_TABLES[table_name])
    )


def read_as_stored(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with the merged schema of its files.

    If there are no files, return an empty DataFrame with the declared schema.
    """
    try:
        return spark.read.parquet(
            table_folder(spark, data_dir, table_name).path, mergeSchema=True
        )
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    return create_empty_df(spark, INPUT_TABLES[table_name])


def read_state(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, data_dir, ENTITY_TABLES[entity.name].state)


def read_records(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, data_dir, ENTITY_TABLES[entity.name].records)


def read_source(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, data_dir, ENTITY_TABLES[entity.name].source)


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and repartition it for JSON parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, table_name))


def read_saved_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as envelopes for replay.

    Arrival order is by file path, then by line. ``broker_ts`` is set to the current time.
    """
    # Each file split is read sequentially by one task, so the IDs increase in line order within a split.
    arrival_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS line)"
    lines_df = spark.read.text(path).where("value != ''")
    return lines_df.selectExpr(
        "value AS msg_value", f"{arrival_expr} AS arrival"
    ).withColumn("broker_ts", F.lit(datetime.now(UTC)))
