"""Streaming sources: Kafka, landing directories, and input tables replayed as streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changelake.schemas import INPUT_TABLES, MESSAGES
from changelake.settings import BATCH_BYTES
from changelake.sources.tables import table_folder

# By default Spark ignores files more than a week older than the newest, such as backfill files moved in later.
_UNLIMITED_FILE_AGE = "1000000d"


def kafka_options(
    brokers: str,
    group_id: str,
    topics: Sequence[str],
    batch_messages: int | None = None,
) -> dict[str, str]:
    """Build the Kafka source options. Offsets are tracked in the checkpoint, and data loss fails the query."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "kafka.group.id": group_id,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    return options | (
        {"maxOffsetsPerTrigger": str(batch_messages)} if batch_messages else {}
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return kafka_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "timestamp AS broker_ts",
        "cast(key AS string) AS msg_key",
        "cast(value AS string) AS msg_value",
    )


def kafka_stream(
    spark: SparkSession,
    brokers: str,
    group_id: str,
    topics: Sequence[str],
    batch_messages: int | None = None,
) -> DataFrame:
    """Stream Kafka messages from the earliest offset. Requires the ``spark-sql-kafka-0-10`` package."""
    options = kafka_options(brokers, group_id, topics, batch_messages)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = MESSAGES,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream a single file, or a directory's existing and new files, oldest first and with no file age limit."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    # The file source treats a plain path as a directory, but a glob pattern can also match a single file.
    glob_pattern = f"{parent}/{{{name}}}" if parent else f"{{{name}}}"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **options)
        .load(glob_pattern)
    )


def table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table in size-limited micro-batches, with no ordering guarantee."""
    path = table_folder(spark, data_dir, table_name).path
    return file_stream(
        spark, path, INPUT_TABLES[table_name], maxBytesPerTrigger=BATCH_BYTES.get(spark)
    )


def table_backlog(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table with all new files in one micro-batch, for jobs that order and split it themselves."""
    return file_stream(
        spark, table_folder(spark, data_dir, table_name).path, INPUT_TABLES[table_name]
    )
