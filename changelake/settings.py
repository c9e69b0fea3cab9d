"""Tuning settings read from the Spark session config. They affect how work is divided, never the results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key with at least twice this many rows is treated as skewed and split into chunks of about this size.
TASK_ROWS = Setting("spark.changelake.taskRows", 100_000)

# Keyed tables up to this size are fully rewritten on every update. Larger tables write small updates as patches.
REWRITE_BYTES = Setting("spark.changelake.rewriteBytes", 64 << 20)

# Maximum on-disk bytes per micro-batch of a file stream (maxBytesPerTrigger).
BATCH_BYTES = Setting("spark.changelake.batchBytes", 64 << 30)
