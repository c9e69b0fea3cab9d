"""Ordered processing of a file backlog.

File sources don't guarantee ordering, so an order-sensitive stream reads all new files as one micro-batch and
checkpoints progress per file. A batch larger than ``batchBytes`` is staged once as range-partitioned slices, which
are processed sequentially. There is no watermark, so no rows are dropped as late data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.folders import Folder
from changelake.functions.columns import count_below
from changelake.functions.frames import estimate_input_bytes
from changelake.scratch import OPEN_FILES, scratch_folder, write_partitioned
from changelake.settings import BATCH_BYTES

# Estimates this large mean the source size is unknown. This applies to the broker, which limits its own batch size.
_UNKNOWN_BYTES = 1 << 56


@dataclass(frozen=True)
class Slicing:
    """Range-partitions batches on the numeric or timestamp column ``order_by``.

    ``at_least`` is the minimum number of slices. Rows with equal values stay in the same slice.
    """

    order_by: str
    at_least: int = 1

    def slices(
        self, batch_df: DataFrame, progress_dir: Folder
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield each pending slice with its ID. Advancing the iterator marks the previous slice as done.

        Boundaries are saved in ``progress_dir``, so a retried batch is split identically even if settings change.
        """
        sort_key = F.col(self.order_by).cast("double")
        markers = progress_dir.names()
        if "planned" not in markers:
            progress_dir.write_json(
                "cuts.json",
                self._cuts(
                    batch_df.select(sort_key.alias("place")),
                    estimate_input_bytes(batch_df),
                ),
            )
            progress_dir.create_marker("planned")
        boundaries = progress_dir.read_json("cuts.json")
        if not boundaries:
            yield 0, batch_df
            return

        spark = batch_df.sparkSession
        staging_dir = scratch_folder(spark, "backlog") / "rows"
        sliced_df = batch_df.withColumn(
            "_slice", count_below(F.lit(boundaries), len(boundaries), sort_key)
        )
        if len(boundaries) + 1 >= OPEN_FILES:
            # Rebalance so that each task doesn't write small files to many slices.
            sliced_df = sliced_df.hint("rebalance", "_slice")
        write_partitioned(sliced_df, staging_dir, "_slice")
        for slice_id in range(len(boundaries) + 1):
            slice_dir = staging_dir / f"_slice={slice_id}"
            if f"done-{slice_id}" not in markers and slice_dir.exists():
                yield slice_id, spark.read.schema(batch_df.schema).parquet(
                    slice_dir.path
                )
                progress_dir.create_marker(f"done-{slice_id}")

    def _cuts(self, keys_df: DataFrame, size_bytes: int) -> list[float]:
        slices_needed = (
            math.ceil(size_bytes / BATCH_BYTES.get(keys_df.sparkSession))
            if size_bytes < _UNKNOWN_BYTES
            else 1
        )
        num_slices = max(slices_needed, self.at_least)
        probabilities = [i / num_slices for i in range(1, num_slices)]
        return probabilities and keys_df.approxQuantile(
            "place", probabilities, relativeError=0.1 / num_slices
        )
