"""Tests that large batches are fully parallelized and expensive steps are not recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changelake.operators import merge
from changelake.operators.skew import held
from tests.support.compare import collect_sorted_values
from tests.support.sessions import as_if_large

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(("limit", "least_tasks"), [("128m", 6), ("2m", 20)])
def test_materialization_uses_small_splits_and_preserves_max_partition_bytes(
    spark, tmp_path, limit, least_tasks
):
    session = as_if_large(spark)
    path = str(tmp_path / "texts")
    session.conf.set(MAX_PARTITION_BYTES_KEY, limit)
    input_df = session.range(800_000).selectExpr(
        "'orders' AS entity", "sha2(string(id), 256) AS text"
    )
    input_df.write.option("parquet.block.size", 1 << 20).parquet(path)
    with held(
        session.read.parquet(path).select(
            "entity", F.spark_partition_id().alias("task")
        ),
        "entity",
    ) as df:
        assert df.count() == 800_000 and df.distinct().count() >= least_tasks
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == limit


def test_replay_does_not_recompute_state_join(spark):
    session = as_if_large(spark)
    state_df = session.range(5000).selectExpr(
        "id AS sku", "1L AS cdc_lsn", "0L AS ts_ms", "false AS is_deleted"
    )
    changes_df = session.range(3).selectExpr(
        "id AS sku", "'u' AS op", "id AS cdc_lsn", "0L AS ts_ms", "id AS arrival"
    )
    replayed_df = merge.replay(state_df, changes_df, ["sku"])
    assert "Join" not in replayed_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_values(replayed_df, "sku", "outcome") == [
        (0, merge.STALE),
        (1, merge.UPDATED),
        (2, merge.UPDATED),
    ]
