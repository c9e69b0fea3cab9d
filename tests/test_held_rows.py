"""Tests that rows materialized for reuse across actions are not all buffered in task memory."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from changelake import scratch
from changelake.operators.skew import held
from tests.support.compare import collect_sorted_values
from tests.support.sessions import as_if_large


def test_task_starts_writing_before_consuming_all_rows(spark, tmp_path, monkeypatch):
    session, num_rows = as_if_large(spark), 30_000
    monkeypatch.setattr(scratch, "_checkpoint_root", lambda _: str(tmp_path))

    @F.udf("string", useArrow=False)
    def probe_write_status(row_id):
        if row_id < num_rows - 1:
            return f"{row_id:0200d}"
        deadline = time.monotonic() + 20
        while not any(tmp_path.rglob("part-*")) and time.monotonic() < deadline:
            time.sleep(0.05)
        return "writing" if any(tmp_path.rglob("part-*")) else "gathering"

    entity_col = F.expr("array('orders', 'inventory', NULL)[int(id % 3)] AS entity")
    with held(
        session.range(num_rows, numPartitions=1).select(
            "id", entity_col, probe_write_status("id").alias("note")
        ),
        "entity",
    ) as df:
        assert collect_sorted_values(df.where(f"id = {num_rows - 1}"), "note") == [
            "writing"
        ]
        assert dict(df.groupBy("entity").count().collect()) == dict.fromkeys(
            ["orders", "inventory", None], 10_000
        )
