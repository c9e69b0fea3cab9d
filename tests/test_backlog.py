"""Test that file streams preserve all rows and their order, regardless of batch size and file modification times."""

from __future__ import annotations

import os
import threading
import time
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from changelake import settings
from changelake.folders import Folder
from changelake.plans import ingest, sql, streams
from changelake.schemas import INPUT_TABLES
from changelake.scratch import OPEN_FILES
from changelake.sources.streams import table_backlog
from changelake.store.lakehouse import Lakehouse
from changelake.streaming.backlog import Slicing
from changelake.streaming.ingest import Ingest
from tests.support.compare import (
    assert_same_rows,
    load_tables,
    run_sql,
    collect_sorted_values,
)
from tests.support.messages import ORDERS_TOPIC, PREFIX, RECEIVED_AT, envelope, order
from tests.support.sessions import create_session_with_conf

TINY_BATCH = 1000


@pytest.fixture(
    params=[TINY_BATCH, settings.BATCH_BYTES.default], ids=["tiny_batches", "one_batch"]
)
def session(request, spark):
    return create_session_with_conf(spark, {settings.BATCH_BYTES: request.param})


def write_input_file(data_dir, rows, days_old=0, table="cdc_messages"):
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table])), path
    )
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def message(offset, elapsed_seconds, key, op="c"):
    broker_ts = RECEIVED_AT + timedelta(seconds=elapsed_seconds)
    payload = envelope(op, order(order_id=key), lsn=100 + offset)
    return {
        "topic": ORDERS_TOPIC,
        "partition_no": 0,
        "offset_no": offset,
        "broker_ts": broker_ts,
        "msg_value": payload,
    }


def test_resumed_ingest_includes_timestamp_ties_late_rows_and_old_files(
    session, tmp_path
):
    def run_ingest():
        return collect_sorted_values(
            ingest.stream_ingest(
                session, str(tmp_path), str(tmp_path / "store"), PREFIX
            ),
            "row_key",
        )

    write_input_file(tmp_path, [message(0, 10, "A"), message(1, 20, "B")])
    assert run_ingest() == ["A", "B"]
    write_input_file(
        tmp_path, [message(2, 20, "TIE"), message(3, 5, "LATE"), message(4, 30, "NEW")]
    )
    write_input_file(tmp_path, [message(5, 5, "OLD_FILE")], days_old=8)
    assert run_ingest() == ["A", "B", "LATE", "NEW", "OLD_FILE", "TIE"]
    assert Lakehouse(session, tmp_path / "store").changelog().count() == 6


def test_live_ingest_orders_by_arrival_time_not_file_mtime(session, tmp_path):
    write_input_file(tmp_path, [message(1, 20, "A", op="d")], days_old=1)
    write_input_file(tmp_path, [message(0, 10, "A")])
    ingest.broker_live_ingest(session, str(tmp_path), str(tmp_path / "store"), PREFIX)
    assert collect_sorted_values(
        Lakehouse(session, tmp_path / "store").current_state(), "row_key", "is_deleted"
    ) == [("A", True)]


def test_deduplication_processes_files_regardless_of_age(session, tmp_path):
    for offset, days_old in enumerate([0, 8, 0]):
        write_input_file(tmp_path, [message(offset, offset, "A")], days_old)
        result_df = streams.stream_deduplicate(
            session, str(tmp_path), str(tmp_path / "store")
        )
    assert collect_sorted_values(result_df, "offset_no") == [0, 1, 2]


def test_backlog_stops_between_slices_and_resumes_with_different_batch_size(
    spark, tmp_path
):
    write_input_file(
        tmp_path, [message(offset, offset, f"K{offset}") for offset in range(6)]
    )
    store = Lakehouse(spark, tmp_path / "store")
    stop_event = threading.Event()
    backlog = table_backlog(spark, str(tmp_path), "cdc_messages")
    Ingest(store, PREFIX, on_batch=lambda _: stop_event.set()).start(
        backlog, stopping=stop_event, min_batches=3
    ).wait()
    assert collect_sorted_values(store.changelog(), "offset_no") == [0, 1]
    assert Ingest(store, PREFIX).drain(backlog).processed_events == 4
    assert collect_sorted_values(store.changelog(), "offset_no") == list(range(6))


def test_throughput_uses_configured_batch_size(spark, tmp_path):
    write_input_file(
        tmp_path, [message(offset, offset, f"K{offset}") for offset in range(2)]
    )
    session = create_session_with_conf(spark, {settings.BATCH_BYTES: TINY_BATCH})
    assert collect_sorted_values(
        ingest.ingest_throughput(session, str(tmp_path), PREFIX, batches=1), "batches"
    ) == [2]


def test_large_slice_spans_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    batch_df = session.range(800_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 256) AS text"
    )
    slices = [
        df
        for _, df in Slicing("id", at_least=2).slices(
            batch_df, Folder(session, tmp_path)
        )
    ]
    assert len(slices) == 2 and sum(df.count() for df in slices) == 800_000
    assert all(
        df.selectExpr("spark_partition_id()").distinct().count() > 1 for df in slices
    )


@pytest.mark.parametrize("count", [3, 2 * OPEN_FILES])
def test_slices_contain_each_row_exactly_once_in_order(spark, tmp_path, count):
    batch_df = spark.range(160).selectExpr("id * 7 % 160 AS id")
    slices = [
        df for _, df in Slicing("id", count).slices(batch_df, Folder(spark, tmp_path))
    ]
    assert len(slices) == count
    assert [
        value for df in slices for value in sorted(collect_sorted_values(df, "id"))
    ] == list(range(160))


def test_late_samples_correct_slot_stalls(spark, data_dirs, tmp_path):
    samples = load_tables(data_dirs["odd"])["slot_samples"]
    for batch in (samples[::3] + samples[1::3], samples[2::3]):
        write_input_file(tmp_path, batch, table="slot_samples")
        stalls_df = streams.stream_slot_stalls(
            spark, str(tmp_path), str(tmp_path / "store")
        )
    assert_same_rows(
        stalls_df,
        run_sql(sql.load_statements()["stream_slot_stalls"], data_dirs["odd"]),
    )
