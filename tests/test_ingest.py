"""End-to-end ingestion tests covering output, shutdown, failures and recovery."""

from __future__ import annotations

import json
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from changelake import schemas
from changelake.entities import INVENTORY, ORDERS, Field
from changelake.operators.quarantine import list_entries
from changelake.plans.ingest import TOPIC_PREFIX, stream_stored_messages
from changelake.sources.streams import file_stream, from_kafka_records, kafka_options
from changelake.store import maintenance
from changelake.store.lakehouse import Lakehouse
from changelake.streaming.ingest import Ingest, IngestCounts
from changelake.streaming.runner import StreamRun
from tests.brute_force import ingest as brute_force
from tests.support.compare import (
    assert_same_rows,
    load_tables,
    collect_rows,
    collect_sorted_values,
)
from tests.support.failures import StorageFailure, inject_commit_failure
from tests.support.messages import (
    INVENTORY_TOPIC,
    PREFIX,
    RECEIVED_AT,
    envelope,
    create_df,
    item,
    messages,
    order,
    wrapped,
)

# The lifecycle of one order, including an out-of-order update. The last three messages are intentionally invalid.
LIFECYCLE_MESSAGES = [
    (
        INVENTORY_TOPIC,
        envelope(
            "r", item(available_stock=1250, reserved_stock=45), "inventory", lsn=1000
        ),
    ),
    wrapped(
        envelope(
            "c",
            order(created_at="monday"),
            lsn="0/5DC",
            in_source={"txId": 501},
            transaction={"id": "t"},
        )
    ),
    envelope("u", order(status="CONFIRMED"), lsn=2000),
    (
        INVENTORY_TOPIC,
        envelope(
            "u", item(available_stock=1170, reserved_stock=125), "inventory", lsn=2500
        ),
    ),
    envelope("u", order(status="PROCESSING"), lsn=1800),
    envelope("d", before={"order_id": "O1"}, lsn=3000),
    envelope("c", order(order_id="O2", quantity=-5), lsn=3100),
    envelope("c", order(order_id="O3", gift_note="added at the source"), lsn=3200),
    "{unquoted: 'value'}",
]


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    ingest = Ingest(Lakehouse(spark, tmp_path_factory.mktemp("lifecycle")), PREFIX)
    ingest.process(messages(spark, LIFECYCLE_MESSAGES))
    return ingest


def test_silver_tombstone_retains_latest_values(ingested):
    orders = ingested.store.silver("orders")
    inventory = ingested.store.silver("inventory")
    assert ingested.counts == IngestCounts(
        9, bronze_appended=6, silver_upserts=6, quarantined_errors=3
    )
    assert collect_sorted_values(
        orders.read(), "status", "created_at", "is_deleted"
    ) == [("CONFIRMED", "monday", True)]
    assert collect_sorted_values(
        inventory.live(), "available_stock", "reserved_stock"
    ) == [(1170, 125)]


def test_bronze_retains_stale_changes_and_metadata(ingested):
    rows = collect_rows(ingested.store.bronze("orders").read().orderBy("offset_no"))
    assert [row["op"] for row in rows] == ["c", "u", "u", "d"]
    insert = rows[0]
    assert (insert["event_id"], insert["cdc_lsn"], insert["tx_id"]) == (
        "shop.public.orders:1:1",
        1500,
        501,
    )
    assert (insert["before_json"], json.loads(insert["transaction_json"])) == (
        None,
        {"id": "t"},
    )
    assert (
        json.loads(insert["source_json"]).items()
        >= {"connector": "postgresql", "lsn": "0/5DC"}.items()
    )
    assert insert["partition_date"] == RECEIVED_AT.date()


def test_quarantine_entries_have_all_fields_and_are_partitioned_by_utc_date(ingested):
    files = Path(ingested.store.root.path).glob("quarantine/*/day=2025-03-03/*.json")
    entries = {
        entry["offset"]: entry
        for file in files
        for entry in map(json.loads, file.read_text().splitlines())
    }
    assert sorted(entries) == [6, 7, 8]
    assert all(list(entry) == schemas.QUARANTINE.names for entry in entries.values())
    assert (
        entries[6].items()
        >= {
            "key": "O2",
            "operation": "c",
            "error_message": "quantity: greater_than",
        }.items()
    )
    assert entries[8]["raw_payload"] == LIFECYCLE_MESSAGES[8]
    entries_df = list_entries(ingested.store.quarantine_lines())
    assert collect_sorted_values(entries_df, "file_name", "line_no") == [
        ("quarantine_20250303.jsonl", line_no) for line_no in (1, 2, 3)
    ]


def test_silver_can_be_rebuilt_from_bronze(ingested, store):
    maintenance.catch_up(store, ingested.store.changelog())
    assert_same_rows(store.current_state(), ingested.store.current_state())


def test_redrive_is_idempotent(ingested, store):
    quarantine_df = ingested.store.quarantine_lines()
    for _ in range(2):
        assert collect_sorted_values(
            maintenance.redrive(store, quarantine_df).where("recovered"), "row_key"
        ) == ["O3"]
    assert collect_sorted_values(store.changelog(), "event_id") == [
        "shop.public.orders:1:7"
    ]
    assert collect_sorted_values(store.quarantine().read(), "offset") == [6, 8]


def test_retry_after_schema_evolution_recovers_messages_once_and_preserves_history(
    spark, store
):
    Ingest(store, PREFIX).process(messages(spark, LIFECYCLE_MESSAGES))
    evolved_entity = ORDERS.with_fields(Field("gift_note", "text", required=False))
    evolved_store = Lakehouse(spark, store.root.path, [evolved_entity, INVENTORY])
    assert [
        Ingest(evolved_store, PREFIX).retry_quarantined().counts.bronze_appended
        for _ in range(2)
    ] == [1, 0]

    orders = evolved_store.silver("orders")
    assert collect_sorted_values(orders.read(), "order_id", "gift_note") == [
        ("O1", None),
        ("O3", "added at the source"),
    ]
    assert collect_sorted_values(orders.read(version=0), "order_id", "gift_note") == [
        ("O1", None)
    ]
    assert collect_sorted_values(
        evolved_store.changelog().where("row_key = 'O3'"), "event_id"
    ) == ["shop.public.orders:1:7"]
    assert evolved_store.quarantine().read().count() == 3


def test_silver_is_not_written_when_bronze_fails(spark, store, monkeypatch):
    monkeypatch.setattr(
        store,
        "bronze",
        lambda entity: inject_commit_failure(Lakehouse.bronze(store, entity)),
    )
    with pytest.raises(StorageFailure):
        Ingest(store, PREFIX).process(messages(spark, LIFECYCLE_MESSAGES[1:3]))
    assert not store.silver("orders").exists() and not store.quarantine().exists()


def test_restart_completes_batch_after_silver_write_failure(
    spark, store, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")

    def run_ingest():
        return Ingest(store, PREFIX).drain(file_stream(spark, input_dir))

    messages(
        spark, [LIFECYCLE_MESSAGES[1], ("shop.retry", LIFECYCLE_MESSAGES[2])]
    ).write.parquet(input_dir)
    assert run_ingest().processed_events == 1
    messages(
        spark, [LIFECYCLE_MESSAGES[2], LIFECYCLE_MESSAGES[-1]], first_offset=2
    ).write.parquet(input_dir, mode="append")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="could not publish"
    ):
        patch.setattr(
            store,
            "silver",
            lambda entity: inject_commit_failure(Lakehouse.silver(store, entity)),
        )
        run_ingest()
    assert store.changelog().count() == 2
    assert collect_sorted_values(store.silver("orders").live(), "status") == ["PENDING"]

    assert run_ingest().processed_events == 2
    assert run_ingest() == IngestCounts()
    assert collect_sorted_values(store.silver("orders").live(), "status") == [
        "CONFIRMED"
    ]
    assert (
        store.changelog().count(),
        store.quarantine().read().count(),
        store.silver("orders").version(),
    ) == (2, 1, 1)


def test_silver_is_unaffected_by_batch_boundaries_and_reruns(store, data_dirs):
    for _ in range(2):
        stream_stored_messages(Ingest(store, TOPIC_PREFIX), data_dirs["odd"], batches=3)
        assert store.silver("orders").version() == 2
    assert_same_rows(
        store.current_state(), brute_force.stream_ingest(load_tables(data_dirs["odd"]))
    )


def test_graceful_stop_finishes_current_batch_and_restart_resumes(spark, tmp_path):
    spark.range(3, numPartitions=3).write.parquet(str(tmp_path / "inbox"))
    stream_df = file_stream(
        spark,
        str(tmp_path / "inbox"),
        schemas.columns(id=schemas.LONG),
        maxFilesPerTrigger=1,
    )
    processed_ids = []
    batch_started = threading.Event()
    stop_requested = threading.Event()

    def process_batch(batch_df, tag):
        batch_started.set()
        assert stop_requested.wait(timeout=120)
        processed_ids.extend(collect_sorted_values(batch_df, "id"))

    run = StreamRun(
        stream_df,
        str(tmp_path / "checkpoint"),
        process_batch,
        interval="50 milliseconds",
    )
    assert batch_started.wait(timeout=120)
    run.request_stop()
    stop_requested.set()
    run.wait()
    assert len(processed_ids) == 1

    StreamRun(stream_df, str(tmp_path / "checkpoint"), process_batch).wait()
    assert sorted(processed_ids) == [0, 1, 2]


def test_converts_kafka_records_to_message_schema(spark):
    options = kafka_options("broker:9092", "group", ["a", "b"], batch_messages=5)
    assert (
        options.items()
        >= {
            "subscribe": "a,b",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "5",
        }.items()
    )
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        create_df(spark, [{"value": "é".encode(), "offset": 3}], schema)
    )
    assert messages_df.schema == schemas.MESSAGES
    assert collect_sorted_values(messages_df, "msg_value", "offset_no") == [("é", 3)]
