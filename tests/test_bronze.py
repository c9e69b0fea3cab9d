"""Tests that Bronze preserves values and ordering and supports legacy changelog schemas."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from changelake import schemas
from changelake.operators.changelog import with_bronze_columns
from changelake.operators.classify import classify
from changelake.plans import reports
from changelake.sources.tables import read_saved_envelopes
from changelake.store import maintenance
from changelake.store.gold import GoldReports
from changelake.store.lakehouse import Lakehouse
from changelake.streaming.ingest import Ingest
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.messages import (
    ORDERS_TOPIC,
    PREFIX,
    RECEIVED_AT,
    envelope,
    create_df,
    messages,
    order,
    wrapped,
)

INSERT = envelope("c", order(), lsn=1)
DELETE = envelope("d", before={"order_id": "O1"}, lsn=2)


def substitute_literal(text: str, literal: str) -> str:
    return text.replace('"LITERAL"', literal)


def test_preserves_numeric_values_and_types(spark):
    literals = [
        "12345678901234567.891",
        "1741000000123456789.0",
        "1e999",
        "-1.5E-400",
        "0.1",
        "5",
    ]
    literals.append(
        '[ 1e5, "2e5 \\" 3, 4.5", {"a-1": -0.12345678901234567891, "b": [true, null]}]'
    )
    payloads = [
        substitute_literal(
            envelope(after=order(), transaction={"n": "LITERAL"}), literal
        )
        for literal in literals
    ]
    bronze_df = with_bronze_columns(
        classify(messages(spark, [*payloads, *map(wrapped, payloads)]))
    )
    bronze_df = bronze_df.select("offset_no", "transaction_json")
    actual = [
        json.loads(row.transaction_json, parse_float=Decimal)["n"]
        for row in bronze_df.sort("offset_no").collect()
    ]
    assert actual == 2 * [
        json.loads(literal, parse_float=Decimal) for literal in literals
    ]


def test_integer_and_range_checks_avoid_double_rounding_errors(spark):
    lsn_msg = envelope(after=order(), lsn="LITERAL")
    ts_msg = envelope(after=order(created_at="LITERAL"))
    cases = [
        (lsn_msg, "9.223372036854775808e18"),
        (lsn_msg, "9e18"),
        (ts_msg, "17410000001234567.5"),
        (ts_msg, "70.0"),
    ]
    classified_df = classify(
        messages(spark, [substitute_literal(*case) for case in cases])
    )
    actual = collect_sorted_values(
        classified_df, "offset_no", "cdc_lsn", "orders_fields.created_at"
    )
    assert actual == [
        (0, None, None),
        (1, 9 * 10**18, None),
        (2, 100, None),
        (3, 100, "70"),
    ]


def assert_rebuilds(store, is_deleted):
    rebuilt_store = Lakehouse(store.spark)
    maintenance.catch_up(rebuilt_store, store.changelog_as_ingested())
    assert collect_sorted_values(rebuilt_store.current_state(), "is_deleted") == [
        is_deleted
    ]
    assert_same_rows(rebuilt_store.current_state(), store.current_state())


def test_rebuild_breaks_timestamp_ties_by_numeric_offset(spark, store):
    metadata = {"topic": ORDERS_TOPIC, "partition_no": 0, "broker_ts": RECEIVED_AT}
    rows = [
        metadata | {"offset_no": 9, "msg_value": INSERT},
        metadata | {"offset_no": 10, "msg_value": DELETE},
    ]
    Ingest(store, PREFIX).process(create_df(spark, rows, schemas.MESSAGES))
    assert_rebuilds(store, is_deleted=True)


def test_rebuild_applies_late_batch_in_ingestion_order(spark, store):
    Ingest(store, PREFIX).process(messages(spark, [DELETE], first_offset=5))
    Ingest(store, PREFIX).process(messages(spark, [INSERT]))
    assert_rebuilds(store, is_deleted=False)


def test_rebuild_preserves_replayed_line_order(spark, store, tmp_path):
    updates = [
        envelope("u", order(quantity=quantity), lsn=1) for quantity in range(30, 0, -1)
    ]
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "a.jsonl").write_text(INSERT)
    (tmp_path / "saved" / "b.jsonl").write_text("\n".join([*updates, DELETE]))
    Ingest(store, PREFIX).replay_saved(
        read_saved_envelopes(spark, str(tmp_path / "saved")).repartition(3)
    )
    assert_rebuilds(store, is_deleted=True)


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        (
            {"_cdc_op": "r", "_ingested_at": "2025-03-03T00:00:00+00:00"},
            [("SNAPSHOT_READ", datetime(2025, 3, 3, tzinfo=UTC))],
        ),
        ({"op": "c"}, [("INSERT", None)]),
        ({"event_id": "a"}, []),
    ],
    ids=["older_names", "no_time", "no_operation"],
)
def test_velocity_reports_support_legacy_changelogs(
    spark, store, tmp_path, row, expected
):
    changelog_df = create_df(
        spark,
        [row | {"entity": "orders"}],
        schemas.columns(**dict.fromkeys([*row, "entity"], schemas.TEXT)),
    )
    changelog_df.write.parquet(str(tmp_path / "change_log.parquet"))
    assert (
        collect_sorted_values(
            reports.gold_velocity_audit(spark, str(tmp_path)),
            "operation_name",
            "first_seen_at",
        )
        == expected
    )
    summary = collect_sorted_values(
        reports.gold_executive_summary(spark, str(tmp_path)), "row_json"
    )
    assert [json.loads(row_json)["operation_name"] for row_json in summary] == [
        name for name, _ in expected
    ]

    append_start = datetime.now(UTC)
    store.append_changelog(changelog_df)
    audit_rows = collect_sorted_values(
        GoldReports(store).velocity_audit(), "operation_name", "first_seen_at"
    )
    # Rows without a timestamp default to the time of the append.
    assert [
        (name, None if seen_at >= append_start else seen_at)
        for name, seen_at in audit_rows
    ] == expected
