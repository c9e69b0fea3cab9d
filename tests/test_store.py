"""Tests for lakehouse write visibility, patch versions, storage layouts and gold reports."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest

from changelake import schemas, settings
from changelake.plans.reports import gold_executive_summary
from changelake.store import keyed
from changelake.store.gold import GoldReports
from changelake.store.lakehouse import BRONZE, SILVER, Lakehouse
from changelake.store.versioned import APPEND, ConcurrentWriteError
from changelake.store.views import find_table, publish_views
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.messages import create_df, item, order
from tests.support.sessions import create_session_with_conf

ID_SCHEMA = schemas.columns(id=schemas.LONG)
ID_VALUE_SCHEMA = schemas.columns(id=schemas.LONG, value=schemas.TEXT)


def test_only_committed_writes_are_visible_and_tagged_appends_are_idempotent(
    spark, store
):
    table = store.append_table("numbers", ID_SCHEMA)
    spark.range(100).write.parquet(table.folder_of(table.begin(APPEND, "first")).path)
    assert not table.exists() and table.read().isEmpty()

    assert table.append(spark.range(0)) == 0
    assert table.append(spark.range(2), "first") == 2
    assert table.append(spark.range(2), "first") == 0
    assert table.append(spark.range(1)) == 1
    assert table.version() == 1
    assert collect_sorted_values(table.read(), "id") == [0, 0, 1]
    assert collect_sorted_values(table.read(version=0), "id") == [0, 1]


def test_commit_fails_after_concurrent_write(spark, store):
    table = store.append_table("numbers", ID_SCHEMA)
    pending_write = table.begin(APPEND)
    table.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        table.complete(pending_write)


def test_upserts_write_patches_until_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    session = create_session_with_conf(spark, {settings.REWRITE_BYTES: 0})
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEY_BYTES", 200)
    table = Lakehouse(session, tmp_path).keyed_table("pairs", ID_VALUE_SCHEMA, ["id"])
    table.replace(session.range(5000).selectExpr("id", "md5(string(id)) AS value"))
    expected = [dict(collect_sorted_values(table.read(), "id", "value"))]
    for update in (
        {1: "a", None: "b"},
        {None: "c", -2: "d"},
        dict.fromkeys(range(20), "e"),
        {3: "f"},
    ):
        table.upsert(
            create_df(
                session,
                [{"id": key, "value": value} for key, value in update.items()],
                ID_VALUE_SCHEMA,
            )
        )
        expected.append(expected[-1] | update)

    assert [version.kind for version in table.versions()] == [
        "replace",
        "patch",
        "patch",
        "snapshot",
        "patch",
    ]
    for version, expected_rows in enumerate(expected):
        stored_rows = collect_sorted_values(table.read(version), "id", "value")
        assert (
            len(stored_rows) == len(expected_rows)
            and dict(stored_rows) == expected_rows
        )
    with pytest.raises(ValueError, match="no version 5"):
        table.read(5)


def test_bronze_fills_defaults_and_supports_schema_evolution(spark, store):
    ingested_at = datetime(2025, 3, 3, 23, tzinfo=UTC)
    old_rows = [
        {
            "event_id": "a",
            "cdc_lsn": None,
            "after_json": {"order_id": "O1", "status": None},
        }
    ]
    new_rows = [{"event_id": "b", "ingested_at": ingested_at, "site": "north"}]
    nested_schema = "event_id string, cdc_lsn bigint, after_json struct<order_id: string, status: string>"
    store.append_bronze("orders", create_df(spark, old_rows, nested_schema))
    store.append_bronze(
        "orders",
        create_df(
            spark, new_rows, "event_id string, ingested_at timestamp, site string"
        ),
    )

    first, second = collect_rows(
        store.bronze("orders").read(added_columns=True).orderBy("event_id")
    )
    assert (first["entity"], first["cdc_lsn"], first["site"]) == ("orders", 0, None)
    assert json.loads(first["after_json"]) == old_rows[0]["after_json"]
    assert first["partition_date"] == first["ingested_at"].astimezone(UTC).date()
    assert (second["site"], second["partition_date"]) == ("north", date(2025, 3, 3))
    assert store.bronze("orders").read().columns == schemas.BRONZE.names


def test_entity_name_is_escaped_to_prevent_path_traversal(store):
    assert (
        store.folder_of(BRONZE, "../x").path
        == f"{store.root.path}/bronze/-2e--2e--2f-x"
    )


@pytest.mark.parametrize(
    ("layout", "place"),
    [
        ("plain_file", "orders.parquet"),
        ("nested_folders", "orders/2025/march"),
        ("nested_folders", "orders/year=2025"),
    ],
)
def test_views_filter_tombstones_in_plain_parquet(spark, store, layout, place):
    rows = [
        {"order_id": key, "_is_deleted": is_deleted}
        for key, is_deleted in {"a": False, "b": None, "c": True}.items()
    ]
    create_df(spark, rows, "order_id string, _is_deleted boolean").write.parquet(
        (store.root / SILVER / place).path
    )
    assert publish_views(store, SILVER, "orders") == layout
    assert collect_sorted_values(spark.table("silver_orders"), "order_id") == ["a", "b"]
    assert spark.table("silver_orders_raw").count() == 3


def test_missing_or_uncommitted_table_has_no_views_and_empty_reports(spark, store):
    table = store.silver("orders")
    spark.range(1).write.parquet(table.folder_of(table.begin(keyed.SNAPSHOT)).path)
    spark.range(1).createOrReplaceTempView("silver_orders")
    assert find_table(store, SILVER, "orders") is None
    assert publish_views(
        store, SILVER, "orders"
    ) is None and not spark.catalog.tableExists("silver_orders")

    reports = GoldReports(store)
    assert "total_revenue_eur" in reports.revenue_summary().columns
    for report in (
        reports.revenue_summary,
        reports.low_stock_alerts,
        reports.velocity_audit,
    ):
        assert report().isEmpty()


def test_reports_are_sorted_and_missing_table_omits_only_its_section(spark, store):
    orders = [
        order(order_id="1", customer_id="small", total_price=250.0),
        order(order_id="2", customer_id="large", total_price=1000.0, quantity=10),
        order(order_id="3", customer_id="large", total_price=500.0, quantity=5),
        order(order_id="4", customer_id="unpriced", total_price=None),
        order(order_id="5", customer_id="deleted", is_deleted=True),
    ]
    items = [
        item(sku="unknown", available_stock=10, reserved_stock=None),
        item(sku="critical", available_stock=200, reserved_stock=100),
        item(sku="allocated", available_stock=600, reserved_stock=550),
        item(sku="safe", available_stock=500, reserved_stock=400),
    ]
    store.silver("orders").restore(
        create_df(spark, orders, schemas.INPUT_TABLES["order_state"])
    )
    store.silver("inventory").restore(
        create_df(spark, items, schemas.INPUT_TABLES["inventory_state"])
    )

    reports = GoldReports(store)
    assert [
        tuple(row) for row in reports.revenue_summary().drop("status").collect()
    ] == [
        ("large", 2, 15, 1500.0, 750.0),
        ("small", 1, 2, 250.0, 250.0),
        ("unpriced", 1, 2, None, None),
    ]
    assert [
        (row.sku, row.stock_status) for row in reports.low_stock_alerts().collect()
    ] == [
        ("allocated", "WARNING_HIGH_ALLOCATION"),
        ("critical", "CRITICAL_REORDER"),
        ("unknown", "CRITICAL_REORDER"),
    ]
    assert set(collect_sorted_values(reports.executive_summary(), "section")) == {
        "low_stock_alerts",
        "revenue_summary",
    }


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        (
            {"_cdc_op": "r", "_ingested_at": "2025-03-03T00:00:00+00:00"},
            [("SNAPSHOT_READ", date(2025, 3, 3))],
        ),
        ({"op": "C"}, [("UNKNOWN", None)]),
        ({"event_id": "a"}, []),
    ],
)
def test_velocity_audit_reads_legacy_changelog_schemas(spark, store, row, expected):
    schema = schemas.columns(**dict.fromkeys(row, schemas.TEXT))
    create_df(spark, [row], schema).write.parquet(
        (store.root / BRONZE / "orders.parquet").path
    )
    actual = collect_sorted_values(
        GoldReports(store).velocity_audit(), "operation_name", "first_seen_at"
    )
    assert [
        (name, first_seen and first_seen.astimezone(UTC).date())
        for name, first_seen in actual
    ] == expected


def test_reports_are_empty_when_directory_has_no_tables(spark, tmp_path):
    assert gold_executive_summary(spark, str(tmp_path)).isEmpty()
