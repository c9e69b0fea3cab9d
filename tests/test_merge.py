"""Tests for merge conflict resolution and Silver table merge behavior."""

from __future__ import annotations

import pytest

from changelake import schemas
from changelake.entities import ORDERS
from changelake.operators import merge
from changelake.store.lakehouse import Lakehouse
from changelake.store.silver import MergeStats
from tests.support.compare import collect_sorted_values
from tests.support.messages import create_df

CHANGES_SCHEMA = schemas.INPUT_TABLES["order_changes"]
STATE_SCHEMA = schemas.INPUT_TABLES["order_state"]

# Each case is (stored change, incoming change, expected action), with changes given as (op, cdc_lsn, ts_ms).
ORDERING_CASES = {
    "later in both": (("c", 100, 1000), ("u", 200, 2000), "updated"),
    "earlier in both": (("u", 200, 2000), ("u", 100, 1000), "ignored"),
    "later position, same clock": (("c", 100, 1000), ("u", 200, 1000), "updated"),
    "earlier position, same clock": (("u", 200, 1000), ("u", 100, 1000), "ignored"),
    "earlier position, later clock": (("u", 500, 1000), ("u", 400, 5000), "ignored"),
    "later position, earlier clock": (("u", 100, 5000), ("u", 200, 2000), "updated"),
    "the same change again": (("c", 100, 1000), ("c", 100, 1000), "updated"),
    "no positions, earlier clock": (("u", 0, 2000), ("u", 0, 1500), "ignored"),
    "delete": (("u", 200, 2000), ("d", 300, 3000), "deleted"),
    "stale update of a tombstone": (("d", 300, 3000), ("u", 250, 2500), "ignored"),
    "the same delete again": (("d", 300, 3000), ("d", 300, 3000), "deleted"),
    "insert after a delete": (("d", 300, 3000), ("c", 400, 4000), "updated"),
    "stale delete": (("c", 400, 4000), ("d", 350, 3500), "ignored"),
}


def change(key, op, cdc_lsn, ts_ms=1, **values):
    return {
        "order_id": key,
        "op": op,
        "cdc_lsn": cdc_lsn,
        "ts_ms": ts_ms,
        "is_deleted": op == "d",
        **values,
    }


def records(spark, *changes):
    return create_df(
        spark,
        [row | {"change_id": change_id} for change_id, row in enumerate(changes)],
        CHANGES_SCHEMA,
    )


@pytest.fixture(scope="module", params=[merge.merge_batch, merge.merge_in_order])
def merged(request, spark):
    state_df = create_df(
        spark,
        [
            change(case, *old, status="old")
            for case, (old, _, _) in ORDERING_CASES.items()
        ],
        STATE_SCHEMA,
    )
    changes_df = records(
        spark,
        *[
            change(case, *new, status="new")
            for case, (_, new, _) in ORDERING_CASES.items()
        ],
    )
    merged_df = request.param(
        state_df, merge.standardize(changes_df, ORDERS.schema), ORDERS.key
    )
    return {row["order_id"]: row for row in merged_df.collect()}


@pytest.mark.parametrize("case", ORDERING_CASES)
def test_lsn_takes_precedence_over_timestamp(merged, case):
    old, new, action = ORDERING_CASES[case]
    status, expected_change = ("old", old) if action == "ignored" else ("new", new)
    expected = change(case, *expected_change, status=status, action=action)
    assert {name: merged[case][name] for name in expected} == expected


def test_merge_stats_account_for_all_records(spark, store):
    table = store.silver("orders")
    first_stats = table.merge(
        records(spark, change("a", "c", 1), change("b", "c", 5), change("c", "c", 1))
    )
    changes = [
        change("a", "u", 2),
        change("a", "u", 3),
        change("b", "u", 4),
        change("c", "d", 2),
        change("d", "c", 1),
    ]
    second_stats = table.merge(
        records(spark, *changes, change("unseen", "d", 9), change(None, "c", 9))
    )

    assert first_stats == MergeStats(version=0, records=3, inserted=3)
    assert (second_stats, second_stats.ignored) == (
        MergeStats(version=1, records=7, inserted=1, updated=1, deleted=1),
        4,
    )
    assert collect_sorted_values(table.live(), "order_id", "cdc_lsn") == [
        ("a", 3),
        ("b", 5),
        ("d", 1),
    ]
    assert collect_sorted_values(table.live(version=0), "order_id") == ["a", "b", "c"]
    synced_at = dict(collect_sorted_values(table.read(), "order_id", "last_synced_at"))
    assert synced_at["b"] < synced_at["a"] == synced_at["c"] == synced_at["d"]


def test_initial_batch_without_live_rows_does_not_create_table(spark, store):
    table = store.silver("orders")
    assert table.merge(records(spark)) == MergeStats(version=None)
    assert (
        table.merge(records(spark, change("a", "c", 1), change("a", "d", 2))).ignored
        == 2
    )
    assert not table.exists()


def test_skips_already_merged_batch(spark, store):
    table = store.silver("orders")
    table.merge(records(spark, change("a", "c", 1)), batch_id=7)
    assert table.merge(records(spark, change("b", "c", 1)), batch_id=7) == MergeStats(
        version=0, records=1, inserted=1
    )
    assert table.merge(records(spark), batch_id=8) == MergeStats(version=0)
    assert collect_sorted_values(table.read(), "order_id", "last_batch_id") == [
        ("a", 7)
    ]


def test_accepts_legacy_column_names_and_missing_columns(spark, store):
    table = store.silver("orders")
    table.merge(records(spark, change("a", "c", 1, customer_id="C1", status="PENDING")))
    legacy_rows = [
        {
            "order_id": "a",
            "status": "SHIPPED",
            "_cdc_op": None,
            "_lsn": "2.0",
            "_cdc_ts_ms": "n/a",
        }
    ]
    table.merge(
        create_df(
            spark,
            legacy_rows,
            "order_id string, status string, _cdc_op string, _lsn string, _cdc_ts_ms string",
        )
    )
    assert collect_sorted_values(
        table.read(), "customer_id", "status", "op", "cdc_lsn", "ts_ms"
    ) == [("C1", "SHIPPED", "u", 2, 0)]


def test_infers_undeclared_entity_schema_from_first_batch(spark, store):
    def merge_parts(key, *rows):
        batch_df = create_df(
            spark, list(rows), "`list price` double, part_no int, seen bigint"
        )
        return store.merge_silver("parts", key, batch_df, time_column="seen")

    merge_parts("part_no", {"part_no": 1, "list price": 2.5, "seen": 20})
    merge_parts(
        "part_no",
        {"part_no": 1, "list price": 9.0, "seen": 10},
        {"part_no": 2, "seen": 10},
    )
    assert collect_sorted_values(
        store.silver("parts").live(), "part_no", "list price"
    ) == [(1, 2.5), (2, None)]
    with pytest.raises(ValueError, match="keyed by part_no"):
        merge_parts("seen")
    with pytest.raises(ValueError, match="needs these column names for itself: action"):
        store.merge_silver("tasks", "id", create_df(spark, [], "id int, action string"))


def test_change_feed_includes_changes_from_restore(spark, store):
    table = store.silver("orders")
    table.restore(
        create_df(
            spark,
            [change(key, "c", 1, quantity=1) for key in ("same", "other", "gone")],
            STATE_SCHEMA,
        )
    )
    backup = [
        change("same", "u", 2, quantity=1),
        change("other", "u", 2, quantity=5),
        change("new", "c", 2),
    ]
    table.restore(create_df(spark, backup, STATE_SCHEMA))
    assert collect_sorted_values(
        table.change_feed(), "order_id", "change_type", "old_quantity", "quantity"
    ) == [
        ("gone", "delete", 1, None),
        ("new", "insert", None, None),
        ("other", "update", 1, 5),
    ]


def test_change_feed_reads_multiple_versions_in_single_scan(spark, tmp_path):
    table = Lakehouse(spark, tmp_path / "version=9.x" / "rows").silver("orders")
    for version in range(4):
        table.merge(
            create_df(
                spark,
                [change("A", "u", version + 1, quantity=10 * version)],
                CHANGES_SCHEMA,
            )
        )
    feed_df = table.change_feed()
    assert collect_sorted_values(feed_df, "version", "old_quantity", "quantity") == [
        (1, 0, 10),
        (2, 10, 20),
        (3, 20, 30),
    ]
    assert feed_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert (
        table.change_feed(after=3).isEmpty()
        and table.change_feed(after=3).dtypes == feed_df.dtypes
    )
