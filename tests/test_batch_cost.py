"""Test that batch processing cost scales with the affected rows rather than with table size."""

from __future__ import annotations

import pytest

from changelake import settings
from changelake.entities import INVENTORY
from changelake.functions.clock import DAY_MS, HOUR_MS
from changelake.operators import merge, reservations
from changelake.operators.pruning import MAX_RANGES, build_range_filter
from changelake.sources.streams import file_stream
from changelake.store import keyed
from changelake.store.lakehouse import Lakehouse
from changelake.streaming import jobs
from tests.support.compare import collect_sorted_values
from tests.support.messages import messages
from tests.support.sessions import create_session_with_conf


def walk_plan(plan):
    """Return the operators of an executed physical plan in pre-order."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return walk_plan(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return walk_plan(plan.plan())
    children = plan.children()
    return [
        plan,
        *(
            node
            for index in range(children.size())
            for node in walk_plan(children.apply(index))
        ),
    ]


def get_executed_plan_nodes(df):
    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df):
    scans = [
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def make_stock_records(spark, num_rows, sku="string(id)", stock="900"):
    columns = [
        f"{sku} AS sku",
        f"{stock} AS available_stock",
        "0 AS reserved_stock",
        "id AS cdc_lsn",
    ]
    return merge.standardize(
        spark.range(num_rows).selectExpr(*columns, "id AS change_id"), INVENTORY.schema
    )


def test_many_changes_to_few_keys_patch_only_those_keys(spark, tmp_path, monkeypatch):
    session = create_session_with_conf(spark, {settings.REWRITE_BYTES: 0})
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEY_BYTES", 1000)
    table = Lakehouse(session, tmp_path).silver("inventory")
    table.apply(make_stock_records(session, 2000))
    assert (
        table.apply(make_stock_records(session, 100_000, sku="string(id % 3)")).updated
        == 3
    )
    latest_version = table.versions()[-1]
    assert latest_version.kind == keyed.PATCH and collect_sorted_values(
        table.written_by(latest_version), "sku"
    ) == ["0", "1", "2"]
    assert table.read().count() == 2000


def test_unchanged_keys_skip_window_shuffle(spark, store):
    store.silver("inventory").apply(make_stock_records(spark, 5000))
    session = create_session_with_conf(spark, {settings.TASK_ROWS: 100})
    state_df = Lakehouse(session, store.root.path).silver("inventory").read()
    nodes = get_executed_plan_nodes(
        merge.replay(state_df, make_stock_records(session, 3), ["sku"])
    )
    window_subtree = walk_plan(
        next(node for node in nodes if node.nodeName() == "Window")
    )
    shuffle = next(node for node in window_subtree if node.nodeName() == "Exchange")
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() == 3 + 3


def test_alerts_and_silver_share_one_replay(spark, store, monkeypatch):
    original_replay, calls = merge.replay, []
    monkeypatch.setattr(
        merge, "replay", lambda *args: calls.append(args) or original_replay(*args)
    )
    job = jobs.StockAlerts(store)
    job.handle(
        make_stock_records(spark, 2, sku="'S1'", stock="900 - 800 * id"), "first"
    )
    assert len(calls) == 1
    assert collect_sorted_values(job.result(), "change_id", "new_status") == [
        (1, "CRITICAL_REORDER")
    ]
    assert collect_sorted_values(job.inventory.live(), "available_stock") == [100]


def test_retried_batch_returns_original_merge_metrics(spark, store):
    first_metrics, retry_metrics = (
        store.silver("inventory").merge(
            make_stock_records(spark, 5, sku="string(id % 2)"), 7
        )
        for _ in range(2)
    )
    assert first_metrics == retry_metrics and (
        retry_metrics.records,
        retry_metrics.inserted,
        retry_metrics.ignored,
    ) == (5, 2, 3)


def test_range_filter_covers_all_values_and_prunes_large_gaps(spark):
    values = [-(2**63), 7, *range(10**6, 10**6 + 50), 2**63 - 1]
    batch_df = spark.createDataFrame([(value,) for value in [*values, None]], "id long")
    stored_df = spark.range(10**6 + 1000).union(batch_df)
    assert set(
        collect_sorted_values(stored_df.where(build_range_filter(batch_df, "id")), "id")
    ) == set(values)
    sparse_df = spark.range(10 * MAX_RANGES).selectExpr("id * id * id AS id")
    assert (
        sparse_df.where(build_range_filter(sparse_df, "id")).count() == 10 * MAX_RANGES
    )
    assert stored_df.where(build_range_filter(batch_df.limit(0), "id")).isEmpty()


def make_id_range_batches(spark):
    """Return four batches of increasing IDs and a small incremental batch that includes one much older ID."""
    batches = [
        spark.range(start, start + 100, numPartitions=1) for start in range(0, 400, 100)
    ]
    return batches, spark.range(400, 403).union(spark.range(5, 6))


def test_late_duplicate_scans_only_matching_message_range(spark, store):
    def to_messages(ids_df):
        key_exprs = ["'t' AS topic", "0 AS partition_no", "id AS offset_no"]
        return job.prepare(
            ids_df.selectExpr(
                *key_exprs, f"timestamp_millis(id div 200 * {DAY_MS}) AS broker_ts"
            )
        )

    job, (batches, incremental_df) = jobs.Deduplicate(store), make_id_range_batches(
        spark
    )
    for batch_id, batch_df in enumerate(batches):
        job.handle(to_messages(batch_df), f"batch-{batch_id}")
    assert count_scanned_rows(job.stored_near(to_messages(incremental_df))) == 100


def test_deduplication_does_not_cache_message_payloads(
    spark, store, tmp_path, monkeypatch
):
    job, plans = jobs.Deduplicate(store), []
    original_append = job.table.append

    def capture_plan_and_append(df, tag):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_append(df, tag)

    monkeypatch.setattr(job.table, "append", capture_plan_and_append)
    for payloads in (["a", "b"], ["a", "b", "c"]):
        messages(spark, payloads).write.parquet(
            str(tmp_path / "messages"), mode="append"
        )
        result_df = job.catch_up([file_stream(spark, str(tmp_path / "messages"))])
    assert collect_sorted_values(result_df, "msg_value") == ["a", "b", "c"]
    assert len(plans) == 2 and not any("InMemoryRelation" in plan for plan in plans)


def test_late_event_scans_only_matching_transaction_range(spark, store):
    job, (batches, incremental_df) = jobs.ReservationMatch(
        store
    ), make_id_range_batches(spark)
    for batch_df in batches:
        job.events.append(batch_df.selectExpr("id AS tx_id"))
    assert (
        count_scanned_rows(job.stored_near(incremental_df.selectExpr("id AS tx_id")))
        == 100
    )


def test_advancing_event_time_flags_only_newly_overdue_orders(spark, tmp_path):
    def make_hourly_orders(ids_df):
        timestamp_exprs = [
            f"id * {HOUR_MS} AS placed_ms",
            "bigint(NULL) AS settled_ms",
            f"id * {HOUR_MS} AS latest_ms",
        ]
        return ids_df.selectExpr("string(id) AS order_id", *timestamp_exprs)

    session = create_session_with_conf(spark, {settings.REWRITE_BYTES: 0})
    job = jobs.UnconfirmedOrders(Lakehouse(session, tmp_path))
    job.handle(make_hourly_orders(session.range(400)), "first")
    job.handle(make_hourly_orders(make_id_range_batches(session)[1]), "second")
    assert collect_sorted_values(
        job.flags.written_by(job.flags.versions()[-1]), "order_id"
    ) == ["375", "376", "377", "5"]
    assert job.times.written_by(job.times.versions()[-1]).count() == 4
    assert job.result().count() == 378


def test_late_order_scans_only_matching_parquet_pages(spark, tmp_path, monkeypatch):
    def make_orders(ids_df):
        timestamp_exprs = [
            "id * 1000 AS placed_ms",
            "bigint(NULL) AS settled_ms",
            "id * 1000 AS latest_ms",
        ]
        return ids_df.selectExpr("lpad(id, 7, '0') AS order_id", *timestamp_exprs)

    session = create_session_with_conf(spark, {settings.REWRITE_BYTES: 0})
    scanned_row_counts = []
    original_materialize = keyed.materialize
    job = jobs.UnconfirmedOrders(Lakehouse(session, tmp_path))
    job.handle(make_orders(session.range(1_500_000)), "first")
    monkeypatch.setattr(
        keyed,
        "materialize",
        lambda df: scanned_row_counts.append(count_scanned_rows(df))
        or original_materialize(df),
    )
    job.handle(
        make_orders(session.range(1_500_000, 1_500_020).union(session.range(5, 6))),
        "second",
    )
    assert 0 < max(scanned_row_counts) < 150_000


@pytest.mark.parametrize("deliveries_of_orders", [1, 2])
def test_redelivered_bulk_transaction_avoids_join_explosion(
    spark, deliveries_of_orders
):
    def make_events(num_deliveries, *columns):
        df = spark.range(50_000).selectExpr(
            "id", f"explode(sequence(1, {num_deliveries})) AS delivery"
        )
        return df.selectExpr(
            "1L AS tx_id",
            "'S1' AS sku",
            f"id + delivery * {5 * HOUR_MS} AS ts_ms",
            *columns,
        )

    inserts_df = make_events(deliveries_of_orders, "string(id) AS order_id")
    events_df = inserts_df.unionByName(
        make_events(2, "string(id) AS event_id", "id + 9 AS cdc_lsn"),
        allowMissingColumns=True,
    )
    result_df = (
        reservations.match_reservations(events_df)
        .groupBy("reservation_events", "first_reservation_lsn")
        .count()
    )
    assert [tuple(row) for row in result_df.collect()] == [(50_000, 9, 50_000)]
