"""Tests that streaming job results are unaffected by micro-batch boundaries and commit failures."""

from __future__ import annotations

import json
import random
from operator import attrgetter

import pytest
from pyspark.errors import StreamingQueryException

from changelake import settings
from changelake.entities import INVENTORY, ORDERS
from changelake.functions.clock import HOUR_MS
from changelake.operators.reservations import match_reservations
from changelake.plans import sql
from changelake.plans.ingest import TOPIC_PREFIX
from changelake.plans.silver import restored
from changelake.schemas import INPUT_TABLES
from changelake.sources.streams import file_stream
from changelake.sources.tables import read_table
from changelake.store.lakehouse import Lakehouse
from changelake.streaming import jobs, monitors
from tests.brute_force import streams as brute_force
from tests.support.compare import (
    assert_same_rows,
    load_tables,
    collect_rows,
    run_sql,
    collect_sorted_values,
)
from tests.support.failures import inject_commit_failure
from tests.support.messages import create_df
from tests.support.prefetch import prefetched
from tests.support.sessions import create_session_with_conf

# Job name -> (job factory, input table, required sort column, attribute path of the last table each batch writes).
STREAM_JOBS = {
    "stream_deduplicate": (jobs.Deduplicate, "cdc_messages", None, "table"),
    "stream_change_velocity": (monitors.ChangeVelocity, "change_log", None, "table"),
    "stream_quarantine_rate": (
        lambda store: monitors.QuarantineRate(store, TOPIC_PREFIX),
        "cdc_messages",
        None,
        "table",
    ),
    "stream_reservation_match": (jobs.ReservationMatch, "change_log", None, "matches"),
    "stream_unconfirmed_orders": (jobs.UnconfirmedOrders, "change_log", None, "flags"),
    "stream_low_stock_alerts": (
        jobs.StockAlerts,
        "inventory_changes",
        "change_id",
        "inventory",
    ),
    "stream_revenue_summary": (
        jobs.LiveRevenue,
        "order_changes",
        "change_id",
        "revenue.totals",
    ),
    "stream_slot_stalls": (jobs.SlotStalls, "slot_samples", "sampled_at", "open_runs"),
}
INITIAL_STATE = {"inventory_changes": INVENTORY, "order_changes": ORDERS}
NUM_BATCHES = 3


def deliveries(spark, data_dir, table, order_by, landing_dir):
    """Split an input table into batches and return one file stream per batch.

    Batches are consecutive ranges of `order_by` if it is set. Otherwise rows are assigned round-robin,
    which spreads duplicates across batches.
    """
    batch_expr = (
        f"ntile({NUM_BATCHES}) OVER (ORDER BY {order_by}) - 1"
        if order_by
        else "monotonically_increasing_id()"
    )
    batched_df = read_table(spark, data_dir, table).selectExpr(
        "*", f"({batch_expr}) % {NUM_BATCHES} AS part"
    )
    batched_df.write.parquet(landing_dir.path, partitionBy="part")
    return [
        file_stream(spark, (landing_dir / f"part={part}").path, INPUT_TABLES[table])
        for part in range(NUM_BATCHES)
    ]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_with_commit_failure(job, scenario):
        create_job, table, order_by, last_table_attr = STREAM_JOBS[job]
        session = spark.newSession()
        data_dir = data_dirs[scenario]
        store = Lakehouse(session)
        if table in INITIAL_STATE:
            restored(store, data_dir, INITIAL_STATE[table])
        first_batch, second_batch, third_batch = deliveries(
            session, data_dir, table, order_by, store.root / "inbox"
        )

        create_job(store).catch_up([first_batch])
        failing_job = create_job(store)
        inject_commit_failure(attrgetter(last_table_attr)(failing_job))
        with pytest.raises(StreamingQueryException, match="could not publish"):
            failing_job.catch_up([second_batch])
        return collect_rows(
            create_job(store).catch_up([second_batch, third_batch, third_batch])
        )

    with prefetched(request, run_with_commit_failure) as futures:
        yield futures


@pytest.mark.parametrize(("job", "scenario"), [(job, "odd") for job in STREAM_JOBS])
def test_result_is_unaffected_by_batching_failures_and_restarts(
    results, data_dirs, job, scenario
):
    data_dir = data_dirs[scenario]
    statement = sql.load_statements().get(job)
    expected = (
        run_sql(statement, data_dir)
        if statement
        else getattr(brute_force, job)(load_tables(data_dir))
    )
    assert expected
    assert_same_rows(results[job, scenario].result(), expected)


def test_fulfilment_queue_updates_from_both_streams_and_recovers_from_failure(
    spark, data_dirs
):
    session = create_session_with_conf(spark, {settings.REWRITE_BYTES: 0})
    data_dir = data_dirs["sample"]
    store = Lakehouse(session)
    for entity in (ORDERS, INVENTORY):
        restored(store, data_dir, entity)
    orders, inventory = (
        deliveries(session, data_dir, table, "change_id", store.root / table)
        for table in ("order_changes", "inventory_changes")
    )
    batches = [
        jobs.LiveFulfilment.both(orders[i], inventory[j])
        for i, j in ((0, 0), (1, 0), (2, 1), (2, 2))
    ]

    jobs.LiveFulfilment(store).catch_up(batches[:1])
    failing_job = jobs.LiveFulfilment(store)
    inject_commit_failure(failing_job.queue.table)
    with pytest.raises(StreamingQueryException, match="could not publish"):
        failing_job.catch_up(batches[1:2])
    queue_df = jobs.LiveFulfilment(store).catch_up(batches[1:])
    assert_same_rows(
        queue_df, brute_force.stream_fulfilment_queue(load_tables(data_dir))
    )


def test_reservations_are_deduplicated_when_both_sides_repeat_with_new_timestamps(
    spark, store
):
    rng, change_log = random.Random(3), []
    for _ in range(1500):
        sku = rng.choice("AAB")
        id_suffix = rng.randrange(12)
        row = {
            "tx_id": rng.randint(1, 25),
            "ts_ms": rng.randrange(16) * HOUR_MS // 2 + rng.randrange(2),
        }
        insert = {
            "entity": "orders",
            "op": "c",
            "row_key": f"O{id_suffix}",
            "after_json": json.dumps({"product_id": sku}),
        }
        update = {
            "entity": "inventory",
            "op": "u",
            "row_key": sku,
            "event_id": f"E{id_suffix}",
        }
        change_log.append(
            row | rng.choice([insert, update | {"cdc_lsn": rng.randrange(99)}])
        )
    events_df = jobs.ReservationMatch(store).prepare(
        create_df(spark, change_log, INPUT_TABLES["change_log"])
    )
    assert_same_rows(
        match_reservations(events_df),
        brute_force.stream_reservation_match({"change_log": change_log}),
    )


def test_out_of_range_timestamps_are_counted_in_null_window(spark, store, tmp_path):
    rows = [
        {"entity": "orders", "op": "c", "ts_ms": ts_ms}
        for ts_ms in (1741000000000, 1741000000000000000, -(2**63))
    ]
    create_df(spark, rows, INPUT_TABLES["change_log"]).write.parquet(
        str(tmp_path / "log")
    )
    counts_df = monitors.ChangeVelocity(store).catch_up(
        [file_stream(spark, tmp_path / "log", INPUT_TABLES["change_log"])]
    )
    assert collect_sorted_values(
        counts_df.where("window_start IS NULL"), "event_count"
    ) == [2]
    assert collect_sorted_values(
        counts_df.where("window_start IS NOT NULL"), "event_count"
    ) == [1]
