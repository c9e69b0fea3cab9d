"""Validate every job against an independent reference: plain Python, DuckDB SQL, or expected error bounds."""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta

import pytest

from changelake import plans
from changelake.plans import sql
from tests.brute_force import (
    changelog,
    forecasts,
    history,
    ingest,
    messages,
    quarantine,
    reports,
    silver,
    streams,
)
from tests.brute_force.values import (
    decode,
    group_by_columns,
    to_epoch_ms,
    select_columns,
)
from tests.support.compare import assert_same_rows, load_tables, collect_rows, run_sql
from tests.support.prefetch import prefetched
from tests.support.sessions import as_if_large

JOBS = plans.jobs()
STATEMENTS = sql.load_statements()
BRUTE_FORCE_JOBS = {
    name: getattr(module, name)
    for module in (
        ingest,
        messages,
        silver,
        reports,
        changelog,
        quarantine,
        history,
        streams,
    )
    for name in JOBS
    if hasattr(module, name)
    and name not in ("bronze_append", "quarantine_write", "gold_executive_summary")
}

# Jobs that split hot keys or update tables incrementally on large inputs.
ADAPTIVE_JOBS = """
    stream_ingest end_to_end_verify silver_merge_orders silver_merge_inventory silver_change_feed silver_catch_up
    revenue_incremental_refresh event_merge_outcomes replay_idempotence_check tombstone_audit gold_executive_summary
    replication_lag slot_progress latency_summary changelog_lookup offset_gaps image_chain_breaks replay_groups
    quarantine_inspect order_history order_status_transitions low_stock_episodes stock_at_order_time order_key_lineage
    stream_low_stock_alerts stream_reservation_match stream_slot_stalls lag_anomaly_model stream_unconfirmed_orders
    message_merge_results silver_as_of_position tombstone_expiry stream_fulfilment_queue bronze_append offline_replay
""".split()

covered = set()


def parametrize_jobs(*names):
    """Parametrize jobs over sample, edge-case and empty data; adaptive jobs also run edge cases in large-input mode."""
    covered.update(names)
    scenarios = {
        name: ["sample", "odd", "empty"] + ["as_if_large"] * (name in ADAPTIVE_JOBS)
        for name in names
    }
    return pytest.mark.parametrize(
        ("job", "scenario"),
        [(name, scenario) for name in names for scenario in scenarios[name]],
    )


@dataclass
class JobRun:
    rows: list[dict]
    data_dir: str

    @property
    def tables(self):
        return load_tables(self.data_dir)


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    def run_job(job, scenario):
        session = (
            as_if_large(spark) if scenario == "as_if_large" else spark.newSession()
        )
        data_dir = data_dirs.get(scenario, data_dirs["odd"])
        return JobRun(collect_rows(JOBS[job](session, data_dir)), data_dir)

    with prefetched(request, run_job) as futures:
        yield futures


@pytest.fixture
def run(runs, job, scenario):
    return runs[job, scenario].result()


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


@parametrize_jobs(*BRUTE_FORCE_JOBS)
def test_matches_brute_force(run, job):
    assert_same_rows(run.rows, BRUTE_FORCE_JOBS[job](run.tables))


@parametrize_jobs(*STATEMENTS)
def test_matches_sql(run, job):
    assert_same_rows(run.rows, run_sql(STATEMENTS[job], run.data_dir))


@parametrize_jobs("bronze_append")
def test_bronze_preserves_all_envelope_fields(run):
    def decode_json_columns(row):
        return {
            name: decode(value) if value and name.endswith("_json") else value
            for name, value in row.items()
        }

    assert_same_rows(
        [decode_json_columns(row) for row in run.rows],
        messages.bronze_append(run.tables),
    )


@parametrize_jobs("quarantine_write")
def test_quarantine_contains_all_rejected_messages(run):
    free_text_columns = ["error_message", "stack_trace"]
    rows = [
        row | {name: True for name in free_text_columns if row[name]}
        for row in run.rows
    ]
    assert_same_rows(rows, messages.quarantine_write(run.tables))


@parametrize_jobs("gold_executive_summary")
def test_summary_ranks_rows_from_all_three_reports(run):
    assert_same_rows(
        drop_columns(run.rows, "row_json"), reports.gold_executive_summary(run.tables)
    )
    for section in ("low_stock_alerts", "revenue_summary"):
        section_rows = [
            json.loads(row["row_json"]) for row in run.rows if row["section"] == section
        ]
        assert_same_rows(
            section_rows, run_sql(STATEMENTS[f"gold_{section}"], run.data_dir)
        )


@parametrize_jobs("ingest_throughput")
def test_throughput_covers_all_accepted_messages(run):
    (row,) = run.rows
    assert row["events_processed"] == sum(
        not message["reason"] for message in ingest.classify_subscribed(run.tables)
    )
    if row["events_processed"]:
        assert row["batches"] == 3
        assert (
            0
            < row["min_ms"]
            <= row["p50_ms"]
            <= row["p95_ms"]
            <= row["p99_ms"]
            <= row["max_ms"]
        )
        assert row["throughput_eps"] == pytest.approx(
            row["events_processed"] / row["total_time_sec"]
        )


@parametrize_jobs("quarantine_cause_groups")
def test_cause_groups_count_each_line_once(run):
    line_counts = Counter()
    for group in run.rows:
        line_counts[group["error_type"]] += group["line_count"]
    entries = quarantine.quarantine_inspect(run.tables)
    assert line_counts == Counter(
        entry["error_type"] if entry["readable"] else "UNREADABLE_LINE"
        for entry in entries
    )
    assert (
        len({group["cause_id"] for group in run.rows})
        == len(run.rows)
        <= len(entries) / 2
    )


@parametrize_jobs("hot_keys_approx")
def test_hot_key_estimates_are_within_error_bounds(run):
    keyed_messages = [
        message
        for message in run.tables["cdc_messages"]
        if message["msg_key"] is not None
    ]
    topic_counts = Counter(message["topic"] for message in keyed_messages)
    key_counts = Counter(
        (message["topic"], message["msg_key"]) for message in keyed_messages
    )
    hot_keys = {(row["topic"], row["msg_key"]): row for row in run.rows}
    assert {
        key
        for key, count in key_counts.items()
        if count >= max(10, 0.002 * topic_counts[key[0]])
    } <= set(hot_keys)
    for key, row in hot_keys.items():
        assert row["topic_messages"] == topic_counts[key[0]]
        assert key_counts[key] >= max(5, 0.001 * topic_counts[key[0]])
        assert (
            abs(row["estimated_messages"] - key_counts[key])
            <= 0.001 * topic_counts[key[0]]
        )


def group_by_entity_and_date(rows):
    return {
        tuple(key.values()): group
        for key, group in group_by_columns(rows, "entity", "partition_date")
    }


@parametrize_jobs("changed_keys_approx")
def test_distinct_key_estimates_are_within_error_bounds(run):
    daily_changes = group_by_entity_and_date(run.tables["change_log"])
    assert group_by_entity_and_date(run.rows).keys() == daily_changes.keys()
    for (entity, day), (row,) in group_by_entity_and_date(run.rows).items():
        assert row["events"] == len(daily_changes[entity, day])
        for column, window_days in (("keys_day", 1), ("keys_7d", 7)):
            changes = [
                change
                for days_ago in range(window_days)
                for change in daily_changes.get((entity, day - timedelta(days_ago)), [])
            ]
            assert row[column] == pytest.approx(
                len({change["row_key"] for change in changes}), rel=0.05, abs=3
            )


@parametrize_jobs("latency_percentiles_approx")
def test_latency_estimates_are_within_error_bounds(run):
    daily_changes = group_by_entity_and_date(run.tables["change_log"])
    assert group_by_entity_and_date(run.rows).keys() == daily_changes.keys()
    for key, (row,) in group_by_entity_and_date(run.rows).items():
        latencies = sorted(
            to_epoch_ms(change["ingested_at"]) - change["ts_ms"]
            for change in daily_changes[key]
        )
        count = len(latencies)
        assert (row["events"], row["min_ms"], row["max_ms"]) == (
            count,
            latencies[0],
            latencies[-1],
        )
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert latencies[min_rank - 1] <= row[column] <= latencies[max_rank - 1]


@parametrize_jobs("lag_anomaly_model")
def test_lag_scores_match_brute_force(run):
    float_columns = ["baseline", "spread", "score"]
    expected = {
        row["sample_id"]: row for row in forecasts.lag_anomaly_model(run.tables)
    }
    assert_same_rows(
        drop_columns(run.rows, *float_columns),
        drop_columns(expected.values(), *float_columns),
    )
    for row in run.rows:
        for name, value in select_columns(
            expected[row["sample_id"]], *float_columns
        ).items():
            assert row[name] == (
                None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)
            )


@parametrize_jobs("order_cancellation_model", "low_stock_risk_model", "demand_forecast")
def test_models_score_expected_examples(run, job):
    build_examples, score_column, max_score = {
        "order_cancellation_model": (
            forecasts.cancellation_examples,
            "cancel_probability",
            1,
        ),
        "low_stock_risk_model": (forecasts.stock_risk_examples, "risk", 1),
        "demand_forecast": (forecasts.demand_examples, "forecast_units", 1e12),
    }[job]
    assert_same_rows(
        drop_columns(run.rows, score_column),
        drop_columns(build_examples(run.tables), "baseline"),
    )
    assert all(0 <= row[score_column] <= max_score for row in run.rows)


def test_every_job_is_covered():
    assert covered == set(JOBS)
