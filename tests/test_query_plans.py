"""Tests for physical plan properties that affect job performance at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from changelake import plans

JOBS = plans.jobs()
PER_MESSAGE_JOBS = """
    message_parse envelope_validate lsn_decode source_metadata entity_route order_contract_check message_classify
    change_flatten
""".split()

# Number of JSON columns each job decodes.
DECODED_COLUMNS = {
    **dict.fromkeys(PER_MESSAGE_JOBS, 1),
    "schema_drift": 1,
    "transaction_summary": 1,
    "low_stock_episodes": 1,
    "offset_gaps": 1,
    "quarantine_inspect": 1,
    "column_diff": 2,
    "image_chain_breaks": 2,
    "stock_at_order_time": 2,
}


@pytest.fixture
def plan_of(spark, data_dirs):
    def explain(job, condition="true"):
        with redirect_stdout(StringIO()) as stdout:
            JOBS[job](spark, data_dirs["small"]).where(condition).explain("formatted")
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize("job", DECODED_COLUMNS)
def test_each_json_column_is_parsed_once_in_jvm(plan_of, job):
    plan = plan_of(job)
    assert plan.count("parseJson") == DECODED_COLUMNS[job]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert job not in PER_MESSAGE_JOBS or "Exchange" not in plan


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        ("message_classify", "entity = 'orders' OR reason LIKE 'SCHEMA%'"),
        ("change_flatten", "quantity > 5 AND row_key != '' AND cdc_lsn > 0"),
        ("entity_route", "entity = 'orders'"),
        ("order_contract_check", "NOT is_valid"),
    ],
)
def test_filter_on_derived_columns_does_not_inflate_plan(plan_of, job, condition):
    filtered_plan = plan_of(job, condition)
    assert filtered_plan.count("parseJson") == 1
    assert len(filtered_plan) < 2 * len(plan_of(job))


def test_report_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("gold_velocity_audit")
    assert "EqualTo(entity,orders)" in plan
    assert "ReadSchema: struct<entity:string,op:string,ingested_at:timestamp>" in plan


def test_lookup_uses_predicate_pushdown(plan_of):
    assert re.search(r"PushedFilters: .*EqualTo\(row_key,", plan_of("changelog_lookup"))


def test_date_range_audit_uses_partition_pruning(plan_of):
    assert re.search(
        r"PartitionFilters: .*>= 2025-03-10.*<= 2025-03-16",
        plan_of("bronze_date_range_audit"),
    )
