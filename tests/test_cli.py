from __future__ import annotations

import json
import signal
from contextlib import redirect_stdout
from io import StringIO

import pytest

from changelake import cli
from changelake.streaming.ingest import Ingest
from tests.support.compare import collect_sorted_values
from tests.support.messages import envelope, create_df, item, messages, order, wrapped

RETURNS_ENTITY_CONFIG = {
    "name": "returns",
    "key": "return_no",
    "fields": [
        {"name": "return_no", "kind": "int"},
        {"name": "cause", "kind": "text", "one_of": ["broken", "late"]},
    ],
}

# The last message is intentionally truncated.
SAVED_MESSAGES = [
    wrapped(envelope("c", order(status="PENDING"))),
    envelope("u", order(status="SHIPPED")),
    wrapped(envelope("r", item(available_stock=120), "inventory")),
    wrapped(envelope("c", {"return_no": "7", "cause": "Late"}, "returns")),
    '{"op": "c", "aft',
]


def capture_cli_output(spark, *args):
    with redirect_stdout(StringIO()) as stdout:
        cli.main([str(arg) for arg in args], spark)
    return stdout.getvalue()


@pytest.fixture(scope="module")
def on_store(spark, tmp_path_factory):
    """Return a CLI runner for a store populated by replaying the saved envelopes."""
    base_dir = tmp_path_factory.mktemp("cli")
    (base_dir / "entities.json").write_text(json.dumps([RETURNS_ENTITY_CONFIG]))
    (base_dir / "saved.jsonl").write_text("\n".join(SAVED_MESSAGES))

    def run_command(*args):
        return capture_cli_output(
            spark,
            *args,
            "--store",
            base_dir / "store",
            "--entities",
            base_dir / "entities.json",
        )

    counts = json.loads(
        run_command("replay", base_dir / "saved.jsonl", "--topic-prefix", "shop")
    )
    assert (counts["bronze_appended"], counts["quarantined_errors"]) == (4, 1)
    return run_command


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (["report", "summary"], "cdc_audit"),
        (["report", "low-stock", "--threshold", "100"], "WARNING_HIGH_ALLOCATION"),
        (["report", "revenue"], "SHIPPED"),
        (["report", "velocity"], "UPDATE"),
        (["report", "tables"], "returns"),
        (["report", "lag"], "pending_keys"),
        (["report", "drift"], "differing_columns"),
        (["report", "quarantine"], "JSON_DECODE_ERROR"),
        (["report", "causes"], "cut-off JSON"),
        (["redrive"], "false"),
        (["catch-up", "--since", "2025-01-01"], '"returns": {"version": 1'),
        (["retry"], '"bronze_appended": 0'),
        (["as-of", "100"], "returns"),
        (["expire", "--before", "2025-01-01"], '"orders": 0'),
        (["sql", "SELECT concat(return_no + 1, cause) FROM silver_returns"], "8Late"),
    ],
    ids=lambda value: (
        value[1 if value[0] == "report" else 0] if isinstance(value, list) else ""
    ),
)
def test_store_commands_print_expected_output(on_store, arguments, expected):
    assert expected in on_store(*arguments)


def test_merge_prints_counts(spark, tmp_path):
    create_df(spark, [{"sku": "S1", "op": "d"}], "sku string, op string").write.parquet(
        str(tmp_path / "batch")
    )
    options = [
        "--store",
        tmp_path / "store",
        "--entity",
        "inventory",
        "--key",
        "sku",
        "--keep-orphan-deletes",
    ]
    assert (
        json.loads(capture_cli_output(spark, "merge", tmp_path / "batch", *options))[
            "inserted"
        ]
        == 1
    )


def test_runs_job_by_name(spark, data_dirs, tmp_path):
    capture_cli_output(
        spark,
        "run",
        "gold_velocity_audit",
        "--data",
        data_dirs["small"],
        "--output",
        tmp_path / "out",
    )
    assert "INSERT" in collect_sorted_values(
        spark.read.parquet(str(tmp_path / "out")), "operation_name"
    )


def test_serve_finishes_current_batch_on_sigterm(spark, tmp_path, monkeypatch):
    original_process = Ingest.process
    original_handler = signal.getsignal(signal.SIGTERM)

    def process_with_sigterm(*args):
        signal.raise_signal(signal.SIGTERM)
        return original_process(*args)

    monkeypatch.setattr(Ingest, "process", process_with_sigterm)
    messages(spark, SAVED_MESSAGES[:2]).write.parquet(str(tmp_path / "broker"))
    options = [
        "--store",
        tmp_path / "store",
        "--broker",
        tmp_path / "broker",
        "--topic-prefix",
        "shop",
    ]
    assert (
        json.loads(capture_cli_output(spark, "serve", *options))["silver_upserts"] == 2
    )
    assert (
        tmp_path / "store" / "checkpoints" / "changelake" / "commits" / "0"
    ).exists()
    assert signal.getsignal(signal.SIGTERM) == original_handler
