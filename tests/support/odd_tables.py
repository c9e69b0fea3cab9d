"""Generate small input tables covering the edge cases their schemas allow.

All data is synthetic, and much of it is intentionally corrupted. Low-cardinality keys, LSNs and timestamps
make ties, duplicates and stale changes common, and one hot key accounts for a third of each feed.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from changelake.schemas import INPUT_TABLES

START = datetime(2025, 3, 3, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
HOUR_MS = 3_600_000

CONFUSABLE_KEYS = ["k", "K", "k ", "é", "é", 'q"\\:', "\U0001f4e6", "￮", "7"]
KEYS = {
    "orders": [f"O{i}" for i in range(40)] + CONFUSABLE_KEYS,
    "inventory": ["ART-WASHER-M8"] + [f"S{i}" for i in range(12)] + CONFUSABLE_KEYS,
    "shipments": [f"P{i}" for i in range(6)],
}
KEY_FIELDS = {"orders": "order_id", "inventory": "sku", "shipments": "shipment_id"}
STATUSES = [
    "PENDING",
    "pending",
    "PROCESSING",
    "CONFIRMED",
    "Shipped",
    "DELIVERED",
    "CANCELLED",
]
PUBLICATIONS = [
    None,
    [],
    [None],
    ["Orders", "inventory"],
    ["orders", "inventory", None],
]
PRICES = [0.0, 0.005, 1.005, 2.675, 10.0, 19.99, 250.5, 1e6]

# Serialized JSON values that can be substituted for any field value.
EDGE_CASE_JSON_VALUES = [
    *["null", "true", "false", "[]", "[1]", "{}", '{"a":1}'],
    *[
        "0",
        "-0.0",
        "-3",
        "5.0",
        "500.0",
        "5.5",
        "1e2",
        "2.5E1",
        "1e-2",
        "2147483648",
        "9223372036854775808",
    ],
    *['""', '" "', '"5"', '" 5 "', '"5.0"', '"5.5"', '"+7"', '"1e2"', '"5d"', '"NaN"'],
    *['"1,5"', '"0x10"', '"{}"', '"x"', '"true"', '"null"'],
    *[
        '"0/1F"',
        '" a/b "',
        '"7FFFFFFF/FFFFFFFF"',
        '"80000000/0"',
        '"123456789/0"',
        '"G/1"',
        '"\\u0041\\n"',
    ],
]
EDGE_CASE_MESSAGES = [
    *[None, "", " \n", "\x01", "null", "7", '"text"', "[]", "{}"],
    *["{'op': 'c'}", '{"op":"c",}', '{"payload":null}'],
]
LONG_MESSAGE = "two\nlines " + "\U0001f4e6é" * 50


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.one_of = self.random.choice
        self.sync_times = cycle(
            START - timedelta(days=days) for days in (30, 8, 7, 9, 0)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self, entity: str) -> str:
        return KEYS[entity][0] if self.chance(1 / 3) else self.one_of(KEYS[entity])

    def op(self) -> str:
        return self.one_of("cccuuuuddr")

    def moment(self) -> datetime:
        micros = self.one_of([0, 1, 999, 30_000_000])
        return START + timedelta(
            hours=7 * self.random.randrange(144), microseconds=micros
        )

    def change(self) -> dict:
        hours = 72 * self.random.randrange(-1, 15) + self.one_of([0, 0, 1, 24])
        ts_ms = START_MS + HOUR_MS * hours + self.one_of([0, 0, 1])
        return {"op": self.op(), "cdc_lsn": self.random.randrange(25), "ts_ms": ts_ms}

    def fields(self, entity: str, key: str) -> dict:
        timestamp = self.one_of([None, "2025-03-01T00:00:00Z", "yesterday"])
        if entity == "shipments":
            return {
                "shipment_id": key,
                "order_id": "O1",
                "carrier": self.one_of([None, "", "post"]),
                "parcels": 2,
            }
        if entity == "inventory":
            return {
                "sku": key,
                "warehouse_id": self.one_of(["W1", "w1", "W2"]),
                "available_stock": self.one_of([0, 120, 499, 500, 600, 2000]),
                "reserved_stock": self.one_of([0, 400, 501]),
                "last_restocked_at": timestamp,
            }
        return {
            "order_id": key,
            "customer_id": self.one_of(CONFUSABLE_KEYS[:5]),
            "product_id": self.key("inventory"),
            "quantity": self.one_of([1, 5, 550]),
            "total_price": self.one_of(PRICES),
            "status": self.one_of(STATUSES),
            "created_at": timestamp,
            "updated_at": timestamp,
        }

    def spoiled_object(self, json_fields: dict[str, str], error_rate: float) -> str:
        """Build a JSON object from serialized values, replacing, dropping or adding fields based on ``error_rate``."""
        entries = {
            name: (
                self.one_of(EDGE_CASE_JSON_VALUES) if self.chance(error_rate) else text
            )
            for name, text in json_fields.items()
        }
        entries = [
            (name, text)
            for name, text in entries.items()
            if not self.chance(error_rate / 2)
        ]
        if self.chance(error_rate):
            entries.append(
                (
                    self.one_of(["note", "Status", "OP", "a.b", "\U0001f4e6"]),
                    self.one_of(EDGE_CASE_JSON_VALUES),
                )
            )
        self.random.shuffle(entries)
        whitespace = self.one_of(["", " ", "\n\t"])
        return (
            "{"
            + whitespace
            + f",{whitespace}".join(
                f"{json.dumps(name)}{whitespace}:{text}" for name, text in entries
            )
            + "}"
        )

    def spoiled_values(self, values: dict, error_rate: float) -> str:
        ensure_ascii = self.chance(0.5)
        json_fields = {
            name: json.dumps(value, ensure_ascii=ensure_ascii)
            for name, value in values.items()
        }
        return self.spoiled_object(json_fields, error_rate)

    def spoiled_text(self, text: str, error_rate: float) -> str | None:
        if not self.chance(error_rate):
            return text
        with_trailing_data = [text + suffix for suffix in ("}", "]", ",1", "\n" + text)]
        return self.one_of(
            [*EDGE_CASE_MESSAGES, text[:-1], *with_trailing_data, json.dumps(text)]
        )

    def images(
        self, entity: str, key: str, op: str, error_rate: float
    ) -> tuple[str, str]:
        before, after = (
            self.spoiled_values(self.fields(entity, key), error_rate) for _ in range(2)
        )
        if op != "d":
            return (
                before
                if op == "u" and self.chance(0.9)
                else self.one_of(["null", "{ }"])
            ), after
        key_only_image = self.spoiled_values({KEY_FIELDS[entity]: key}, 3 * error_rate)
        return self.one_of(
            [
                (before, "null"),
                (key_only_image, "null"),
                ("{}", after),
                (key_only_image, after),
            ]
        )

    def envelope(self, entity: str) -> str | None:
        change = self.change()
        lsn = self.one_of(
            [change["cdc_lsn"], str(change["cdc_lsn"]), f"0/{change['cdc_lsn']:x}"]
        )
        table = self.one_of(
            [entity] * 12 + [entity.upper(), "", None, "orders", "orders ", "parts"]
        )
        source = {
            "version": "1",
            "connector": "pg",
            "name": "n",
            "ts_ms": 5,
            "snapshot": self.one_of(["true", False]),
        }
        source |= {
            "db": "d",
            "schema": "s",
            "table": table,
            "lsn": lsn,
            "sequence": None,
        }
        source["txId"] = self.one_of([None, 0, 8, "9"])
        json_fields = dict(
            zip(
                ["before", "after"],
                self.images(entity, self.key(entity), change["op"], 0.04),
            )
        )
        json_fields |= {
            "source": self.spoiled_values(source, 0.02),
            "op": json.dumps(change["op"]),
            "ts_ms": str(change["ts_ms"]),
            "transaction": self.one_of(["null", "{}", '{"id":"8","total_order":1}']),
        }
        text = self.spoiled_object(json_fields, 0.02)
        return self.spoiled_text(
            self.one_of([text, f' {{"schema":{{}},"payload":{text}}}\n']), 0.08
        )

    def message(self, offset: int) -> dict:
        entity = self.one_of(["orders"] * 5 + ["inventory"] * 4 + ["shipments"])
        topics = [f"depot.public.{entity}"] * 16
        topics += [
            "DEPOT.PUBLIC.ORDERS",
            "depot.retry",
            "depot.public.inventory_backorders",
        ]
        return {
            "topic": self.one_of(topics),
            "partition_no": self.one_of([0, 2, 10]),
            "offset_no": offset,
            "broker_ts": self.moment(),
            "msg_key": self.one_of([None, "", self.key(entity), self.key(entity)]),
            "msg_value": self.envelope(entity),
        }

    def cdc_messages(self) -> list[dict]:
        messages = [self.message(offset) for offset in range(1500)]
        return messages + self.random.choices(messages, k=60) + messages[:1] * 40

    def logged(
        self, offset: int, entity: str, key: str, change: dict, tx_id: int
    ) -> dict:
        before, after = (
            self.spoiled_text(text, 0.05)
            for text in self.images(entity, key, change["op"], 0.08)
        )
        partition = self.one_of([0, 0, 0, 1])
        topic = f"depot.public.{entity}"
        transaction = self.spoiled_values(
            {"total_order": self.random.randrange(6)}, 0.2
        )
        return change | {
            "event_id": f"{topic}:{partition}:{offset}",
            "entity": entity,
            "source_topic": topic,
            "partition_no": partition,
            "offset_no": offset,
            "row_key": key,
            "before_json": before,
            "after_json": after,
            "source_json": "{}",
            "transaction_json": self.spoiled_text(transaction, 0.1),
            "tx_id": tx_id,
            "ingested_at": self.moment(),
        }

    def change_log(self) -> list[dict]:
        rows = []
        for offset in range(-5, 900):
            entity = self.one_of(["orders"] * 12 + ["inventory"] * 11 + ["shipments"])
            is_isolated = self.chance(0.15)
            key = (
                f"apart{self.random.randrange(90)}" if is_isolated else self.key(entity)
            )
            tx_id = self.one_of(
                range(500, 580)
                if is_isolated
                else [0, 1, 1, -2, self.random.randrange(120)]
            )
            rows.append(self.logged(offset, entity, key, self.change(), tx_id))
        key_changes = [(f"R{i}", f"R{(i + 1) % 21}") for i in range(21)] + [
            ("O1", "R3"),
            ("R9", "O2"),
        ]
        for tx_id, keys in enumerate(key_changes, 1000):
            for op, key in zip("dc", keys):
                rows.append(
                    self.logged(
                        len(rows), "orders", key, self.change() | {"op": op}, tx_id
                    )
                )
        # Different changes to a key can share an LSN, in which case the latest arrival takes precedence.
        for row in self.random.sample(rows, 120):
            tied_change = {
                "op": self.op(),
                "cdc_lsn": row["cdc_lsn"],
                "ts_ms": row["ts_ms"],
            }
            rows.append(
                self.logged(
                    len(rows), row["entity"], row["row_key"], tied_change, tx_id=0
                )
            )
        # A re-ingested message may have been parsed differently the second time.
        for row in self.random.sample(rows, 80):
            ts_override = {"ts_ms": row["ts_ms"] + HOUR_MS}
            key_override = {"row_key": self.key(row["entity"])}
            overrides = self.one_of([{}, {}, ts_override, key_override, self.change()])
            rows.append(
                row
                | overrides
                | {
                    "ingested_at": row["ingested_at"]
                    + timedelta(hours=self.one_of([1, 50]))
                }
            )
        rows += self.random.choices(rows, k=30) + rows[:1] * 40
        return [row | {"partition_date": row["ingested_at"].date()} for row in rows]

    def quarantine_lines(self) -> list[dict]:
        def generate_line() -> str:
            message = self.message(self.random.randrange(1000))
            entry = {
                "event_id": f"e{self.random.randrange(200)}",
                "raw_payload": message["msg_value"],
                "error_type": self.one_of(
                    ["JSON_DECODE_ERROR", "SCHEMA_CONTRACT_VIOLATION"]
                ),
                "error_message": self.one_of(
                    ["", f"at {self.random.randrange(99)}", LONG_MESSAGE]
                ),
                self.one_of(["topic", "topic", "source_topic"]): message["topic"],
                "partition": message["partition_no"],
                "offset": message["offset_no"],
                "quarantined_at": message["broker_ts"].isoformat(),
            }
            return self.spoiled_text(self.spoiled_values(entry, 0.05), 0.1) or ""

        file_names = ["quarantine_20250303.jsonl"] * 2 + ["quarantine_20250304.jsonl"]
        return [
            {
                "line_id": 3 * i,
                "file_name": self.one_of(file_names),
                "line_text": generate_line(),
            }
            for i in range(300)
        ]

    def typed_row(self, entity: str, key: str) -> dict:
        edge_case_values = {
            "quantity": [0, -4, 2**31 - 1],
            "total_price": [-0.005, math.nan, math.inf, 1e10, 9999999999.99],
            "status": ["", "LOST", "PENDING "],
            "available_stock": [-(2**31), 2**31 - 1],
            "reserved_stock": [-1, 2**31 - 1],
        }
        row = self.fields(entity, key)
        row |= {
            name: self.one_of([None, *edge_case_values.get(name, [])])
            for name in row
            if self.chance(0.2)
        }
        return row | {KEY_FIELDS[entity]: key} | self.change()

    def changes(self, entity: str) -> list[dict]:
        rows = [self.typed_row(entity, self.key(entity)) for _ in range(300)]
        return [
            {name: None if self.chance(0.08) else value for name, value in row.items()}
            | {"change_id": 7 * i - 20, "batch_id": self.one_of([-1, 2, 10, 11])}
            for i, row in enumerate(rows)
        ]

    def state(self, entity: str) -> list[dict]:
        return [
            self.typed_row(entity, key)
            | {
                "is_deleted": self.one_of([False, False, None, True]),
                "last_synced_at": next(self.sync_times),
            }
            for key in KEYS[entity]
            if self.chance(0.6)
        ]

    def source(self, entity: str, state: list[dict]) -> list[dict]:
        rows_by_key = {key: self.fields(entity, key) for key in KEYS[entity]}
        for state_row in state:
            row = rows_by_key[state_row[KEY_FIELDS[entity]]]
            row |= {
                name: state_row[name]
                for name in row
                if state_row[name] is not None and self.chance(0.9)
            }
        timestamps = dict.fromkeys(
            ["created_at", "updated_at", "last_restocked_at"], START
        )
        sampled_rows = [row for row in rows_by_key.values() if self.chance(0.8)]
        return [
            row
            | timestamps
            | {"total_price": _to_price_decimal(row.get("total_price"))}
            for row in sampled_rows
        ]

    def order_probes(self) -> list[dict]:
        probes = [
            self.fields("orders", self.one_of([*KEYS["orders"], "unsent"]))
            for _ in range(900)
        ]
        return [
            probe
            | {
                "probe_id": probe_id,
                "total_price": _to_price_decimal(probe["total_price"]),
                "committed_at": self.moment(),
            }
            for probe_id, probe in enumerate(probes)
        ]

    def slot_samples(self) -> list[dict]:
        def generate_lsn_text(lsn: int) -> str | None:
            text = f"{lsn >> 32:X}/{lsn % 2**32:X}"
            return self.one_of(
                [text] * 20
                + [text.lower(), f" {text} ", None, "", "7", "G/1", "80000000/0"]
            )

        def generate_sample(sample_id: int, sampled_at: datetime) -> dict:
            hours = (sampled_at - START) // timedelta(hours=1)
            flush_lsn = 2**32 + 1000 * (hours // 90 % 9 - 3)
            return {
                "sample_id": sample_id,
                "slot_name": self.one_of(
                    ["busy", "busy", "Busy", "other"] + ["late"] * (hours > 700)
                ),
                "sampled_at": sampled_at,
                "is_active": self.one_of([True, False, None]),
                "restart_lsn": generate_lsn_text(flush_lsn - 5),
                "confirmed_flush_lsn": generate_lsn_text(flush_lsn),
                "current_wal_lsn": generate_lsn_text(
                    flush_lsn + self.one_of([-9, hours, hours, hours, 10**12])
                ),
                "published_tables": self.one_of(PUBLICATIONS),
            }

        return [generate_sample(sample_id, self.moment()) for sample_id in range(400)]


def _to_price_decimal(price: float | None) -> Decimal:
    return Decimal(f"{price + 1e-4:.2f}") if price in PRICES else Decimal("1.00")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    table_names = [
        "cdc_messages",
        "change_log",
        "quarantine_lines",
        "order_probes",
        "slot_samples",
    ]
    tables = {name: getattr(generator, name)() for name in table_names}
    for entity, prefix in (("orders", "order"), ("inventory", "inventory")):
        tables[f"{prefix}_changes"] = generator.changes(entity)
        tables[f"{prefix}_state"] = generator.state(entity)
        tables[f"source_{entity}"] = generator.source(entity, tables[f"{prefix}_state"])
    return {
        name: generator.random.sample(rows, len(rows)) for name, rows in tables.items()
    }


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
