"""Tests for validation of individual CDC messages. The malformed payloads are intentional."""

from __future__ import annotations

import pytest

from changelake.operators import classify
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.messages import (
    ABSENT,
    INVENTORY_TOPIC,
    envelope,
    item,
    messages,
    order,
    wrapped,
)

VALID_ENVELOPE = envelope(after=order())

MALFORMED_JSON = [
    None,
    "",
    "  ",
    "{unquoted: 1}",
    "{'op': 'c'}",
    '{"op": "c",}',
    VALID_ENVELOPE[:-1],
    VALID_ENVELOPE + VALID_ENVELOPE,
]
MALFORMED_JSON += [VALID_ENVELOPE + suffix for suffix in ("x", "}", "]", ",1", ",1]")]
NON_OBJECT_JSON = [
    "null",
    "7",
    '"text"',
    f"[{VALID_ENVELOPE}]",
    wrapped("null"),
    wrapped('"{}"'),
]

INVALID_ENVELOPES = {
    envelope(after=order(), comment=None): "extra_member",
    envelope("C", order()): "op",
    envelope(ABSENT, order()): "op",
    envelope(after=order(), ts_ms=0): "ts_ms",
    envelope(after=order(), ts_ms=None): "ts_ms",
    envelope(after=order(), source=None): "source",
    envelope(after=order(), in_source={"ts_ms": -1}): "source_ts_ms",
    envelope(after=order(), before=[]): "member_type",
    envelope(after=order(), in_source={"db": 7}): "member_type",
    envelope(after=order(), lsn=1.5): "member_type",
    envelope(after=order(), table="customers"): "source_table",
    envelope(after=None): "image",
    envelope("u", {}, before=order()): "image",
    envelope("d", None, before={}): "image",
    envelope(after=order(), lsn="not a position"): "lsn",
    envelope(after=order(), lsn="80000000/0"): "lsn",
}

LSN_CASES = {
    envelope(after=order(), lsn=raw_lsn): expected_lsn
    for raw_lsn, expected_lsn in [
        (24_891_000, 24_891_000),
        (" 24891000 ", 24_891_000),
        ("0/16B2D40", 23_801_152),
        ("1/a", 2**32 + 10),
        ("7FFFFFFF/FFFFFFFF", 2**63 - 1),
        (None, 0),
        (ABSENT, 0),
    ]
}

ROUTING_CASES = {
    ("shop.public.orders", envelope(after=item(), table="inventory")): (
        None,
        "TOPIC_SOURCE_MISMATCH",
    ),
    ("shop.retry", envelope(after=order(), table="")): (None, "UNKNOWN_ENTITY_TYPE"),
    ("shop.retry", envelope(after=item(), table="INVENTORY")): ("inventory", None),
    ("SHOP.INVENTORY_BACKORDERS", envelope(after=order(), table=None)): (
        "orders",
        None,
    ),
    ("shop.public.orders", wrapped(VALID_ENVELOPE)): ("orders", None),
}

VIOLATION_CASES = {
    **{
        envelope(after=order(quantity=coercible)): {}
        for coercible in (5, 5.0, "5", " 5 ", "5.0", True)
    },
    **{
        envelope(after=order(quantity=invalid)): {"quantity": "int_type"}
        for invalid in (5.5, "5.5", "five", 2**31, [5])
    },
    **{
        envelope(after=order(quantity=non_positive)): {"quantity": "greater_than"}
        for non_positive in (0, -1, -50)
    },
    envelope(after=order(quantity=None)): {"quantity": "not_null"},
    envelope(after=order(total_price="0")): {},
    envelope(after=order(total_price=-0.01)): {"total_price": "greater_than_equal"},
    envelope(after=order(total_price="NaN")): {"total_price": "number_type"},
    envelope(
        after=order(status="shipped", created_at=1_700_000_000, updated_at=None)
    ): {},
    envelope(after=order(status=ABSENT)): {},
    envelope(after=order(status="LOST")): {"status": "one_of"},
    envelope(after=order(created_at=True)): {"created_at": "time_type"},
    envelope(after=order(order_id=7, customer_id="")): {
        "order_id": "text_type",
        "customer_id": "non_empty",
    },
    envelope(after=order(product_id=ABSENT, Product_id="")): {
        "product_id": "missing",
        "Product_id": "extra_forbidden",
    },
    envelope(after=order(**{"a:b,c": None, "sku": "S1"})): {
        "a:b,c": "extra_forbidden",
        "sku": "extra_forbidden",
    },
    envelope("d", before={"order_id": None, "anything": 1}): {},
    envelope("d", before={"quantity": 1}): {"order_id": "missing"},
    (
        INVENTORY_TOPIC,
        envelope(after=item(reserved_stock=ABSENT), table="inventory"),
    ): {},
    (INVENTORY_TOPIC, envelope(after=item(shelf=3), table="inventory")): {
        "shelf": "extra_forbidden"
    },
}


@pytest.fixture(scope="module")
def verdicts(spark):
    payloads = [
        *MALFORMED_JSON,
        *NON_OBJECT_JSON,
        *INVALID_ENVELOPES,
        *LSN_CASES,
        *ROUTING_CASES,
        *VIOLATION_CASES,
    ]
    columns = ["offset_no", "reason", "failed_rule", "cdc_lsn", "entity", "violations"]
    return {
        payloads[row["offset_no"]]: row
        for row in collect_rows(
            classify.classify(messages(spark, payloads)).select(columns)
        )
    }


def parametrize_texts(payloads):
    return pytest.mark.parametrize(
        "text", list(payloads), ids=map(str, range(len(payloads)))
    )


@parametrize_texts(MALFORMED_JSON)
def test_malformed_json_is_rejected_with_decode_error(verdicts, text):
    assert verdicts[text]["reason"] == "JSON_DECODE_ERROR"


@parametrize_texts(NON_OBJECT_JSON)
def test_envelope_must_be_json_object(verdicts, text):
    assert verdicts[text]["reason"] == "INVALID_PAYLOAD_STRUCTURE"


@parametrize_texts(INVALID_ENVELOPES)
def test_invalid_envelope_reports_first_failed_rule(verdicts, text):
    assert verdicts[text]["reason"] == "ENVELOPE_VALIDATION_ERROR"
    assert verdicts[text]["failed_rule"] == INVALID_ENVELOPES[text]


@parametrize_texts(LSN_CASES)
def test_lsn_is_parsed_from_all_supported_formats(verdicts, text):
    assert (verdicts[text]["reason"], verdicts[text]["cdc_lsn"]) == (
        None,
        LSN_CASES[text],
    )


@parametrize_texts(ROUTING_CASES)
def test_topic_and_source_table_must_match(verdicts, text):
    assert (verdicts[text]["entity"], verdicts[text]["reason"]) == ROUTING_CASES[text]


@parametrize_texts(VIOLATION_CASES)
def test_schema_violations_list_each_invalid_field_and_rule(verdicts, text):
    assert dict(verdicts[text]["violations"] or []) == VIOLATION_CASES[text]
    assert verdicts[text]["reason"] == (
        "SCHEMA_CONTRACT_VIOLATION" if VIOLATION_CASES[text] else None
    )


def test_accepted_and_rejected_messages_are_separate_outputs(spark):
    classified_df = classify.classify(
        messages(spark, [VALID_ENVELOPE, "{", VALID_ENVELOPE])
    )
    assert collect_sorted_values(
        classify.filter_accepted(classified_df), "offset_no"
    ) == [0, 2]
    assert collect_sorted_values(classify.rejected(classified_df), "event_id") == [
        "shop.public.orders:1:1"
    ]
