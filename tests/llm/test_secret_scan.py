"""Tests for secret scanning. All keys, passwords and addresses are synthetic."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import numpy as np
import pytest

from changelake.llm import queries
from changelake.llm.secret_scan import (
    find_candidates,
    fit_scanner,
    label_findings_by_rules,
)
from tests.llm.support import documents, generate_text, read_parquet_rows, table
from tests.support.compare import collect_rows, collect_sorted_values

FINDINGS_SCHEMA = "before string, value string, after string, label int"
HEX_KEY = "9f2c41d07be85a3366c0d9e1f47ab258"
# Secret kind -> (regex, capture group to length-check, minimum length).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark, data_dirs):
    return fit_scanner(
        label_findings_by_rules(
            spark.read.parquet(f"{data_dirs['large']}/documents.parquet")
        )
    )


def test_pattern_candidates_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "toKen",
        "Secret",
        "AKIA",
        "0A1B2C3",
        "abcdef12",
        *"==: \"'é\n😀",
    ]
    for text in ("".join(rng.choices(fragments, k=40)) for _ in range(5000)):
        assert [
            candidate[:3]
            for candidate in find_candidates(text)
            if candidate.kind != "model"
        ] == find_pattern_spans(text)


def test_model_detects_keys_missed_by_patterns_and_ignores_benign_values(scanner):
    rng = random.Random(1)

    def compute_detection_rate(values):
        return np.mean(
            [
                bool(
                    scanner.scan(
                        f"{generate_text(8, value)} {value} {generate_text(8, [value])}"
                    )
                )
                for value in values
            ]
        )

    assert (
        compute_detection_rate(
            "".join(rng.choices(string.ascii_letters + string.digits, k=36))
            for _ in range(200)
        )
        >= 0.95
    )
    benign_values = [
        "192.168.100.254",
        "2025-03-03/2025-04-01",
        "maria.lopez.84@mail.example",
        "release_notes_2024",
    ]
    assert (
        compute_detection_rate(
            [
                *benign_values,
                "InternationalBusiness",
                "docs/reports/summary2",
                "ORDER-NUMBER-1234",
            ]
        )
        == 0
    )


def test_lowers_threshold_to_meet_min_recall(spark):
    rng = random.Random(2)

    def generate_value(alphabet):
        return "".join(rng.choices(alphabet, k=16))

    # 10% of the secrets are numeric and indistinguishable from the benign values.
    rows = [
        ("", generate_value(string.digits), None, int(i % 10 == 0)) for i in range(1000)
    ]
    rows += [
        ("", generate_value(string.ascii_letters), None, 1) for _ in range(900)
    ] + [(None, None, None, None)]
    numeric_samples = [("", generate_value(string.digits), "") for _ in range(300)]
    lenient_scanner, strict_scanner = (
        fit_scanner(table(spark, rows, FINDINGS_SCHEMA), min_recall, steps=100)
        for min_recall in (0.8, 0.99)
    )
    assert lenient_scanner.scores(numeric_samples).mean() == pytest.approx(
        0.1, abs=0.06
    )
    assert (
        lenient_scanner.threshold == 0.5
        and (strict_scanner.scores(numeric_samples) >= strict_scanner.threshold).mean()
        > 0.7
    )


def test_edge_case_rows_are_fully_scanned_and_redacted(spark, scanner):
    long_text = generate_text(300_000, 1)
    texts = [
        None,
        "",
        f'😀 token = "{HEX_KEY}" and AKIA{"Q7" * 8}',
        f"{long_text} {HEX_KEY}",
        "ab12" * 100_000,
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, "")])
    rows = collect_rows(
        docs_df.withColumns(
            {"found": scanner.findings(), "text": scanner.redacted()}
        ).sort("doc_id")
    )
    assert [
        [tuple(finding.values())[:3] for finding in row["found"]] for row in rows[1:]
    ] == [find_pattern_spans(text or "") for text in texts]
    redacted = [
        "",
        None,
        "",
        '😀 token = "[SECRET]" and [SECRET]',
        f"{long_text} [SECRET]",
        "[SECRET]",
    ]
    assert [row["text"] for row in rows] == redacted


def test_falls_back_to_patterns_without_training_data(spark):
    untrained_scanner = fit_scanner(label_findings_by_rules(documents(spark, [])))
    assert [
        finding["kind"]
        for finding in untrained_scanner.scan(f"{HEX_KEY} Zk81Qp0xLm29Vb73Tn46")
    ] == ["hex"]


def test_secret_spans_match_reference_on_sample_documents(spark, data_dirs):
    def build_expected_row(doc):
        spans = find_pattern_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = queries.secret_spans(spark, data_dirs["sample"])
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(
        map(build_expected_row, read_parquet_rows(data_dirs["sample"], "documents"))
    )
