"""Secret detection and redaction using regexes and a character-level convolutional network.

Regex matches are always reported. Any other long sequence of key characters that is not a plain word is also a
candidate. The network scores each candidate with its surrounding context and adds those whose calibrated score
reaches a threshold tuned for recall.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from changelake.llm.batches import slice_by_bytes, map_texts, sanitize_text
from changelake.llm.convnet import ConvNet
from changelake.llm.training import SampleLimit, sample_by_hash, sigmoid
from changelake.scratch import materialize

# The kinds of findings. The first three come from regexes and the last from the network.
CANDIDATE_KINDS = ("assign", "access", "hex", "model")
MIN_VALUE_CHARS = 12
CONTEXT_CHARS = 24

# Credential assignments, cloud access keys and long hexadecimal strings. The last group captures the value.
_PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{14,})"),
    "hex": re.compile(r"([0-9a-f]{16,})"),
}
_KEY_CHARACTERS_PATTERN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{MIN_VALUE_CHARS},}}")
_PLAIN_WORDS_PATTERN = re.compile(r"[A-Z]?[a-z+/_.=-]*|[A-Z+/_.=-]*")
# Numbers, dates, IP addresses and names with a short numeric suffix, as in email addresses, versions and paths.
_NON_SECRET_PATTERN = re.compile(
    r"[0-9+/_.=-]+|(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]{0,4}(?:[/_.-]|\Z))++"
)
# Alphabets for synthetic keys: hexadecimal, base32, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Embedding table rows: padding, one per ASCII character, one for all non-ASCII, then one per (zone, character class).
_CHAR_CLASS_MEMBERS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    string.punctuation,
)
_CHAR_CLASS_LOOKUP = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASS_MEMBERS, 1) if chr(code) in chars)
        for code in range(129)
    ]
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASS_MEMBERS) + 1
_ZONES = ("before", "value", "after")
_EMBEDDING_SHAPE = (1 + len(_CHAR_CLASS_LOOKUP) + _CHAR_CLASS_COUNT * len(_ZONES), 12)

_EXAMPLES_SCHEMA = pa.schema(
    {**dict.fromkeys(_ZONES, pa.string()), "label": pa.int32(), "origin": pa.string()}
)
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "value_start": pa.int64()}
_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_SPAN_FIELDS, "score": pa.float64()})
)


class Candidate(NamedTuple):
    """A span in code point offsets, with ``end`` exclusive. The potential secret begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int

    def in_context(self, text: str) -> tuple[str, str, str]:
        before = text[max(self.value_start - CONTEXT_CHARS, 0) : self.value_start]
        return (
            before,
            text[self.value_start : self.end],
            text[self.end : self.end + CONTEXT_CHARS],
        )


def find_candidates(text: str) -> list[Candidate]:
    """Return regex matches and other key-like strings that are not plain words, sorted by start and kind."""
    candidates = [
        Candidate(kind, *match.span(), match.start(pattern.groups))
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= MIN_VALUE_CHARS
    ]
    is_matched = bytearray(len(text))
    for match in candidates:
        is_matched[match.start : match.end] = b"\1" * (match.end - match.start)
    for key_match in _KEY_CHARACTERS_PATTERN.finditer(text):
        start = key_match.start()
        end = key_match.start() + len(key_match[0].rstrip("."))
        if (
            not _PLAIN_WORDS_PATTERN.fullmatch(key_match[0])
            and 0 in is_matched[start:end]
        ):
            candidates.append(Candidate("model", start, end, start))
    return sorted(
        candidates,
        key=lambda candidate: (candidate.start, CANDIDATE_KINDS.index(candidate.kind)),
    )


def label_findings_by_rules(docs: DataFrame) -> DataFrame:
    """Label the candidates in each ``text`` heuristically, for corpora without manually reviewed findings.

    Regex matches other than plain numbers are positives; numbers, addresses and similar values are negatives.
    Other candidates are skipped. To help the network generalize beyond the rules, each example is augmented with
    a random key and an identifier built from nearby words. These variants share its context and ``origin``.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                examples = [
                    example
                    for text in batch["text"][chunk].to_pylist()
                    for example in _generate_examples(text)
                ]
                yield pa.RecordBatch.from_pylist(examples, _EXAMPLES_SCHEMA)

    return docs.select(sanitize_text("text").alias("text")).mapInArrow(
        label_partition, from_arrow_schema(_EXAMPLES_SCHEMA)
    )


def _generate_examples(text: str) -> Iterator[dict]:
    for candidate in find_candidates(text):
        before, value, after = candidate.in_context(text)
        is_benign = (
            _NON_SECRET_PATTERN.fullmatch(value)
            if candidate.kind == "model"
            else value.isdigit()
        )
        if candidate.kind == "model" and not is_benign:
            continue
        rng = random.Random(value)
        synthetic_key = "".join(
            rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 48))
        )
        variant_labels = {
            value: int(candidate.kind == "assign" or not is_benign),
            synthetic_key: 1,
        }
        if words := re.findall("[a-z]{3,}", f"{before} {after}".lower()):
            variant_labels[_random_identifier(words, rng)] = 0
        for variant, label in variant_labels.items():
            yield {
                "before": before,
                "value": variant,
                "after": after,
                "label": label,
                "origin": value,
            }


def _random_identifier(words: Sequence[str], rng: random.Random) -> str:
    """Generate a synthetic variable or file name from a few of the ``words`` and a number."""
    apply_case = rng.choice([str.lower, str.title, str.upper])
    parts = [apply_case(word) for word in rng.choices(words, k=rng.randint(2, 4))]
    parts.insert(
        rng.randint(1, len(parts)), str(rng.randrange(10 ** rng.randint(1, 6)))
    )
    return rng.choice(["", "_", "-", ".", "/"]).join(parts[: rng.randint(3, 5)])


@dataclass(frozen=True)
class SecretScanner:
    """Reports regex matches and candidates whose score, sigmoid(``slope`` * logit + ``intercept``), reaches ``threshold``."""

    network: ConvNet
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = math.inf

    def scores(self, contexts: Sequence[tuple[str, str, str]]) -> np.ndarray:
        return sigmoid(
            self.slope * self.network.logits(list(map(_encode_characters, contexts)))
            + self.intercept
        )

    def scan(self, text: str) -> list[dict]:
        """Return the findings in one text: the fields of each reported :class:`Candidate`, plus its ``score``."""
        candidates = find_candidates(text)
        scores = (
            self.scores([candidate.in_context(text) for candidate in candidates])
            if candidates
            else []
        )
        return [
            candidate._asdict() | {"score": score}
            for candidate, score in zip(candidates, scores)
            if candidate.kind != "model" or score >= self.threshold
        ]

    def findings(self, text: Column | str = "text") -> Column:
        """Return an array column of the findings in each full text, sorted by start and kind. Null text has none."""
        return map_texts(
            text,
            lambda texts: pa.array(map(self.scan, texts), _FINDINGS_TYPE),
            from_arrow_type(_FINDINGS_TYPE),
        )

    def redacted(self, text_col: str = "text", placeholder: str = "[SECRET]") -> Column:
        """Replace each detected secret value with ``placeholder``, merging overlapping spans. Nulls are preserved."""

        def redact(text: str) -> str:
            segments, position = [], 0
            for finding in sorted(
                self.scan(text), key=lambda span: span["value_start"]
            ):
                if finding["value_start"] >= position:
                    segments.append(text[position : finding["value_start"]])
                position = max(position, finding["end"])
            return placeholder.join([*segments, text[position:]])

        redacted_text = map_texts(
            text_col, lambda texts: pa.array(map(redact, texts), pa.string()), "string"
        )
        return F.when(F.col(text_col).isNotNull(), redacted_text)


def fit_scanner(
    findings: DataFrame,
    min_recall: float = 0.99,
    limit: SampleLimit = SampleLimit(),
    steps: int = 600,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on ``findings``: a ``value``, the text ``before`` and ``after`` it, and ``label`` 1 for a secret.

    A quarter of the data is held out, split by ``origin`` if that column exists and by ``value`` otherwise. The
    network is trained on a bounded sample of the rest. The full holdout set is used to calibrate scores and choose
    the threshold: 0.5, lowered as needed to reach ``min_recall``. Null text is treated as empty and labels other
    than 0 and 1 are ignored. Unless both splits contain both classes, the scanner only reports regex matches.
    """
    split_col = "origin" if "origin" in findings.columns else "value"
    examples = materialize(
        findings.select(
            *(sanitize_text(zone).alias(zone) for zone in _ZONES),
            F.col("label").try_cast("int").alias("label"),
            F.expr(f"pmod(xxhash64({split_col}), 4) = 0 AS is_held_out"),
        )
        .where("label IN (0, 1)")
        .distinct()
    )
    network = _train(examples.where("NOT is_held_out"), limit, steps, seed)
    if examples.select("label", "is_held_out").distinct().count() < 4:
        return SecretScanner(network)
    logits, negatives, positives = _logit_histogram(
        network, examples.where("is_held_out")
    )
    slope, intercept = _fit_platt_scaling(logits, negatives, positives)
    cutoff_logit = logits[
        np.searchsorted(
            np.cumsum(positives)[:-1], (1 - min_recall) * positives.sum(), side="right"
        )
    ]
    return SecretScanner(
        network,
        slope,
        intercept,
        min(0.5, float(sigmoid(slope * cutoff_logit + intercept))),
    )


def _encode_characters(context: Sequence[str]) -> np.ndarray:
    """Encode each character as two embedding indices: one for the character and one for its (zone, class) pair."""
    codes = np.minimum(
        np.frombuffer("".join(context).encode("utf-32-le"), np.int32),
        len(_CHAR_CLASS_LOOKUP) - 1,
    )
    zones = np.repeat(np.arange(len(_ZONES)), [len(part) for part in context])
    return np.column_stack(
        [
            1 + codes,
            1
            + len(_CHAR_CLASS_LOOKUP)
            + _CHAR_CLASS_COUNT * zones
            + _CHAR_CLASS_LOOKUP[codes],
        ]
    ).astype(np.int16)


def _train(examples: DataFrame, limit: SampleLimit, steps: int, seed: int) -> ConvNet:
    keyed = examples.withColumns(
        {"key": F.xxhash64(*_ZONES), "bytes": F.octet_length(F.concat(*_ZONES))}
    )
    sample = [
        row
        for label in (0, 1)
        for row in sample_by_hash(keyed.where(F.col("label") == label), limit)
    ]
    labels = np.array([row.label for row in sample])
    embedding = np.random.default_rng(seed).normal(0, 0.3, _EMBEDDING_SHAPE)
    network = ConvNet.untrained(embedding, widths=(2, 3, 5, 7), per_width=12, seed=seed)
    if len(set(labels)) == 2:
        network.fit(
            [_encode_characters(row[: len(_ZONES)]) for row in sample],
            labels,
            steps,
            embedding_rate=0.05,
            seed=seed,
        )
    return network


def _logit_histogram(network: ConvNet, examples: DataFrame) -> np.ndarray:
    """Return sorted logit bins (rounded down to 0.01) with the negative and positive example counts of each."""

    def predict_logits(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        contexts = zip(before.to_pylist(), value.to_pylist(), after.to_pylist())
        return pa.array(network.logits(list(map(_encode_characters, contexts))))

    scored = examples.withColumn(
        "logit", F.floor(F.arrow_udf(predict_logits, "double")(*_ZONES) * 100) / 100
    )
    counts = scored.groupBy("logit").agg(F.sum(1 - F.col("label")), F.sum("label"))
    return np.array(sorted(counts.collect()), float).T


def _fit_platt_scaling(
    logits: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate logits to probabilities, using Platt's smoothed targets."""
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    counts = negatives + positives
    coefficients = np.zeros(2)
    for _ in range(30):
        scores = sigmoid(design @ coefficients)
        hessian = design.T * (counts * scores * (1 - scores)) @ design + 1e-6 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(hessian, design.T @ (counts * scores - targets))
    return max(float(coefficients[0]), 0.0), float(coefficients[1])
