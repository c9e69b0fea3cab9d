"""Bounded sampling for model training. Only model fitting uses a sample; all other steps process every row."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from changelake.llm.batches import select_texts
from changelake.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum ``rows`` and ``text_bytes`` per label in a training sample. Texts are never truncated."""

    rows: int = 8_000
    text_bytes: int = 20 << 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``label`` (0 or 1) per ``doc_id``. Other values are dropped and conflicts resolve to 1."""
    valid_labels = labels.selectExpr("doc_id", "try_cast(label AS int) AS label").where(
        "label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def compute_text_keys(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its text's hash as ``key`` and size as ``bytes``."""
    return select_texts(docs).selectExpr(
        "doc_id", "xxhash64(text) AS key", "octet_length(text) AS bytes"
    )


def sample_by_hash(df: DataFrame, limit: SampleLimit) -> list[Row]:
    """Collect the distinct rows with the lowest 64-bit hash ``key`` whose ``bytes`` fit within ``limit``.

    The sample does not depend on how the input is partitioned.
    """
    # Hashes are uniform, so an oversized slice of the hash range covers the sample and bounds the rows tasks return.
    (num_keys,) = df.agg(F.approx_count_distinct("key")).first()
    max_key = min(2**64 * (2 * limit.rows + 100) // max(num_keys, 1), 2**64) - 2**63 - 1
    sample, remaining_bytes = [], limit.text_bytes
    for row in (
        df.where(F.col("key") <= max_key).distinct().orderBy("key").take(limit.rows)
    ):
        if row.bytes <= remaining_bytes:
            sample.append(row)
            remaining_bytes -= row.bytes
    return sample


def fetch_texts(docs: DataFrame, keys: Collection[int]) -> dict[int, str]:
    """Fetch the texts for ``keys`` sampled from :func:`compute_text_keys`, without shuffling the other documents."""
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    keyed_texts = select_texts(docs).selectExpr("xxhash64(text) AS key", "text")
    return dict(
        keyed_texts.join(F.broadcast(keys_df), "key", "left_semi").distinct().collect()
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> tuple[list[str], np.ndarray]:
    """Sample deduplicated texts from each class after applying :func:`clean_labels`. Return the texts and their labels."""
    labelled = materialize(
        compute_text_keys(docs).join(clean_labels(labels), "doc_id").drop("doc_id")
    )
    sample = [
        row
        for label in (0, 1)
        for row in sample_by_hash(labelled.where(F.col("label") == label), limit)
    ]
    texts = fetch_texts(docs, {row.key for row in sample})
    return [texts[row.key] for row in sample], np.array(
        [row.label for row in sample], np.int64
    )
