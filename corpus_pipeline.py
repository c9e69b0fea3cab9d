"""Corpus preprocessing: remove toxic, near-duplicate and contaminated documents, redact secrets, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.batches import (
    prepare_text_input,
    release_executor_memory,
    release_session_memory,
)
from changelake.llm.decontamination import drop_contaminated
from changelake.llm.jaccard_join import drop_near_duplicates
from changelake.llm.queries import (
    read_corpus_table,
    tokenize_documents,
    read_toxicity_labels,
)
from changelake.llm.secret_scan import fit_scanner, label_findings_by_rules
from changelake.llm.toxicity import drop_toxic
from changelake.scratch import materialize


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Release session and executor memory held by earlier work, then prepare the documents for the next stage."""
    release_session_memory(docs.sparkSession)
    release_executor_memory(docs.sparkSession)
    return prepare_text_input(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold, regardless of document ID."""
    return drop_toxic(_prepare_stage_input(docs), read_toxicity_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(_prepare_stage_input(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Rows with null or empty text are kept."""
    return drop_contaminated(
        _prepare_stage_input(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    docs = _prepare_stage_input(docs)
    redacted = docs.withColumn(
        "text", fit_scanner(label_findings_by_rules(docs)).redacted()
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, its token count, and digests of the IDs and the decoded text."""
    return tokenize_documents(_prepare_stage_input(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
