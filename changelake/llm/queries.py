"""Ready-to-run corpus jobs. Each takes a SparkSession and the input table directory and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.sql_text import quote_all
from changelake.llm import bpe, warc
from changelake.llm.batches import prepare_text_input
from changelake.llm.decontamination import find_contamination
from changelake.llm.html_extraction import extract_main_text
from changelake.llm.jaccard_join import cluster_near_duplicates
from changelake.llm.neighbours import OneBitIndex
from changelake.llm.quality import StrengthDistribution, fit_to_labels, keep_probability
from changelake.llm.secret_scan import fit_scanner, label_findings_by_rules
from changelake.llm.toxicity import Thresholds, fit_toxicity
from changelake.llm.url_filter import apply_url_rules
from changelake.scratch import materialize, scratch_folder
from changelake.sources.tables import table_folder

RANK_FILE = "byte_bpe_50k.tiktoken"

# Holdout predicates. Labels of matching documents are excluded from training so that accuracy can be measured.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
# Minimum scores for classifying a document as toxic and as high quality, respectively.
TOXIC_FROM, GOOD_FROM = 0.5, 0.7

# The crawl's URL rules: host, path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_folder(spark, data_dir, table).path)


def _read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return prepare_text_input(read_corpus_table(spark, data_dir, table))


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(f"NOT ({held_out})").select(
        "doc_id", F.col(column).alias("label")
    )


def read_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity training labels (``doc_id``, ``label``), excluding the holdout set."""
    return _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)


def _prediction_columns(held_out: str, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        F.expr(held_out).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, then read them back and index them."""
    output_dir = archive_dir or scratch_folder(spark, "archives").path
    archives = warc.write_archives(_read_texts(spark, data_dir, "pages"), output_dir)
    return warc.build_capture_index(warc.read_archives(archives))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag it as ``rejected`` if it reaches its language's threshold."""
    docs = _read_texts(spark, data_dir)
    labels = read_toxicity_labels(spark, data_dir)
    scored = materialize(
        docs.select("doc_id", "lang", fit_toxicity(docs, labels).score().alias("score"))
    )
    threshold = Thresholds.calibrate(scored, labels).of("lang")
    decision_cols = [
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    ]
    return scored.select(
        *_prediction_columns(TOXICITY_HELD_OUT, TOXIC_FROM), *decision_cols
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, and best match with its position."""
    matches = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    best_match = F.min_by(
        F.struct("item_id", "similarity", "start_word"),
        F.struct(-F.col("similarity"), "item_id"),
    )
    by_document = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id")
        .join(by_document, "doc_id", "left")
    )
    return docs.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return tokenize_documents(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "packed_ids"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token ids, counts and digests, using the rank file in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    vocabulary = bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        F.expr("length(packed_ids) div 4 AS n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(_read_texts(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 75% Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, scaled so that the corpus's cutoff quantile maps to :data:`GOOD_FROM`."""
    docs = _read_texts(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    scored = materialize(
        docs.select("doc_id", fit_to_labels(docs, labels).strength().alias("strength"))
    )
    distribution = StrengthDistribution.of(scored)
    score = keep_probability(
        F.col("strength"),
        distribution.quantile(distribution.best_level(scored, labels)),
        GOOD_FROM,
    )
    return scored.withColumn("score", score).select(
        *_prediction_columns(QUALITY_HELD_OUT, GOOD_FROM), "strength"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to :data:`URL_RULES`. Pages that match no rule are allowed."""
    values_sql = ", ".join(f"({quote_all(rule)})" for rule in URL_RULES)
    rules = spark.sql(f"VALUES {values_sql} AS rules(host, path, verdict)")
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the regex matches."""
    docs = _read_texts(spark, data_dir)
    findings = docs.select(
        "doc_id", fit_scanner(label_findings_by_rules(docs)).findings().alias("found")
    )

    def format_spans(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    regex_matches = "filter(found, it -> it.kind != 'model')"
    return findings.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, it -> it.kind = '{kind}'))) AS n_{kind}"
            for kind in ("assign", "access", "hex")
        ),
        f"sha2({format_spans(regex_matches)}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
    )
