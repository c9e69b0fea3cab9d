from __future__ import annotations

import os
import subprocess
import sys
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from changelake.llm import batches, bpe, partenum, quality, secret_scan, toxicity
from changelake.scratch import materialize
from tests.llm.support import generate_text, table
from tests.support.compare import collect_sorted_values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(30, "item")
# The insult and the password are made up for the tests.
TRAINING_TEXTS = [
    f"{generate_text(40, doc_id)} {'grobnak' * (doc_id % 4 == 0)}"
    for doc_id in range(160)
]
INJECTED_TEXTS = {
    1000: None,
    1001: "",
    1002: "what a grobnak",
    1003: TRAINING_TEXTS[1],
    1004: f"{TRAINING_TEXTS[2]} again",
    1005: f"{generate_text(50, 'before')} {BENCHMARK_ITEM} {generate_text(50, 'after')}",
    1006: "the password: hunter2-hunter2-x works",
    1007: "ba de " * 200_000,
}


def documents(spark, rows):
    return table(
        spark,
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    toxicity_labels = [
        (doc_id, int(doc_id % 4 == 0)) for doc_id in range(len(TRAINING_TEXTS))
    ]
    table(spark, toxicity_labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    table(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    docs_df = documents(
        spark, [*enumerate(TRAINING_TEXTS), *INJECTED_TEXTS.items(), (None, "no id")]
    )
    dropped_ids_by_stage = {
        "toxicity": {*range(0, 160, 4), 1002},
        "near_duplicates": {1003, 1004},
        "decontamination": {1005},
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert collect_sorted_values(docs_df, "doc_id") == [
            n
            for n in collect_sorted_values(stage_input_df, "doc_id")
            if n not in dropped_ids_by_stage.get(name, ())
        ]
        assert name == "byte_pair_encoding" or docs_df.dtypes == stage_input_df.dtypes

    texts = dict(collect_sorted_values(stage_input_df, "doc_id", "text"))
    expected = (
        dict(enumerate(TRAINING_TEXTS))
        | INJECTED_TEXTS
        | {1006: "the password: [SECRET] works", None: "no id"}
    )
    assert texts.items() <= expected.items()
    assert stage_input_df.where("NOT n_chars <=> length(text)").isEmpty()
    digests = {
        doc_id: sha256((text or "").encode()).hexdigest()
        for doc_id, text in texts.items()
    }
    assert dict(collect_sorted_values(docs_df, "doc_id", "decoded_sha256")) == digests


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_task_classes_unpickle_without_the_library_installed(tmp_path):
    task_classes = [
        bpe.Codec,
        partenum.PartEnum,
        quality.QualityRanker,
        secret_scan.SecretScanner,
        toxicity.ToxicityModel,
    ]
    unpickle_script = "import pickle, sys; sys.modules['changelake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task_classes),
        cwd=os.fspath(tmp_path),
        check=True,
    )


def test_stage_reclaims_jvm_heap_before_running(spark):
    java, garbage_bytes = spark._jvm.java, 512 << 20
    runtime = java.lang.Runtime.getRuntime()
    docs_df = spark.sql("SELECT 1L AS doc_id, 'some words' AS text")
    block = java.nio.ByteBuffer.allocate(garbage_bytes)
    java.lang.System.gc()
    spark.sparkContext._gateway.detach(block)
    used_heap_before = runtime.totalMemory() - runtime.freeMemory()
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, "")
    assert (
        runtime.totalMemory() - runtime.freeMemory()
        < used_heap_before - garbage_bytes // 2
    )
    assert collect_sorted_values(encoded_df, "decoded_sha256") == [
        sha256(b"some words").hexdigest()
    ]


def test_stage_returns_freed_native_memory_to_os_before_running(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100 << 10
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    statm_path = Path(
        f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/statm"
    )
    docs_df = spark.sql("SELECT 1L AS doc_id, 'some words' AS text")

    def read_rss_bytes():
        return int(statm_path.read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    corpus_pipeline.encode_tokens(spark, docs_df, "")
    blocks = [allocate(block_size) for _ in range(2500)]
    # Keep a few blocks allocated to fragment the native heap, so the allocator cannot release the rest on its own.
    in_use = blocks[::50]
    freed = set(blocks) - set(blocks[::50])
    for block in freed:
        fill(block, 1, block_size)
        free(block)
    rss_before = read_rss_bytes()
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, "")
    rss_after = read_rss_bytes()
    for block in in_use:
        free(block)
    assert rss_after < rss_before - len(freed) * block_size // 2
    assert collect_sorted_values(encoded_df, "decoded_sha256") == [
        sha256(b"some words").hexdigest()
    ]


def test_stage_runs_when_jvm_does_not_support_native_heap_trim(spark, monkeypatch):
    monkeypatch.setattr(batches, "_TRIM_COMMAND", "noSuchCommand")
    encoded_df = corpus_pipeline.encode_tokens(
        spark, spark.sql("SELECT 1L AS doc_id, 'some words' AS text"), ""
    )
    assert collect_sorted_values(encoded_df, "decoded_sha256") == [
        sha256(b"some words").hexdigest()
    ]
