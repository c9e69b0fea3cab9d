"""Tests for properties shared by all corpus jobs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.udf import UserDefinedFunction

from changelake.llm import queries
from tests.support.compare import collect_rows
from tests.support.prefetch import prefetched

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
JOBS = """
    warc_round_trip toxicity_scores nearest_embeddings benchmark_contamination token_digests page_texts
    near_duplicate_classes quality_scores url_verdicts secret_spans
""".split()
ROW_COUNTS = {"empty": 0, "nulls": 3}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs, tmp_path_factory):
    scenario_dirs = {
        scenario: tmp_path_factory.mktemp(scenario) for scenario in ROW_COUNTS
    }
    for name in TABLES:
        schema = pq.read_schema(f"{data_dirs['small']}/{name}.parquet")
        for scenario, count in ROW_COUNTS.items():
            id_only_rows = [{schema.names[0]: row_id} for row_id in range(count)]
            pq.write_table(
                pa.Table.from_pylist(id_only_rows, schema),
                scenario_dirs[scenario] / f"{name}.parquet",
            )

    def run_job(job, scenario):
        return collect_rows(
            getattr(queries, job)(spark.newSession(), str(scenario_dirs[scenario]))
        )

    with prefetched(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", [queries.benchmark_contamination, queries.url_verdicts])
def test_dataframe_only_jobs_use_no_python_udfs(spark, data_dirs, monkeypatch, job):
    monkeypatch.delattr(UserDefinedFunction, "__init__")
    assert job(spark, data_dirs["small"]).count() > 0


@pytest.mark.parametrize("scenario", ROW_COUNTS)
@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_empty_tables_and_null_non_id_columns(results, job, scenario):
    rows = results[job, scenario].result()
    assert len(rows) == (0 if job == "nearest_embeddings" else ROW_COUNTS[scenario])
    assert all(0 <= row.get("score", 0) <= 1 for row in rows)
