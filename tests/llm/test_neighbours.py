from __future__ import annotations

import math

import numpy as np
import pytest

from changelake.llm import queries
from changelake.llm.neighbours import OneBitIndex, Quantizer
from tests.llm.support import read_parquet_rows, table
from tests.support.compare import collect_sorted_values


def create_vectors_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(neighbours_df, matrix, query_ids, k=5):
    """Return recall@k against brute-force cosine search, asserting that scores are exact and ranks are ordered."""
    similarities = units(matrix) @ units(matrix).T
    hits = 0
    np.fill_diagonal(similarities, -2)
    rows = collect_sorted_values(neighbours_df, "query_id", "rank", "vec_id", "score")
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3]))
    for query_id, _, neighbour_id, score in rows:
        assert score == pytest.approx(similarities[query_id, neighbour_id], abs=1e-12)
        hits += neighbour_id in np.argsort(-similarities[query_id])[:k]
    return hits / len(rows)


def test_estimates_are_unbiased_with_calibrated_standard_errors():
    matrix = units(np.random.default_rng(0).normal(0.3, 1, (4000, 100)))
    quantizer = Quantizer.around(matrix.mean(axis=0))
    estimates, std_errors = quantizer.estimate(matrix[0], *quantizer.encode(matrix[1:]))
    z_scores = (estimates - matrix[1:] @ matrix[0]) / std_errors
    assert abs(z_scores.mean()) < 0.1 and 0.9 < z_scores.std() < 1.1


def test_recall_when_search_spans_many_tiles(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(8, 37)).repeat(150, axis=0) + rng.normal(1, 1, (1200, 37))
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    neighbours_df = OneBitIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 3 = 0"), k=5, task_values=37 * 250
    )
    assert compute_recall(neighbours_df, matrix, range(0, 1200, 3)) >= 0.98


def test_recall_on_sample_embeddings(spark, data_dirs):
    matrix = np.array(
        [
            row["embedding"]
            for row in read_parquet_rows(data_dirs["large"], "embeddings")
        ]
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, data_dirs["large"]),
            matrix,
            range(0, len(matrix), 50),
        )
        >= 0.98
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = create_vectors_df(
        spark, [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(300)]
    )
    neighbours_df = OneBitIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 1"), k=3
    )
    assert collect_sorted_values(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)]
    )
    neighbours_df = OneBitIndex.build(vectors_df).search(vectors_df, k=5)
    assert collect_sorted_values(neighbours_df, "query_id") == [0, 0, 1, 1, 2, 2]
    assert collect_sorted_values(
        neighbours_df.where("query_id = 0"), "vec_id", "score"
    ) == [(1, pytest.approx(0.5**0.5)), (2, -1.0)]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        OneBitIndex.build(create_vectors_df(spark, []))
        .search(create_vectors_df(spark, [(0, [1.0])]), k=5)
        .isEmpty()
    )
