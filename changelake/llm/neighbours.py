"""Approximate nearest neighbour search by cosine similarity, using random rotation and one-bit quantization.

Each unit vector is centred, rotated and quantized to its sign bits. The packed bits and three correction scalars give
an unbiased estimate of its inner product with any query, and an error bound for that estimate (Gao and Long,
"RaBitQ", 2024). Only vectors whose upper bound reaches the best exact scores found so far are reranked exactly.

The search is tiled: each task compares one block of queries with one shard of the index, both of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.batches import build_output_schema
from changelake.scratch import materialize

# Smaller shards contain too few close neighbours for the error bounds to prune effectively.
_MIN_SHARD_SIZE = 4096
_INITIAL_CANDIDATES_PER_NEIGHBOUR = 16
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by the centroid (``centre``) of the unit vectors and a random orthogonal ``rotation``."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, seed: int = 0) -> Quantizer:
        return cls(
            centroid,
            np.linalg.qr(
                np.random.default_rng(seed).normal(size=(len(centroid), len(centroid)))
            )[0],
        )

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Encode unit vectors as packed sign bits and correction scalars.

        ``scale`` converts a dot product with the signs to one with the centred vector, ``shift`` undoes the centring,
        and ``spread`` is the standard deviation of the estimate for a query at distance 1 from the centroid.
        """
        centred = unit_vectors - self.centre
        dimensions = len(self.centre)
        rotated = centred @ self.rotation
        squared_norms = (rotated**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        stddevs = np.sqrt(
            np.maximum(scale**2 * dimensions - squared_norms, 0)
            / max(dimensions - 1, 1)
        )
        return np.packbits(rotated > 0, axis=1), {
            "scale": scale,
            "shift": centred @ self.centre,
            "spread": stddevs,
        }

    def estimate(
        self, unit_query: np.ndarray, codes: np.ndarray, scalars: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine similarity of ``unit_query`` to each encoded vector, with standard deviations."""
        rotated = np.zeros(8 * codes.shape[1])
        rotated[: len(unit_query)] = (unit_query - self.centre) @ self.rotation
        # Build a lookup table per code byte: the dot product of eight query components with all 256 sign patterns.
        signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[None, :], axis=0) - 1
        products = sum(
            table[byte] for table, byte in zip(rotated.reshape(-1, 8) @ signs, codes.T)
        )
        cosines = (
            scalars["scale"] * products + scalars["shift"] + unit_query @ self.centre
        )
        return cosines, scalars["spread"] * np.linalg.norm(rotated)


@dataclass(frozen=True)
class OneBitIndex:
    """Index of ``size`` materialized ``entries``, each holding a vector, its code and its correction scalars."""

    quantizer: Quantizer
    entries: DataFrame
    size: int

    @classmethod
    def build(cls, vectors: DataFrame, seed: int = 0) -> OneBitIndex:
        """Build an index from ``vectors`` (``vec_id``, ``embedding``).

        Rows with a null id are ignored, as are vectors that are null, zero, contain a null or non-finite component
        or do not have the most common length. Duplicate ids keep their lexicographically smallest vector.
        """
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimensions = (
            length_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[
                0
            ]
            or 1
        )
        rows = _deduplicate_by_id(vectors, dimensions)
        quantizer = Quantizer.around(_compute_centroid(rows, dimensions), seed)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix, norms = _to_scaled_matrix(batch["embedding"], dimensions)
                codes, scalars = quantizer.encode(matrix / norms[:, None])
                code_columns = {
                    "code": pa.array(map(bytes, codes), pa.binary()),
                    **scalars,
                }
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "embedding": batch["embedding"],
                        **code_columns,
                    }
                )

        schema = build_output_schema(
            rows, rows.columns, "code binary, scale double, shift double, spread double"
        )
        entries = materialize(rows.mapInArrow(encode, schema))
        return cls(quantizer, entries, entries.count())

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_stddevs: float = 2.5,
        task_values: int = 1 << 22,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity in double
        precision. Ties go to the smaller id. Queries that are invalid for indexing produce no rows. The error bound
        is ``num_stddevs`` standard deviations; at 2.5, under 1% of the true neighbours are missed. Each task holds
        about ``task_values`` vector components from each side.
        """
        quantizer = self.quantizer
        dimensions = len(self.quantizer.centre)
        queries = materialize(_deduplicate_by_id(queries, dimensions))
        rows_per_task = max(task_values // dimensions, 1)
        parallelism = min(
            queries.sparkSession.sparkContext.defaultParallelism,
            self.size // _MIN_SHARD_SIZE,
        )
        num_shards = max(math.ceil(self.size / rows_per_task), parallelism, 1)
        num_blocks = max(math.ceil(queries.count() / rows_per_task), 1)

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(quantizer, block, shard, k, num_stddevs)

        query_tiles = _replicate_to_tiles(
            queries, "block", num_blocks, "shard", num_shards
        )
        results = query_tiles.cogroup(
            _replicate_to_tiles(self.entries, "shard", num_shards, "block", num_blocks)
        ).applyInArrow(search_tile, "query_id long, vec_id long, score double")
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)"
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    rows = _filter_valid_vectors(vectors).where(F.size("embedding") == dimensions)
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _compute_centroid(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the mean of the normalized vectors, rounded so that it doesn't depend on summation order."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, norms = _to_scaled_matrix(batch["embedding"], dimensions)
            total = (matrix / norms[:, None]).sum(axis=0)
            yield pa.record_batch(
                {
                    "axis": np.arange(dimensions),
                    "total": total,
                    "n": [len(batch)] * dimensions,
                }
            )

    partial_sums = vectors.mapInArrow(sum_batches, "axis long, total double, n long")
    means = dict(
        partial_sums.groupBy("axis")
        .agg(F.expr("round(sum(total) / sum(n), 6)"))
        .collect()
    )
    return np.array([means.get(axis, 0.0) for axis in range(dimensions)])


def _replicate_to_tiles(
    rows: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash rows into ``bucket_col``, replicate them across ``replica_col``, and group them by tile."""
    bucketed = rows.withColumn(bucket_col, F.pmod(F.hash("vec_id"), F.lit(num_buckets)))
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    ).groupBy("block", "shard")


def _to_scaled_matrix(
    embeddings: pa.ListArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of row vectors and their norms. Rows are scaled exactly, by a power of two, to avoid overflow."""
    matrix = embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix**2).sum(axis=1))


def _search_tile(
    quantizer: Quantizer, block: pa.Table, shard: pa.Table, k: int, num_stddevs: float
) -> pa.Table:
    dimensions = len(quantizer.centre)
    ids = shard["vec_id"].to_numpy()
    vectors, norms = _to_scaled_matrix(shard["embedding"].combine_chunks(), dimensions)
    codes = np.frombuffer(b"".join(shard["code"].to_pylist()), np.uint8).reshape(
        -1, math.ceil(dimensions / 8)
    )
    scalars = {name: shard[name].to_numpy() for name in ("scale", "shift", "spread")}

    def rerank(
        candidates: np.ndarray, query: np.ndarray, norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = (vectors[candidates] * query).sum(axis=1) / (norms[candidates] * norm)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        return candidates[top_k], scores[top_k]

    results: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    queries = _to_scaled_matrix(block["embedding"].combine_chunks(), dimensions)
    for query_id, query, norm in zip(block["vec_id"].to_pylist(), *queries):
        eligible = np.flatnonzero(ids != query_id)
        if not len(eligible):
            continue
        estimates, stddevs = quantizer.estimate(query / norm, codes, scalars)
        num_initial = min(_INITIAL_CANDIDATES_PER_NEIGHBOUR * k, len(eligible))
        top_k, scores = rerank(
            eligible[np.argpartition(estimates[eligible], -num_initial)[-num_initial:]],
            query,
            norm,
        )
        is_candidate = (
            estimates + num_stddevs * stddevs + _ROUNDING_TOLERANCE >= scores[-1]
        )
        is_candidate[top_k] = True
        top_k, scores = rerank(eligible[is_candidate[eligible]], query, norm)
        results["query_id"] += [query_id] * len(top_k)
        results["vec_id"] += ids[top_k].tolist()
        results["score"] += scores.tolist()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )
