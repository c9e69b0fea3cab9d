"""Exact Jaccard self-join of documents on word shingles, with clustering by connected components.

Documents that share a PartEnum signature form a bucket, and every similar pair (an edge) shares a bucket. Candidate
pairs are never materialized as rows. Instead, candidates are verified exactly in tiles of bounded size. For
clustering, each tile returns only a spanning forest, and most tiles can be skipped:

1. Documents with identical shingle sets are deduplicated by digest, leaving one representative.
2. Each document is verified against its most likely matches in one or two tiles. This connects almost all
   near-duplicates in linear time, however many there are.
3. Buckets that still span several components are grouped by their largest component. Members outside it are
   verified against all other members, so no edge between components is missed. If a group needs several tiles,
   members that share too few shingles with other documents are pruned first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from changelake.llm.batches import slice_by_bytes, select_texts
from changelake.llm.lookups import stored_for_joins, exclude_ids
from changelake.llm.partenum import PartEnum
from changelake.llm.shared_keys import count_shared_keys, find_shared_keys
from changelake.operators.graphs import connected_components
from changelake.scratch import materialize

# A tile holds one or two blocks of about this many shingles. Each document also adds a fixed overhead.
BLOCK_SHINGLES = 1 << 17
_WEIGHT_SQL = "n_shingles + 256"

_MATRIX_CELLS = 1 << 22
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cluster_near_duplicates(
    docs: DataFrame, scheme: PartEnum = PartEnum(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return each integer ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    A ``text`` that is null or has no words has no shingles and matches nothing. Rows with a null id are ignored.
    A duplicate id produces one row, with the matches of all its texts and the largest shingle count.
    ``docs`` is scanned three times. ``block_shingles`` only affects how the work is partitioned.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        candidates = _find_candidates(docs, scheme)
        edges = _verify_pairs(
            _build_primary_tiles(candidates.homes, block_shingles),
            candidates.texts,
            scheme,
            _spanning_forest,
        )
        unresolved_tiles = _build_unresolved_tiles(
            candidates, _find_components(edges), scheme, block_shingles
        )
        extra_edges = _verify_pairs(
            unresolved_tiles, candidates.texts, scheme, _spanning_forest
        )
        exact_edges = _duplicates_to_edges(candidates.equal.where("NOT has_one_set"))
        components = _find_components(
            edges.union(extra_edges).union(exact_edges)
        ).withColumnRenamed("doc_id", "original")
    duplicates = candidates.equal.where("has_one_set").select("doc_id", "original")
    canonical = candidates.sizes.join(duplicates, "doc_id", "left").withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    joined = canonical.join(components, "original", "left")
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(class.id, original) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, scheme: PartEnum = PartEnum(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as their smallest ids ``a`` < ``b`` and their ``similarity``.

    An exact duplicate is paired only with the first document that has its set. Nulls and duplicate ids are handled
    as in :func:`cluster_near_duplicates`, which is preferable when thousands of near-duplicates all match each other.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        candidates = _find_candidates(docs, scheme)
        exact_edges = _duplicates_to_edges(candidates.equal)
        tiles = _build_unresolved_tiles(
            candidates, _find_components(exact_edges.limit(0)), scheme, block_shingles
        )
        edges = _verify_pairs(
            tiles,
            candidates.texts,
            scheme,
            lambda linked: np.argwhere(np.triu(linked, 1)),
        )
    return (
        edges.union(exact_edges)
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.max("similarity").alias("similarity"))
    )


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep the rows of ``docs`` whose id is null or the smallest in its :func:`cluster_near_duplicates` cluster."""
    return exclude_ids(
        docs, cluster_near_duplicates(docs, scheme).where("doc_id != component_id")
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as the step is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@dataclass(frozen=True)
class _Candidates:
    """Shingle counts (``sizes``), exact duplicates (``equal``), and bucket ``members`` with their texts."""

    sizes: DataFrame
    equal: DataFrame
    members: DataFrame
    homes: DataFrame
    texts: DataFrame


def _find_candidates(docs: DataFrame, scheme: PartEnum) -> _Candidates:
    texts = select_texts(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "cast(text AS binary) AS text"
    )
    texts = texts.where("doc_id IS NOT NULL")
    summaries = materialize(_summarize_shingle_sets(texts, scheme))
    aggs = (
        "max(n_shingles) AS n_shingles",
        "min(n_shingles) AS fewest",
        "min(digest) = max(digest) AS has_one_set",
    )
    sizes = materialize(summaries.groupBy("doc_id").agg(*map(F.expr, aggs)))
    duplicates = materialize(_find_duplicate_sets(summaries).join(sizes, "doc_id"))

    deduped = exclude_ids(texts, duplicates.where("has_one_set"))
    shared = find_shared_keys(
        deduped,
        lambda text: scheme.signatures(scheme.shingles(text)),
        _total_shingles(sizes),
    )
    members = materialize(shared.withColumnRenamed("key", "signature"))
    groups = materialize(_assign_primary_groups(members).join(sizes, "doc_id"))
    ids = stored_for_joins(groups.select("doc_id"))
    return _Candidates(
        sizes,
        duplicates,
        members,
        groups,
        materialize(texts.join(ids, "doc_id", "left_semi").distinct()),
    )


def _summarize_shingle_sets(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                sets = [
                    scheme.shingles(text) for text in batch["text"][chunk].to_pylist()
                ]
                summary = {
                    "n_shingles": list(map(len, sets)),
                    "digest": list(map(xxh3_128_digest, sets)),
                }
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **summary})

    return texts.mapInArrow(summarize, "doc_id long, n_shingles long, digest binary")


def _find_duplicate_sets(summaries: DataFrame) -> DataFrame:
    """Map each ``doc_id`` with a duplicate shingle set to ``original``, the smallest id with that set."""
    by_digest = summaries.where("n_shingles > 0").groupBy("digest")
    groups = by_digest.agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
    duplicates = summaries.join(materialize(groups.where("n > 1")), "digest")
    return (
        duplicates.where("doc_id != original").select("doc_id", "original").distinct()
    )


def _duplicates_to_edges(duplicates: DataFrame) -> DataFrame:
    return duplicates.selectExpr("original AS a", "doc_id AS b", "1D AS similarity")


def _find_components(edges: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in ``edges`` with ``class``, a struct of its component's size and smallest ``id``."""
    labels = materialize(connected_components(edges))
    components = labels.groupBy("component").agg(
        F.expr("struct(count(*) AS members, min(node) AS id) AS class")
    )
    return materialize(
        labels.join(materialize(components), "component").selectExpr(
            "node AS doc_id", "class"
        )
    )


def _total_shingles(sizes: DataFrame) -> int:
    return sizes.agg(F.sum("n_shingles")).first()[0] or 0


def _assign_primary_groups(members: DataFrame) -> DataFrame:
    """Assign each document a group (``circle``): the id that is most often the smallest in its buckets."""
    min_ids = materialize(
        members.groupBy("signature").agg(F.min("doc_id").alias("circle"))
    )
    votes = members.join(min_ids, "signature").groupBy("doc_id", "circle").count()
    return votes.groupBy("doc_id").agg(
        F.min_by("circle", F.struct(-F.col("count"), "circle")).alias("circle")
    )


def _build_primary_tiles(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition groups into tiles. Multi-block groups are split with two salts so their tiles' edges connect."""
    blocks = groups.groupBy("circle").agg(
        F.expr(f"ceil(sum({_WEIGHT_SQL}) / {block_shingles}) AS blocks")
    )
    salted = groups.join(materialize(blocks), "circle").selectExpr(
        "*", "explode(sequence(1, least(blocks, 2))) AS deal"
    )
    return salted.selectExpr(
        "doc_id", "xxhash64(circle, deal, pmod(xxhash64(deal, doc_id), blocks)) AS tile"
    )


def _build_unresolved_tiles(
    candidates: _Candidates,
    components: DataFrame,
    scheme: PartEnum,
    block_shingles: int,
) -> DataFrame:
    """Build tiles that cover every edge between two ``components`` or involving a document outside them."""
    groups = materialize(
        _find_unresolved_groups(candidates.members, components).join(
            candidates.sizes, "doc_id"
        )
    )
    return _build_covering_tiles(
        _prune_candidates(groups, candidates.texts, scheme, block_shingles),
        block_shingles,
    )


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Group members of multi-component buckets by the largest component (``circle``), flagging those outside it."""
    labelled = members.join(components, "doc_id", "left").selectExpr(
        "signature",
        "doc_id",
        "coalesce(class.id, doc_id) AS own",
        "coalesce(class.members, 1) AS members",
    )
    buckets = labelled.groupBy("signature").agg(
        F.max_by("own", F.struct("members", "own")).alias("circle"),
        F.expr("min(own) < max(own) AS is_open"),
    )
    unresolved = labelled.join(materialize(buckets.where("is_open")), "signature")
    return unresolved.selectExpr(
        "circle", "doc_id", "own != circle AS is_outside"
    ).distinct()


def _count_blocks(groups: DataFrame, block_shingles: int) -> DataFrame:
    def count_sql(condition: str) -> str:
        return f"greatest(ceil(sum(if({condition}, {_WEIGHT_SQL}, 0)) / {block_shingles}), 1)"

    aggs = (
        f"{count_sql('is_outside')} AS outside",
        f"{count_sql('NOT is_outside')} AS inside",
        "min(fewest) AS smallest",
    )
    return materialize(groups.groupBy("circle").agg(*map(F.expr, aggs)))


def _prune_candidates(
    groups: DataFrame, texts: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Drop members of multi-tile groups that share too few shingles to match any other member.

    These are typically documents that only have boilerplate in common, or heavily edited copies.
    """
    large_groups = _count_blocks(groups, block_shingles).where("outside + inside > 2")
    if large_groups.isEmpty():
        return groups
    members = groups.join(large_groups, "circle")
    sizes = materialize(members.select("doc_id", "n_shingles").distinct())
    shared_counts = count_shared_keys(
        texts.join(sizes, "doc_id", "left_semi"),
        scheme.shingles,
        _total_shingles(sizes),
    )
    with_counts = members.join(shared_counts, "doc_id", "left")
    min_union_sql = "fewest + greatest(smallest - shared, 0)"
    below_threshold = with_counts.fillna({"shared": 0}).where(
        f"100 * shared < {scheme.percent} * ({min_union_sql})"
    )
    return materialize(groups.join(below_threshold, ["circle", "doc_id"], "left_anti"))


def _build_covering_tiles(groups: DataFrame, block_shingles: int) -> DataFrame:
    """Build two-block tiles that pair each member outside a group's largest component with every other member."""
    block_sql = "if(is_outside, pmod(xxhash64(doc_id), outside), outside + pmod(xxhash64(doc_id), inside))"
    block_pairs = groups.join(
        _count_blocks(groups, block_shingles), "circle"
    ).selectExpr(
        "*",
        f"{block_sql} AS block",
        "explode(sequence(0L, outside + if(is_outside, inside, 0) - 1)) AS other",
    )
    tile_sql = "xxhash64(circle, least(block, other), greatest(block, other))"
    return block_pairs.where("block != other").selectExpr(
        "doc_id", f"{tile_sql} AS tile"
    )


def _verify_pairs(
    tiles: DataFrame,
    texts: DataFrame,
    scheme: PartEnum,
    select_edges: Callable[[np.ndarray], Iterable],
) -> DataFrame:
    """Return the edges (``a``, ``b``, ``similarity``) that ``select_edges`` picks from each tile's adjacency matrix."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        intersection = _intersection_sizes(
            [scheme.shingles(text) for text in tile["text"].to_pylist()]
        )
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        adjacency = (intersection > 0) & (100 * intersection >= scheme.percent * union)
        pairs = np.array(list(select_edges(adjacency)), np.int64).reshape(-1, 2).T
        a, b = np.sort(tile["doc_id"].to_numpy()[pairs], axis=0)
        return pa.table(
            {"a": a, "b": b, "similarity": intersection[*pairs] / union[*pairs]}
        )

    texts_by_tile = tiles.join(texts, "doc_id").groupBy("tile")
    return materialize(
        texts_by_tile.applyInArrow(verify_tile, "a long, b long, similarity double")
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix of shared shingles by its transpose."""
    sizes = [len(shingles) for shingles in sets]
    shingles = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles)
    is_first = np.diff(shingles[order], prepend=~shingles[order[:1]]) != 0
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = set_ids[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    step = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_columns, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, num_columns - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return intersection


def _spanning_forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    unvisited = np.ones(len(linked), bool)
    for root in range(len(linked)):
        queue = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in queue:
            neighbours = np.flatnonzero(linked[node] & unvisited)
            unvisited[neighbours] = False
            queue.extend(neighbours)
            yield from ((node, neighbour) for neighbour in neighbours)
