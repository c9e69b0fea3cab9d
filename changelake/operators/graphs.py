"""Join-based graph algorithms. The number of iterations is logarithmic in the length of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.frames import with_expressions
from changelake.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_with_hot_keys,
    lookup_join,
)
from changelake.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges (``a``, ``b``) with a representative node of its ``component``.

    Each iteration merges every node into the lowest-ranked node within two hops, using a new pseudo-random
    ranking, then continues on the much smaller graph of those representatives (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). Nodes whose only edge
    is a self-loop are omitted.
    """
    edges_df = materialize(_symmetrize_edges(edges_df))
    contractions: list[DataFrame] = []
    while not edges_df.isEmpty():
        # Edges are stored in both directions, so both columns have the same hot keys.
        hot_keys = find_hot_keys(edges_df, ["b"])
        representatives_df = materialize(
            _assign_representatives(edges_df, hot_keys, seed=len(contractions))
        )
        contractions.append(representatives_df)
        contracted_df = edges_df.where("a < b")
        for _ in range(2):
            contracted_df = join_with_hot_keys(
                hot_keys, contracted_df, representatives_df.toDF("b", "leader"), ["b"]
            ).selectExpr("leader AS a", "a AS b")
        edges_df = materialize(_symmetrize_edges(contracted_df))

    labels_df = (
        contractions.pop() if contractions else edges_df.toDF("node", "component")
    )
    for representatives_df in reversed(contractions):
        relabelled_df = lookup_join(
            representatives_df, labels_df.toDF("component", "final"), ["component"]
        )
        labels_df = relabelled_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .distinct()
    )


def _assign_representatives(
    edges_df: DataFrame, hot_keys: HotKeys | None, seed: int
) -> DataFrame:
    """Assign each ``node`` the lowest-ranked node within two hops as its ``component``."""
    min_rank_node = F.expr(f"min_by(lowest, xxhash64({seed}, lowest)) AS lowest")
    candidates_df = edges_df.selectExpr(
        "b", f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS lowest"
    )
    one_hop_min_df = candidates_df.groupBy("b").agg(min_rank_node)
    return (
        join_with_hot_keys(hot_keys, edges_df, one_hop_min_df, ["b"])
        .groupBy("a")
        .agg(min_rank_node)
        .toDF("node", "component")
    )


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Follow each chain of links (``node``, ``target``, ``time``) while ``time`` is strictly increasing.

    Each node must have at most one outgoing link. Adds the chain's ``last`` node and its number of ``hops``.
    Uses pointer jumping: each iteration doubles the distance covered by an unresolved chain.
    """
    chains_df = materialize(
        links_df.selectExpr(
            "*", "target AS last", "time AS last_time", "1L AS hops", "true AS is_open"
        )
    )
    while not chains_df.where("is_open").isEmpty():
        successors_df = chains_df.selectExpr(
            "node AS last", "struct(time, last, last_time, hops, is_open) AS onward"
        )
        can_extend = "(onward.time > last_time) IS TRUE"
        extended_df = with_expressions(
            lookup_join(chains_df.where("is_open"), successors_df, ["last"]),
            last=f"if({can_extend}, onward.last, last)",
            last_time=f"if({can_extend}, onward.last_time, last_time)",
            hops=f"hops + if({can_extend}, onward.hops, 0)",
            is_open=f"{can_extend} AND onward.is_open",
        )
        chains_df = materialize(
            chains_df.where("NOT is_open").unionByName(extended_df.drop("onward"))
        )
    return chains_df.drop("last_time", "is_open")
