"""Tests that skew-handling operators return exact results and split hot keys into small partitions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from changelake import settings
from changelake.operators import timelines
from changelake.operators.graphs import connected_components, resolve_chains
from changelake.operators.percentiles import exact_percentiles
from changelake.operators.skew import find_hot_keys, lookup_join
from changelake.operators.timelines import Timelines
from changelake.scratch import materialize
from tests.brute_force.values import group_by_columns
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.messages import create_df
from tests.support.sessions import create_session_with_conf

TASK_ROWS = 50


@pytest.fixture(scope="module")
def session(spark):
    return create_session_with_conf(spark, {settings.TASK_ROWS: TASK_ROWS})


@pytest.fixture(scope="module")
def skewed():
    """Return rows with a hot key, a hot null key, a heavily duplicated row and some low-frequency keys."""
    rng = random.Random(1)
    keys = ["hot"] * 600 + [None] * 400 + [f"quiet{i % 100}" for i in range(300)]
    rows = [
        {"key": key, "at": index, "value": rng.choice([None, *range(-9, 9)])}
        for index, key in enumerate(keys)
    ]
    rows += [{"key": "copies", "at": 0, "value": 1}] * 600
    return rng.sample(rows, len(rows))


@pytest.fixture(scope="module")
def skewed_frame(session, skewed):
    return create_df(session, skewed, "key string, at int, value int")


def test_scans_over_split_timelines_match_brute_force(skewed, skewed_frame):
    expected = []
    for _, group in group_by_columns(skewed, "key"):
        group.sort(key=lambda row: row["at"])
        for index, row in enumerate(group):
            preceding = [
                other["value"] for other in group[:index] if other["value"] is not None
            ]
            following = [
                other["value"]
                for other in group[index + 1 :]
                if other["value"] is not None
            ]
            lag_lead = {
                "last": preceding[-1] if preceding else None,
                "next": group[index + 1]["at"] if index + 1 < len(group) else None,
            }
            aggs = {
                "peak": max(preceding, default=None),
                "later_peak": max(following, default=None),
                "rest": sum(following),
            }
            expected.append(row | {"earlier": index} | lag_lead | aggs)

    scanned = Timelines.of(skewed_frame, ["key"], ["at"]).scan(
        earlier=timelines.rows_before(),
        last=timelines.previous("value"),
        next=timelines.lead_value("at"),
        peak=timelines.max_before("value"),
        later_peak=timelines.max_after("value"),
        rest=timelines.sum_after("value"),
    )
    # Forward and backward scans may order duplicate rows differently, so compare each direction separately.
    actual = collect_rows(scanned.rows)
    for scan_columns in (["earlier", "last", "next", "peak"], ["later_peak", "rest"]):
        columns = ["key", "at", "value", *scan_columns]
        assert_same_rows(
            *[
                [{name: row[name] for name in columns} for row in rows]
                for rows in (actual, expected)
            ]
        )


def test_hot_keys_are_split_into_bounded_partitions(skewed_frame):
    split = Timelines.of(skewed_frame, ["key"], ["at"])
    partition_sizes = Counter(
        collect_sorted_values(split.cut, "key", "_piece")
    ) + Counter(collect_sorted_values(split.whole, "key"))
    assert {key for key, _ in collect_sorted_values(split.cut, "key", "_piece")} == {
        "hot",
        "copies",
        None,
    }
    assert max(partition_sizes.values()) <= 3 * TASK_ROWS


def test_uniform_or_small_input_has_no_hot_keys(spark, session):
    assert find_hot_keys(session.range(5000), ["id"]) is None
    assert (
        find_hot_keys(materialize(spark.range(5000).selectExpr("0 AS id")), ["id"])
        is None
    )


def test_lookup_join_matches_left_join(session, skewed, skewed_frame):
    labels = {"hot": "a", "quiet7": "b", "unused": "c"}
    lookup_df = create_df(
        session,
        [{"key": key, "label": label} for key, label in labels.items()],
        "key string, label string",
    )
    expected = [row | {"label": labels.get(row["key"])} for row in skewed]
    assert_same_rows(lookup_join(skewed_frame, lookup_df, ["key"]), expected)


def test_percentiles_match_linear_interpolation(skewed, skewed_frame):
    quantiles = {"p0": 0, "p50": 0.5, "p99": 0.99, "p100": 1}
    actual = {
        row["key"]: row
        for row in collect_rows(
            exact_percentiles(skewed_frame, ["key"], "double(at)", quantiles)
        )
    }
    for key, group in group_by_columns(skewed, "key"):
        expected = np.quantile([row["at"] for row in group], list(quantiles.values()))
        assert [actual[key["key"]][name] for name in quantiles] == pytest.approx(
            list(expected)
        )


def test_connected_components_of_long_chain_and_star(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, 1000 + leaf) for leaf in range(50)]
    edges_df = create_df(
        spark,
        [{"a": a, "b": b} for a, b in [*chain, *star, *star, (7000, 7000)]],
        "a int, b int",
    )
    labelled_nodes = collect_rows(connected_components(edges_df))
    components = sorted(
        sorted(row["node"] for row in group)
        for _, group in group_by_columns(labelled_nodes, "component")
    )
    assert components == [list(range(201)), list(range(1000, 1050))]


def test_resolve_chains_traverses_cycle_while_time_increases(spark):
    links = [
        {"node": node, "target": (node + 1) % 9, "time": node} for node in range(9)
    ]
    chains_df = resolve_chains(
        create_df(spark, links, "node int, target int, time int")
    )
    assert collect_sorted_values(chains_df, "node", "last", "hops") == [
        (node, 0, 9 - node) for node in range(9)
    ]
