"""Tests for connected components on path, star and random graphs."""

from __future__ import annotations

from itertools import pairwise
from random import Random
from unittest.mock import Mock

import pytest

from adloom.llm import components
from adloom.session import session_settings
from tests.support import LARGE_DATA_SETTINGS, create_df


def compute_expected_components(edges: list[tuple]) -> dict:
    component_by_node = {}
    for source, target in edges:
        if component_by_node.setdefault(
            source, {source}
        ) is not component_by_node.setdefault(target, {target}):
            merged = component_by_node[source] | component_by_node[target]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


@pytest.mark.parametrize("broadcast", [True, False])
def test_components_match_brute_force(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(components, "broadcast_if_few", lambda df, _count: df)
    rng = Random(8)
    edges = [
        *pairwise(range(200)),
        *[(1500, leaf) for leaf in range(1000, 1300)],
        (1, 0),
        (1, 0),
    ]
    edges += [tuple(rng.sample(range(-400, -1), 2)) for _ in range(220)]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        edges_df = create_df(
            spark,
            "source long, target long",
            [*edges, (7000, 7000), (None, 3), (7001, None)],
        )
        assert dict(
            components.connected_components(edges_df).collect()
        ) == compute_expected_components(edges)


def test_large_star_graph_converges_in_two_steps(spark, monkeypatch):
    step_spy = Mock(wraps=components._least_neighbours)
    monkeypatch.setattr(components, "_least_neighbours", step_spy)
    star_df = spark.range(1, 50_000).selectExpr("id AS source", "0L AS target")
    assert (
        components.connected_components(star_df).filter("component = 0").count()
        == 50_000
    )
    assert step_spy.call_count == 2


def test_empty_edge_list_returns_no_nodes(spark):
    assert components.connected_components(
        create_df(spark, "source string, target string", [])
    ).isEmpty()
