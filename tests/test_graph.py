"""Tests for chain traversal and shortest paths against pure Python reference implementations."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from adloom.operators import graph
from tests.support import multiset, create_df, collect_row_multiset


def follow_successors(successors: dict, node) -> list:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = successors.get(node)
    return path


@pytest.mark.parametrize(
    "walked_at_once", [0, 8, 1000], ids=["by doubling", "mixed", "within rows"]
)
def test_chain_traversal_stops_at_terminal_nodes_and_cycles(
    spark, monkeypatch, walked_at_once
):
    monkeypatch.setattr(graph, "MAX_LINKS_WALKED_AT_ONCE", walked_at_once)
    rng = Random(0)
    chains = [{}, {0: None}, {0: 0}, {5: 6}]
    chains += [
        {node: node + 1 for node in range(length)}
        for length in (1, 2, 3, 4, 7, 8, 9, 37)
    ]
    chains += [
        {node: node + 1 for node in range(length)} | {length: length // 2}
        for length in (3, 8, 20)
    ]
    chains += [{node: rng.randrange(13) for node in range(12)} for _ in range(30)]

    edges = [
        (chain_id, *edge)
        for chain_id, chain in enumerate(chains)
        for edge in chain.items()
    ]
    result_df = graph.traverse_chains(
        create_df(spark, "chain long, node long, next long", edges),
        create_df(
            spark,
            "chain long, node long",
            [(chain_id, 0) for chain_id in range(len(chains))],
        ),
    )
    expected = [
        (chain_id, node, i)
        for chain_id, chain in enumerate(chains)
        for i, node in enumerate(follow_successors(chain, 0))
    ]
    assert collect_row_multiset(result_df) == multiset(*expected)


def compute_distances(edges: list[tuple], origin: int) -> dict:
    distances, frontier, hops = {}, {origin}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            target for source, target in edges if source in frontier
        } - distances.keys() - {None}, hops + 1
    return distances


@pytest.fixture
def links(monkeypatch) -> list[tuple]:
    """Return edges for a long path into a cyclic subgraph, plus a hub, duplicates, a null target and self-loops."""
    monkeypatch.setattr(graph, "MAX_PAIRS_PER_KEY", 25)
    rng = Random(0)
    random_edges = [(rng.randrange(14, 24), rng.randrange(14, 24)) for _ in range(25)]
    return (
        [(n, n + 1) for n in range(14)]
        + random_edges
        + [(3, n) for n in range(30, 60)]
        + [(0, 1), (2, 2), (4, None)]
    )


def test_all_pairs_shortest_paths_matches_bfs(spark, links):
    expected = [
        (source, target, hops)
        for source in range(60)
        for target, hops in compute_distances(links, source).items()
        if hops
    ]
    assert collect_row_multiset(
        graph.all_pairs_shortest_paths(
            create_df(spark, "source long, target long", links)
        )
    ) == multiset(*expected)


def test_finds_reachable_nodes_from_multiple_origins(spark, links):
    origins = [4, 4, 15, *range(30, 130)]
    paths = [
        (target, hops, origin)
        for origin in set(origins)
        for target, hops in compute_distances(links, origin).items()
    ]
    expected = [
        (*min(group := list(target_paths)), len(group))
        for _, target_paths in groupby(sorted(paths), itemgetter(0))
    ]
    reachable_df = graph.find_reachable_nodes(
        create_df(spark, "source long, target long", links),
        create_df(spark, "source long", [(n,) for n in origins]),
    )
    assert collect_row_multiset(reachable_df) == multiset(*expected)


def test_counts_origins_through_hub_without_materializing_all_pairs(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    edges = [(n, 0) for n in range(1, 1501)] + [(0, -n) for n in range(1, 1501)]
    reachable_df = graph.find_reachable_nodes(
        create_df(spark, "source long, target long", edges),
        spark.range(1, 1501).toDF("source"),
    )
    assert collect_row_multiset(
        reachable_df.filter("target < 0"), "hops", "nearest", "origins"
    ) == multiset(*[(2, 1, 1500)] * 1500)
    assert sum(df.count() for df in materialized_dfs) < 50_000


def test_skew_join_distributes_hub_pairs_across_partitions(spark):
    left_df, right_df = (
        spark.range(0, 1500, 1, 1).selectExpr("id % 1 AS via", f"id AS {endpoint}")
        for endpoint in ("a", "b")
    )
    partition_counts = (
        graph._skew_join_paths(left_df, right_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 1500**2
    assert max(row["count"] for row in partition_counts) < 1500**2 / 3
