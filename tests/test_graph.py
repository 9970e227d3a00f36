"""Tests for connected components and shortest paths, in single-task and distributed execution."""

from collections import defaultdict
from random import Random
from unittest.mock import Mock

import pytest

from cardhouse.operators import graph as paths
from cardhouse.operators.graph import connected_components, find_nearest_sources
from cardhouse.operators.skew import MAX_GROUP_ROWS
from cardhouse.schemas import TEXT, TableSpec
from tests.support import to_multiset, make_df

EDGES = TableSpec("edges", {"a": TEXT, "b": TEXT})


def make_edges(chain: int) -> list[tuple[str, str]]:
    """Build a shuffled chain, a star, a sparse random graph, a self-loop and duplicate edges."""
    rng = Random(chain)
    chain_nodes = [f"chain{i}" for i in rng.sample(range(chain), chain)]
    random_edges = [
        (f"t{rng.randrange(30)}", f"t{rng.randrange(30)}") for _ in range(14)
    ]
    star_edges = [(f"ray{i}", "z-hub") for i in range(60)]
    return [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *random_edges,
        *random_edges[:3],
        ("loop", "loop"),
    ]


def shortest_distances(edges, source) -> dict[str, int]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(params=["one task", "many tasks"])
def edges_of(request, spark, configure):
    if request.param == "many tasks":
        configure(MAX_GROUP_ROWS, 8)
        configure("spark.sql.adaptive.enabled", False)
    return lambda edges: make_df(spark, EDGES, [{"a": a, "b": b} for a, b in edges])


def test_connected_components_match_bfs(edges_of):
    edges = make_edges(chain=200)
    roots = {
        node: min(shortest_distances(edges, node)) for edge in edges for node in edge
    }
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert to_multiset(connected_components(edges_of(edges))) == to_multiset(expected)


def test_nearest_sources_match_bfs(edges_of):
    edges = make_edges(chain=12)
    sources = ["chain0", "chain5", "ray7", "ray3", "t1", "t2", "alone"]
    nearest = {}
    for source in sources:
        for node, hops in shortest_distances(edges, source).items():
            nearest[node] = min((hops, source), nearest.get(node, (hops, source)))
    actual_df = find_nearest_sources(
        edges_of(edges), edges_of(zip(sources, sources)).select("a")
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, *path) for node, path in nearest.items()
    )


def test_long_chain_converges_in_far_fewer_iterations_than_hops(
    spark, configure, monkeypatch
):
    configure(MAX_GROUP_ROWS, 1_000)
    search_spy = Mock(wraps=paths._search)
    monkeypatch.setattr(paths, "_search", search_spy)
    edges_df = spark.range(1_200).selectExpr("string(id) AS a", "string(id + 1) AS b")
    actual_df = find_nearest_sources(edges_df, spark.sql("SELECT '0'"))
    assert to_multiset(actual_df) == to_multiset(
        (str(hops), hops, "0") for hops in range(1_201)
    )
    assert 1 < search_spy.call_count < 20


def test_connected_components_ignore_duplicate_edges(edges_of):
    assert to_multiset(
        connected_components(edges_of([("a", "b"), ("b", "a")] * 40))
    ) == to_multiset([("b", "a")])


def test_empty_graph_has_no_components(edges_of):
    assert connected_components(edges_of([])).isEmpty()
