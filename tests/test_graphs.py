"""Compare the graph algorithms with reference implementations on a mix of deep, dense and star graphs."""

from collections import defaultdict
from functools import cache
from itertools import pairwise, product
from random import Random

from panelworks.operators import graphs
from panelworks.schemas import BIGINT, struct
from tests.compare import frame, rows

EDGE_SCHEMA = struct(src=BIGINT, dst=BIGINT)


def _build_edges():
    rng = Random(5)
    chain = list(pairwise(range(100, 250)))
    cycle = list(pairwise([*range(300, 345), 300]))
    linked_cycles = [
        edge
        for n in range(400, 416, 2)
        for edge in ((n, n + 1), (n + 1, n), (n, n + 2))
    ]
    ladder = [(n, n + step) for n in range(500, 508) for step in (1, 2)]
    star = [(n, 600) for n in range(601, 640)] + [(600, n) for n in range(640, 650)]
    random_edges = [(rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(75)]
    return [
        *chain,
        *cycle,
        *linked_cycles,
        *ladder,
        *star,
        *random_edges,
        (700, 700),
        (701, 700),
        (701, 100),
        (701, 100),
    ]


EDGES = _build_edges()
NODES = sorted({node for edge in EDGES for node in edge})


def reference_shortest_paths(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    distances = {}
    for start in list(adjacency):
        frontier, hops = adjacency[start], 1
        while frontier:
            distances.update({(start, node): hops for node in frontier})
            frontier, hops = {
                b for a in frontier for b in adjacency[a] if (start, b) not in distances
            }, hops + 1
    return distances


def reference_strongly_connected_components(paths):
    components = defaultdict(list)
    for src, dst in paths:
        if (dst, src) in paths:
            components[src].append(dst)
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_transitive_closure(spark):
    expected = sorted(
        (*pair, hops) for pair, hops in reference_shortest_paths(EDGES).items()
    )
    assert (
        rows(graphs.transitive_closure(frame(spark, EDGE_SCHEMA, *EDGES))) == expected
    )


def test_transitive_closure_with_frontier_too_large_for_path_doubling(spark):
    layers = [
        range(0, 40),
        [50],
        range(100, 140),
        [150],
        range(200, 240),
        [250],
        [251],
        [252],
        [0],
    ]
    edges = [
        edge
        for src_layer, dst_layer in pairwise(layers)
        for edge in product(src_layer, dst_layer)
    ]
    expected = sorted(
        (*pair, hops) for pair, hops in reference_shortest_paths(edges).items()
    )
    assert (
        rows(graphs.transitive_closure(frame(spark, EDGE_SCHEMA, *edges))) == expected
    )


def test_longest_paths_exclude_nodes_that_reach_a_cycle(spark):
    paths = reference_shortest_paths(EDGES)
    nodes_reaching_cycle = {src for src, dst in paths if (dst, dst) in paths}

    @cache
    def longest_path_length(node):
        return node % 7 + max(
            (longest_path_length(dst) for src, dst in EDGES if src == node), default=0
        )

    weights_df = frame(
        spark, struct(node=BIGINT, weight=BIGINT), *((node, node % 7) for node in NODES)
    )
    expected = [
        (node, longest_path_length(node))
        for node in NODES
        if node not in nodes_reaching_cycle
    ]
    assert (
        rows(graphs.longest_paths(frame(spark, EDGE_SCHEMA, *EDGES), weights_df))
        == expected
    )


def test_cyclic_components(spark):
    result_df = graphs.assign_group_ids(
        graphs.cyclic_components(frame(spark, EDGE_SCHEMA, *EDGES))
    )
    assert rows(result_df) == reference_strongly_connected_components(
        reference_shortest_paths(EDGES)
    )


def test_connected_components(spark):
    result_df = graphs.assign_group_ids(
        graphs.connected_components(frame(spark, EDGE_SCHEMA, *EDGES))
    )
    assert rows(result_df) == reference_strongly_connected_components(
        reference_shortest_paths(EDGES + [edge[::-1] for edge in EDGES])
    )


def test_find_reachable_sinks(spark):
    paths = reference_shortest_paths(EDGES)
    sources = {src for src, _ in EDGES}

    def summarize_sinks(node):
        sinks = [
            (hops, dst)
            for (src, dst), hops in paths.items()
            if src == node and dst not in sources
        ]
        hops, nearest = min(sinks, default=(None, None))
        return (node, len(sinks), nearest, hops)

    assert rows(
        graphs.find_reachable_sinks(frame(spark, EDGE_SCHEMA, *set(EDGES)))
    ) == sorted(map(summarize_sinks, sources))


def test_transitive_closure_writes_each_pair_once(spark, saved_sizes):
    closure_df = graphs.transitive_closure(
        frame(spark, EDGE_SCHEMA, *pairwise(range(40)))
    )
    assert sum(saved_sizes) == closure_df.count() == 40 * 39 // 2
