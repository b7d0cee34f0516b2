"""Graph algorithms implemented as iterative joins over an edge table with ``src`` and ``dst`` columns.

Each runs to convergence, regardless of graph depth. Every iteration is checkpointed to shared storage,
which truncates lineage and limits recomputation after executor loss to one iteration. High-degree nodes
are handled by map-side aggregation and ``skew_aware_join``; adjacency lists are never collected.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.joins import skew_aware_join
from panelworks.workspace import Saved, materialize, read_saved_results, save

# Maximum frontier size, as a multiple of the edge count, at which path doubling is still worthwhile.
_DOUBLING_FRONTIER = 4
# Trimming continues while each iteration retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.9


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable ``src`` and ``dst`` pair with its shortest path length in ``hops``.

    Each iteration extends the frontier, the pairs exactly ``depth`` hops apart. A small frontier is
    extended by all known paths, which doubles the depth. A large one would find each new pair through
    many intermediate nodes, so it reuses the shorter step size of earlier iterations. Each iteration
    writes only its new pairs, and the result is their union.
    """
    path_batches = step_batches = [
        save(edges.select("src", "dst").distinct().withColumn("hops", F.lit(1)))
    ]
    edge_count = frontier_size = path_batches[0].rows
    depth = step_hops = 1
    while frontier_size:
        if frontier_size <= _DOUBLING_FRONTIER * edge_count:
            step_batches, step_hops = path_batches, depth
        frontier = (
            path_batches[-1]
            .frame.filter(F.col("hops") == depth)
            .selectExpr("src", "dst AS via")
        )
        extensions = read_saved_results(step_batches).selectExpr(
            "src AS via", "dst", f"hops + {depth} AS hops"
        )
        candidate_paths = (
            skew_aware_join(frontier, extensions, "via", "inner")
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        known_paths = skew_aware_join(
            read_saved_results(path_batches),
            frontier.select("src").distinct(),
            "src",
            "left_semi",
        )
        depth += step_hops
        new_paths = save(
            candidate_paths.join(known_paths, ["src", "dst"], "left_anti"),
            frontier=F.count_if(F.col("hops") == depth),
        )
        path_batches = [*path_batches, new_paths]
        frontier_size = new_paths.metrics["frontier"]
    return read_saved_results(path_batches)


def find_reachable_sinks(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """For each non-sink ``node``, count the reachable ``sinks`` and find the ``nearest`` one and its ``hops``.

    A sink has no outgoing edges; distance ties go to the smallest sink. ``edges`` must be distinct and
    is read several times. Each value of the ``within`` columns defines a separate graph. In each
    iteration, a node inherits its successors' known sinks and skips any successor with a single
    outgoing edge (pointer jumping), so a linear chain takes a logarithmic number of iterations.
    """
    join_keys = [*within, "dst"]
    progress = F.expr("struct(count(sinks), sum(if(sinks IS NULL, 0, hops)))")
    state = save(
        _collapse_sinks(edges, within).withColumn("hops", F.lit(1)), progress=progress
    )
    while True:
        next_edges = state.frame.selectExpr(
            *within, "src AS dst", "struct(dst, hops, sinks) AS onward"
        )
        single_successor_edges = (
            next_edges.groupBy(*join_keys)
            .agg(F.max("onward").alias("onward"))
            .filter(F.count("*") == 1)
        )
        shortcut_paths = skew_aware_join(state.frame, single_successor_edges, join_keys)
        sink_paths = skew_aware_join(
            state.frame.filter("sinks IS NULL"),
            next_edges.filter("onward.sinks IS NOT NULL"),
            join_keys,
            "inner",
        )
        # In a cycle with no reachable sink, hop counts keep doubling and may overflow to null.
        shortest_paths = (
            shortcut_paths.unionByName(sink_paths)
            .groupBy(*within, "src", F.coalesce("onward.dst", "dst").alias("dst"))
            .agg(
                F.expr("max(coalesce(onward.sinks, sinks))").alias("sinks"),
                F.expr(
                    "min(if(onward IS NULL, hops, try_add(hops, onward.hops)))"
                ).alias("hops"),
            )
        )
        with state as previous:
            state = save(shortest_paths, progress=progress)
        if state.metrics == previous.metrics:
            break
    nearest = F.min(F.when(F.isnotnull("sinks"), F.struct("hops", "dst")))
    return state.frame.groupBy(*within, F.col("src").alias("node")).agg(
        F.zeroifnull(F.sum("sinks")).alias("sinks"),
        nearest["dst"].alias("nearest"),
        nearest["hops"].alias("hops"),
    )


def _collapse_sinks(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Collapse sibling sinks and annotate each edge into a sink with the number of ``sinks`` it represents.

    Sinks that share the same single predecessor are always reached together, so the smallest represents
    them all. This avoids a cross product when a node has both many sinks and many predecessors.
    """
    endpoints = edges.selectExpr(
        *within, "stack(2, src, true, dst, false) AS (dst, leaves)"
    )
    sink_in_degrees = (
        endpoints.groupBy(*within, "dst")
        .agg(F.count("*").alias("entries"))
        .filter(~F.bool_or("leaves"))
    )
    return (
        skew_aware_join(edges, sink_in_degrees, [*within, "dst"])
        .groupBy(*within, "src", F.expr("if(entries = 1, NULL, dst)"))
        .agg(
            F.min("dst").alias("dst"),
            F.expr("nullif(count(entries), 0)").alias("sinks"),
        )
        .select(*within, "src", "dst", "sinks")
    )


def longest_paths(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the maximum total path ``weight``, as ``length``, from each node that cannot reach a cycle.

    ``weights`` must have one row per ``node``, cover every edge endpoint, and have no negative weights.
    A state row gives two lower bounds on its node's length: ``floor``, and ``offset`` plus the
    length of ``via``. A node with at most one remaining ``via`` is substituted into the rows that
    reference it. This never adds rows and halves every linear chain in each iteration.
    """
    initial_state = skew_aware_join(
        weights, edges.selectExpr("src AS node", "dst AS via"), "node"
    ).selectExpr(
        "node", "via", "if(via IS NULL, NULL, weight) AS offset", "weight AS floor"
    )
    state = save(initial_state, unresolved=F.count("via"))
    while True:
        substitutions = _find_single_successor_nodes(state.frame).toDF(
            "via", "next_via", "next_offset", "next_floor"
        )
        # Sums in a cycle are meaningless and keep doubling, so they may overflow to null.
        next_state = skew_aware_join(
            state.frame, substitutions.withColumn("found", F.lit(True)), "via"
        ).selectExpr(
            "node",
            "if(found, next_via, via) AS via",
            "if(found, try_add(offset, next_offset), offset) AS offset",
            "greatest(floor, try_add(offset, next_floor)) AS floor",
        )
        with state as previous:
            state = save(next_state, unresolved=F.count("via"))
        if state.metrics["unresolved"] in (0, previous.metrics["unresolved"]):
            return (
                _find_single_successor_nodes(state.frame)
                .filter("via IS NULL")
                .selectExpr("node", "floor AS length")
            )


def _find_single_successor_nodes(state: DataFrame) -> DataFrame:
    nodes = state.groupBy("node").agg(
        F.min("via").alias("via"),
        F.max("offset").alias("offset"),
        F.max("floor").alias("floor"),
        F.max("via").alias("last_via"),
    )
    return nodes.filter("via <=> last_via").drop("last_via")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected ``component`` to each ``node`` that shares an edge with another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member of its
    neighbourhood with the smallest hash, and the graph shrinks by a constant factor in each iteration.
    Alternate iterations exclude the node from its own neighbourhood, so all leaves of a star merge at once.
    """
    remaining_edges = save(_to_undirected(edges))
    mappings = []
    for seed in count():
        neighbours = remaining_edges.frame.selectExpr(
            "stack(2, src, dst, dst, src) AS (node, neighbour)"
        )
        candidate = F.col("neighbour")
        if seed % 2:
            candidate = F.expr(
                f"if(xxhash64({seed}, node) < xxhash64({seed}, neighbour), node, neighbour)"
            )
        mapping = materialize(
            neighbours.groupBy("node").agg(
                F.min_by(candidate, F.xxhash64(F.lit(seed), candidate)).alias(
                    "component"
                )
            )
        )
        mappings.append(mapping)
        remapped_edges = skew_aware_join(
            remaining_edges.frame, mapping.toDF("src", "new_src"), "src", "inner"
        )
        remapped_edges = skew_aware_join(
            remapped_edges, mapping.toDF("dst", "new_dst"), "dst", "inner"
        )
        with remaining_edges:
            contracted_edges = save(
                _to_undirected(
                    remapped_edges.selectExpr("new_src AS src", "new_dst AS dst")
                )
            )
        remaining_edges = contracted_edges
        if not remaining_edges.rows:
            break

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            earlier, later.toDF("component", "merged_into"), "component"
        )
        return joined.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )

    return reduce(compose_mappings, reversed(mappings))


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("src != dst")
    return non_loop_edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` of each ``node`` on a cycle.

    Uses the min-label algorithm (Yan et al., 2014): label each node with the lowest-hash node it can
    reach and the lowest-hash node that can reach it. A node whose two labels match belongs to that
    label's component. Edges whose endpoints have different labels belong to no component and are
    removed. The process repeats on the remaining edges.
    """
    component_batches = []
    remaining_edges = edges.select("src", "dst").distinct()
    while True:
        with _trim_graph(remaining_edges) as trimmed, _propagate_min_labels(
            trimmed.frame
        ) as min_labels:
            labels = min_labels.frame.groupBy("node").agg(
                F.expr(
                    "struct(max(if(forward, label, NULL)) AS ahead, max(if(forward, NULL, label)) AS behind)"
                )
            )
            labelled_edges = skew_aware_join(
                trimmed.frame, labels.toDF("src", "labels"), "src", "inner"
            )
            same_label_edges = skew_aware_join(
                labelled_edges,
                labels.toDF("dst", "labels"),
                ["dst", "labels"],
                "left_semi",
            )
            classified_edges = save(
                same_label_edges.selectExpr(
                    "src",
                    "dst",
                    "if(labels.ahead = labels.behind, labels.ahead, NULL) AS component",
                ),
                undecided=F.count_if(F.isnull("component")),
            )
        component_batches.append(
            classified_edges.frame.filter("component IS NOT NULL").selectExpr(
                "src AS node", "component"
            )
        )
        if not classified_edges.metrics["undecided"]:
            return reduce(DataFrame.unionByName, component_batches).distinct()
        remaining_edges = classified_edges.frame.filter("component IS NULL").select(
            "src", "dst"
        )


def _trim_graph(edges: DataFrame) -> Saved:
    """Prune sources and sinks while the graph shrinks fast enough. Long chains are left to label propagation."""
    trimmed = save(_drop_dead_ends(edges))
    while trimmed.rows:
        with trimmed as previous:
            trimmed = save(_drop_dead_ends(previous.frame))
        if trimmed.rows > _TRIM_RATIO_THRESHOLD * previous.rows:
            break
    return trimmed


def _drop_dead_ends(edges: DataFrame) -> DataFrame:
    non_source_edges = skew_aware_join(
        edges, edges.selectExpr("dst AS src").distinct(), "src", "left_semi"
    )
    return skew_aware_join(
        non_source_edges, edges.selectExpr("src AS dst").distinct(), "dst", "left_semi"
    )


def _propagate_min_labels(edges: DataFrame) -> Saved:
    """For each node and direction, set ``label`` to the lowest-hash reachable node, including itself.

    Each node reads labels from its neighbours, its current label node and a ``far`` node on one of its
    paths. The distance to ``far`` doubles each iteration, so labels propagate quickly along long chains.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, via)",
        "false AS is_far",
    )
    nodes = (
        bidirectional_edges.selectExpr(
            "forward", "stack(2, node, via, via, NULL) AS (node, via)"
        )
        .groupBy("forward", "node")
        .agg(F.max("via").alias("via"))
        .selectExpr("forward", "node", "node AS label", "coalesce(via, node) AS far")
    )
    state = None
    while True:
        shortcuts = nodes.selectExpr(
            "forward", "node", "stack(3, node, false, label, false, far, true)"
        )
        candidate_labels = skew_aware_join(
            bidirectional_edges.union(shortcuts),
            nodes.withColumnRenamed("node", "via"),
            ["forward", "via"],
            "inner",
        )
        updated_labels = candidate_labels.groupBy("forward", "node").agg(
            F.expr("min_by(label, xxhash64(label))").alias("label"),
            F.expr("max(if(is_far, far, NULL))").alias("far"),
            F.expr("max(if(via = node, label, NULL))").alias("old_label"),
        )
        previous = state
        state = save(updated_labels, changed=F.expr("count_if(label != old_label)"))
        if previous:
            previous.discard()
        if not state.metrics["changed"]:
            return state
        nodes = state.frame.drop("old_label")


def assign_group_ids(components: DataFrame) -> DataFrame:
    """For each ``node``, return its component's smallest node as ``group_id`` and size as ``group_size``."""
    members = materialize(components)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_aware_join(members, groups, "component", "inner").select(
        "node", "group_id", "group_size"
    )
