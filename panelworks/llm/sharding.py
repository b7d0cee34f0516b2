"""Assign documents to balanced shards that co-locate linked documents, using only DataFrame operations.

Uses balanced label propagation (Ugander and Backstrom, 2013). In each pass, a linked document proposes
a move to the shard with most of its neighbours, and moves are accepted in descending order of gain, up
to a quota per shard pair. Unlinked documents skip propagation and are used afterwards to balance the shards.
"""

from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.frames import (
    broadcast_or_shuffle_join,
    pack_passthrough_columns,
    unpack_passthrough_columns,
    get_slice_count,
    with_exclusive_prefix_sum,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.workspace import Saved, materialize, save

# Stop early after this many consecutive passes that fail to reduce the edge cut.
_MAX_STALLED_PASSES = 2


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return links (``src``, ``dst``) from each duplicate to the smallest ``doc_id`` with the same non-null ``text``."""
    digests = materialize(
        docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).dropna()
    )
    canonical = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("dst"))
        .filter(F.count("*") > 1)
    )
    return (
        skew_aware_join(digests, canonical, "digest", "inner")
        .selectExpr("doc_id AS src", "dst")
        .filter("src != dst")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    size: Column | None = None,
    max_passes: int = 12,
    slack: float = 0.03,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``size``, ``shard`` and ``slot`` (0-based index in the shard).

    ``links`` is an edge list of ``doc_id`` values in ``src`` and ``dst``. ``size`` defaults to the byte
    length of ``text`` plus 1. Each shard's total differs from an even split by at most the largest
    document's size, so with a size of 1 the row counts differ by at most one. Balance takes priority
    over co-location: a group too large for one shard is split. During propagation, a shard may exceed
    its target size by the fraction ``slack``.

    Null or empty texts have size 1, and sizes that are null or below 1 are set to 1. Duplicate rows and
    null ids get their own slots. Duplicate links, self-loops and links to null or unknown ids are ignored.
    Ties are broken by a hash of the id, so results are deterministic for a given number of shuffle
    partitions. Empty input returns no rows. Input columns with the name of an output column are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size_col = F.greatest(
        (F.octet_length("text") + 1 if size is None else size).cast("bigint"), F.lit(1)
    )
    sized = docs.select(
        pack_passthrough_columns(keep or docs.columns),
        F.col("doc_id").alias("node"),
        size_col.alias("size"),
    )
    with save(sized, total=F.zeroifnull(F.sum("size"))) as saved:
        total_size = saved.metrics["total"]
        with _propagate_labels(
            saved.frame, links, shards, total_size / shards * (1 + slack), max_passes
        ) as labels:
            labelled = skew_aware_join(
                saved.frame,
                labels.frame.select("node", "shard", "neighbours_here"),
                "node",
            )
            balanced = _rebalance_shards(labelled, shards, total_size)
    num_slices = max(1, get_slice_count(docs) // shards)
    indexed = with_exclusive_prefix_sum(
        _with_random_slice(balanced, num_slices, "slot"),
        F.lit(1),
        ["shard"],
        ["slice"],
        ["node", "size"],
    )
    return unpack_passthrough_columns(
        indexed.withColumnRenamed("before", "slot"), "size", "shard", "slot"
    )


def _with_random_slice(df: DataFrame, num_slices: int, salt: str) -> DataFrame:
    """Add a hash-based ``slice`` column. Each ``salt`` gives a different pseudo-random assignment."""
    return df.withColumn(
        "slice", F.pmod(F.xxhash64(F.lit(salt), "node", "size"), F.lit(num_slices))
    )


def _propagate_labels(
    df: DataFrame, links: DataFrame, shards: int, capacity: float, max_passes: int
) -> Saved:
    """Run label propagation on the linked nodes and return the assignment with the smallest edge cut seen."""
    symmetric_edges = links.filter("src != dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    )
    with save(symmetric_edges.distinct()) as edges:
        nodes = df.groupBy("node").agg(F.sum("size").alias("size"))
        linked = nodes.join(edges.frame.select("node").distinct(), "node", "left_semi")
        best = state = _propose_moves(
            linked.withColumn("shard", F.expr(f"int(pmod(xxhash64(node), {shards}))")),
            edges.frame,
        )
        best_pass = 0
        for pass_idx in count():
            if (
                pass_idx == max_passes
                or not state.metrics["wishes"]
                or pass_idx - best_pass == _MAX_STALLED_PASSES
            ):
                break
            previous, state = state, _propose_moves(
                _apply_moves(state.frame, pass_idx, shards, capacity), edges.frame
            )
            if previous is not best:
                previous.discard()
            if state.metrics["cut"] < best.metrics["cut"]:
                best.discard()
                best, best_pass = state, pass_idx + 1
    if state is not best:
        state.discard()
    return best


def _propose_moves(nodes: DataFrame, edges: DataFrame) -> Saved:
    """Find each node's ``target`` shard (most neighbours), the move's ``gain`` and the smallest neighbour id there."""
    with save(nodes) as assignments:
        neighbour_shards = assignments.frame.selectExpr(
            "node AS neighbour", "shard AS target"
        )
        votes = skew_aware_join(edges, neighbour_shards, "neighbour", "inner").groupBy(
            "node", "target"
        )
        vote_counts = votes.agg(
            F.count("*").alias("votes"), F.min("neighbour").alias("leader")
        )
        by_node = assignments.frame.join(vote_counts, "node").groupBy(
            "node", "size", "shard"
        )
        proposals = by_node.agg(
            F.sum("votes").alias("neighbours"),
            F.expr("sum(if(target = shard, votes, 0))").alias("neighbours_here"),
            F.expr("min(struct(-votes AS against, leader, target))").alias("choice"),
        ).selectExpr(
            "* EXCEPT (choice)",
            "choice.target",
            "choice.leader",
            "-choice.against - neighbours_here AS gain",
        )
        return save(
            proposals,
            cut=F.expr("sum(neighbours - neighbours_here)"),
            wishes=F.expr("count_if(gain > 0)"),
        )


def _apply_moves(
    proposals: DataFrame, pass_idx: int, shards: int, capacity: float
) -> DataFrame:
    """Apply the proposed moves that fit the quotas and return the assignments after pass ``pass_idx``.

    Moving all nodes at once would make neighbours swap shards indefinitely. To avoid this, even passes
    only consider nodes moving towards a neighbour with a smaller id, and odd passes a random half.
    """
    is_eligible = F.expr(
        f"xxhash64({pass_idx}, node) < 0" if pass_idx % 2 else "leader < node"
    )
    flagged = proposals.withColumn("asks", (F.col("gain") > 0) & is_eligible)
    candidates = broadcast_or_shuffle_join(
        flagged.filter("asks"),
        _compute_move_quotas(flagged, capacity),
        ["shard", "target"],
        "inner",
    )
    num_slices = max(1, get_slice_count(proposals) // shards)
    sliced = _with_random_slice(
        candidates.withColumn("loss", -F.col("gain")), num_slices, f"pass {pass_idx}"
    )
    ranked = with_exclusive_prefix_sum(
        sliced, F.col("size"), ["shard", "target"], ["loss", "slice"], ["node"]
    )
    updated = ranked.selectExpr(
        "node", "size", "if(before + size <= quota, target, shard) AS shard"
    )
    return updated.unionByName(flagged.filter("NOT asks").select(*updated.columns))


def _compute_move_quotas(proposals: DataFrame, capacity: float) -> DataFrame:
    """Compute each ``shard`` to ``target`` size quota: the matching reverse flow plus a share of the free capacity."""
    loads = proposals.groupBy(F.col("shard").alias("target")).agg(
        F.sum("size").alias("load")
    )
    flows = (
        proposals.filter("asks")
        .groupBy("shard", "target")
        .agg(F.sum("size").alias("asked"))
    )
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    flows = flows.withColumn(
        "swapped",
        F.when(
            F.count("*").over(pair_window) == 2, F.min("asked").over(pair_window)
        ).otherwise(0),
    )
    net_demand = F.col("asked") - F.col("swapped")
    free_capacity = F.greatest(capacity - F.col("load"), F.lit(0.0))
    accept_ratio = F.least(
        F.try_divide(
            free_capacity, F.sum(net_demand).over(Window.partitionBy("target"))
        ),
        F.lit(1.0),
    )
    return flows.join(loads, "target").select(
        "shard", "target", (F.col("swapped") + accept_ratio * net_demand).alias("quota")
    )


def _rebalance_shards(labelled: DataFrame, shards: int, total_size: int) -> DataFrame:
    """Evict the least connected rows from oversized shards, then fill the free capacity with unassigned rows."""
    target_sizes = [
        total_size * (shard + 1) // shards - total_size * shard // shards
        for shard in range(shards)
    ]

    def get_free_capacity(df: DataFrame) -> list[int]:
        loads = dict(df.groupBy("shard").sum("size").collect())
        return [
            target_size - loads.get(shard, 0)
            for shard, target_size in enumerate(target_sizes)
        ]

    saved = save(labelled)
    free_capacity = get_free_capacity(saved.frame)
    if min(free_capacity) < 0:
        with saved as unbalanced:
            saved = save(_evict_excess_rows(unbalanced.frame, target_sizes))
        free_capacity = get_free_capacity(saved.frame)
    with saved:
        unassigned = _with_random_slice(
            saved.frame.filter("shard IS NULL"), get_slice_count(labelled), "fill"
        )
        with_offsets = with_exclusive_prefix_sum(
            unassigned, F.col("size"), [], ["slice"], ["node", "size"]
        )
        midpoint = F.expr("before + size DIV 2")
        newly_assigned = with_offsets.withColumn(
            "shard", _bisect_right(list(accumulate(free_capacity)), midpoint)
        )
        return materialize(
            newly_assigned.select(*saved.schema.names).union(
                saved.frame.filter("shard IS NOT NULL")
            )
        )


def _evict_excess_rows(df: DataFrame, target_sizes: Sequence[int]) -> DataFrame:
    assigned = df.filter("shard IS NOT NULL").withColumn(
        "looseness", -F.col("neighbours_here")
    )
    sliced = _with_random_slice(
        assigned, max(1, get_slice_count(df) // len(target_sizes)), "trim"
    )
    ranked = with_exclusive_prefix_sum(
        sliced, F.col("size"), ["shard"], ["looseness", "slice"], ["node", "size"]
    )
    within_capacity = (
        F.col("before") + F.col("size") <= _bigint_array(target_sizes)[F.col("shard")]
    )
    trimmed = ranked.withColumn("shard", F.when(within_capacity, F.col("shard")))
    return trimmed.select(*df.columns).union(df.filter("shard IS NULL"))


def _bigint_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    bounds = _bigint_array(sorted_values)
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, position + step - 1) <= value, position + step
        ).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)
