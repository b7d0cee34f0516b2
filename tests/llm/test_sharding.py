import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelworks.llm import sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

LINK_SCHEMA = "src BIGINT, dst BIGINT"


def assert_balanced_and_contiguous(rows, num_shards):
    target_size = sum(row["size"] for row in rows) / num_shards
    max_doc_size = max(row["size"] for row in rows)
    assert {row["shard"] for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert abs(sum(row["size"] for row in shard_rows) - target_size) <= max_doc_size
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def shard_with_duplicate_links(docs_df, num_shards):
    return records(
        sharding.assign_shards(
            docs_df, sharding.link_exact_duplicates(docs_df), num_shards
        )
    )


def test_duplicates_share_a_shard_regardless_of_input_order(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id % 60 if doc_id < 200 else doc_id, 5 + doc_id % 60),
        )
        for doc_id in range(600)
    ]
    sharded_rows = shard_with_duplicate_links(documents(spark, rows), 4)
    assert_balanced_and_contiguous(sharded_rows, 4)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert sorted(map(str, sharded_rows)) == sorted(
        map(str, shard_with_duplicate_links(documents(spark, rows[::-1], 5), 4))
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_oversized_duplicate_group_fills_a_shard_and_is_split(spark):
    rows = [
        (doc_id, "the same" if doc_id % 3 == 0 else f"doc {doc_id:04}")
        for doc_id in range(1200)
    ]
    sharded_rows = shard_with_duplicate_links(documents(spark, rows), 8)
    assert_balanced_and_contiguous(sharded_rows, 8)
    assert (
        max(
            Counter(
                row["shard"] for row in sharded_rows if row["text"] == "the same"
            ).values()
        )
        == 150
    )


def test_detects_communities_in_densely_linked_documents(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 401)
    links = [
        pair
        for start in range(0, 400, 10)
        for pair in itertools.combinations(nodes[start : start + 10], 2)
    ]
    links += [rng.sample(nodes, 2) for _ in range(60)]
    docs_df = documents(spark, [(node,) for node in nodes])
    sharded_rows = records(
        sharding.assign_shards(
            docs_df, table(spark, LINK_SCHEMA, links), 4, size=F.lit(1), max_passes=5
        )
    )
    shard_by_doc_id = {row["doc_id"]: row["shard"] for row in sharded_rows}
    assert sorted(Counter(shard_by_doc_id.values()).values()) == [100, 100, 100, 101]
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in links
    ) < 0.25 * len(links)


def test_handles_edge_case_rows_and_links(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id")] * 5,
        *[(50, "again")] * 5,
        (60, "é" * 2_000_000),
    ]
    links_df = table(
        spark,
        LINK_SCHEMA,
        [(0, 1), (0, 1), (1, 0), (2, 2), (3, None), (4, 999), (50, 5)],
    )
    sharded_rows = records(
        sharding.assign_shards(
            with_conflicting_columns(documents(spark, rows), "SHARD", "node", "slice"),
            links_df,
            3,
        )
    )
    assert_balanced_and_contiguous(sharded_rows, 3)
    expected = Counter(
        (doc_id, len((text or "").encode()) + 1, "mine") for doc_id, text in rows
    )
    assert (
        Counter((row["doc_id"], row["size"], row["node"]) for row in sharded_rows)
        == expected
    )


def test_handles_empty_input_and_fewer_rows_than_shards(spark):
    assert shard_with_duplicate_links(documents(spark, []), 8) == []
    assert_balanced_and_contiguous(
        shard_with_duplicate_links(documents(spark, [(1, None), (2, "")]), 8), 8
    )
