from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelworks.llm import search
from tests.llm.corpus import records, table, with_conflicting_columns

INT_VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"
FLOAT_VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def reference_top_k(queries, vectors, k):
    expected = Counter()
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        expected.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return expected


def run_top_k(spark, queries, vectors, k, schema=INT_VECTOR_SCHEMA, **options):
    input_dfs = [
        with_conflicting_columns(table(spark, schema, rows), "length", "score", "shelf")
        for rows in (queries, vectors)
    ]
    return Counter(
        tuple(row.values())
        for row in records(search.top_k_products(*input_dfs, k, **options))
    )


def made(kind, num_rows):
    rng = np.random.default_rng(7)
    if kind == "ties":
        return rng.integers(-1, 2, (num_rows, 3))
    if kind == "clusters":
        centroids = rng.normal(size=(60, 24)) ** 3
        points = (
            centroids[rng.integers(60, size=num_rows)]
            + rng.normal(size=(num_rows, 24)) / 10
        )
        return (10_000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
            int
        )
    return (
        rng.normal(size=(num_rows, 8)) * rng.lognormal(3, 1.5, (num_rows, 1))
    ).astype(int)


@pytest.mark.parametrize("kind", ["ties", "clusters", "lengths"])
def test_matches_brute_force_across_partitions_and_blocks(spark, kind):
    vectors = list(enumerate(made(kind, 1500).tolist()))
    queries = vectors[::25]
    assert run_top_k(
        spark, queries, vectors, 5, shelf_rows=200, block_rows=16
    ) == reference_top_k(queries, vectors, 5)


@pytest.mark.parametrize("kind", ["clusters", "lengths"])
def test_pruning_reduces_inner_product_count(monkeypatch, kind):
    product_counts = Counter()
    original_products = search._products

    def spy_products(*args, pairwise):
        scores = original_products(*args, pairwise=pairwise)
        product_counts["by coordinates" if pairwise else "by length"] += scores.size
        return scores

    monkeypatch.setattr(search, "_products", spy_products)
    vectors = made(kind, 12_000)
    partition = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()}
    )
    query_block = (
        partition[:50]
        .append_column("row", [range(50)])
        .append_column("to_beat", [[-np.inf] * 50])
    )
    top_hits = search._search_partition(
        3,
        False,
        np.array([np.linalg.norm(vectors, axis=1).max()]),
        query_block,
        partition,
    )["best"]
    expected = -np.sort(-vectors[:50] @ vectors.T, axis=1)[:, :3]
    assert [
        [hit["score"] for hit in hits] for hits in top_hits.to_pylist()
    ] == expected.tolist()
    assert product_counts.total() < 0.75 * 50 * len(vectors)
    assert kind == "lengths" or product_counts["by coordinates"]


def test_handles_zero_empty_short_duplicate_and_large_magnitude_vectors(spark):
    huge = 2**30 + 1
    vectors = [
        (1, [0, 0]),
        (2, []),
        (3, [-4]),
        (4, [5, 1, 2]),
        (4, [5, 1, 2]),
        (5, [huge, huge]),
        (6, [huge, -3]),
    ]
    for k in (2, 10):
        assert run_top_k(spark, vectors, vectors, k, shelf_rows=2) == reference_top_k(
            vectors, vectors, k
        )


def test_ignores_rows_with_null_or_non_finite_values(spark):
    valid_rows = [(1, [0.5, 2.0]), (2, [1.0, -1.0])]
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [np.nan, 1.0]),
        (6, [np.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    assert run_top_k(
        spark,
        valid_rows + invalid_rows,
        valid_rows + invalid_rows,
        3,
        FLOAT_VECTOR_SCHEMA,
    ) == Counter([(1, 1, 2, -1.5), (2, 1, 1, -1.5)])


def test_handles_empty_queries_empty_candidates_and_self_matches(spark):
    vectors = [(1, [1])]
    assert (
        not run_top_k(spark, [], vectors, 3)
        and not run_top_k(spark, vectors, [], 3)
        and not run_top_k(spark, vectors, vectors, 3)
    )
    assert run_top_k(spark, vectors, vectors, 3, skip_own_id=False) == Counter(
        [(1, 1, 1, 1)]
    )
